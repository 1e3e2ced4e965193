"""Session and small tables for the corpus jobs; all texts are made up for the tests."""

from __future__ import annotations

import tempfile

import pytest

from tabshift.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tabshift-llm-")
    session = build_session("local[4]", "tabshift-tests", extra={
        "spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse", "spark.driver.memory": "8g"})
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    return session


DOCS = "doc_id long, text string, lang string, source string, n_chars int, fingerprint string, h1 int, line string, n int"


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Missing ids and texts, blanks, repeats, special tokens, and one very long word and text."""
    long_text = "\n".join(f"Line {i % 700} of a long text, word{i}" for i in range(6000))
    return [(1, "One line here that repeats\nshort\n  ONE LINE here that repeats\t"), (2, "one line here that repeats\nown"),
            (3, None), (4, ""), (5, " \n\n "), (6, "x  <|endoftext|> y's  12½\r\n\x0b\x0c z"), (7, long_text),
            (8, "a" * 30000), (9, "One line here that repeats\nshort\n  ONE LINE here that repeats\t"),
            (10, "日本語 text naïve ÀÉ 👩‍👩‍👧"), (None, "no id"), (11, long_text + " end")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with further columns whose names operators use themselves."""
    return spark.createDataFrame(
        [(i, t, None if i and i % 3 else "en", None, None, "x", 1, "l", 2) for i, t in odd_texts], DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
