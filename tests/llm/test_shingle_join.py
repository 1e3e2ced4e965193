"""The n-gram join against a comparison of all pairs; texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tabshift.llm.shingle_join import shingle_components, similar_documents


def shingles(text: str | None, size: int) -> set:
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def components(docs: list[tuple], size: int, percent: int) -> list[tuple]:
    sets = [(i, shingles(t, size)) for i, t in docs if i is not None]
    group = list(range(len(sets)))
    for x in range(len(sets)):
        for y in range(x):
            common, union = len(sets[x][1] & sets[y][1]), len(sets[x][1] | sets[y][1])
            if union and 100 * common >= percent * union:
                old, new = group[x], group[y]
                group = [new if g == old else g for g in group]
    smallest = {g: min(i for (i, _), h in zip(sets, group) if h == g) for g in group}
    return sorted((i, len(s), smallest[g]) for (i, s), g in zip(sets, group))


def near_copies(seed: int, count: int, words: int) -> list[str]:
    """Variants of one text, each with a few words replaced."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(5000)}" for _ in range(words)]
    found = []
    for _ in range(count):
        text = list(base)
        for _ in range(rng.randrange(5)):
            text[rng.randrange(words)] = f"edit{rng.randrange(100)}"
        found.append(" ".join(text))
    return found


@pytest.mark.parametrize("size, percent, block", [(4, 85, 256), (2, 60, 8)])
def test_components_equal_all_pairs(spark, odd_texts, monkeypatch, size, percent, block):
    monkeypatch.setattr("tabshift.llm.shingle_join.BLOCK_SETS", block)
    texts = near_copies(1, 60, 90) + near_copies(2, 30, 40) + near_copies(3, 5, 700)
    texts += ["one two three", "One  two\tTHREE", "one two three four", "É one", "é one", "a b c d e f g h", " ", "\x1c"]
    docs = odd_texts + [(100 + i, t) for i, t in enumerate(texts)] + [(7, "a repeated id"), (7, "a repeated id")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns(
        {c: F.lit(1) for c in ("key", "group", "token", "place", "n_shingles")}).repartition(5)
    got = sorted(tuple(r) for r in similar_documents(table, shingle=size, percent=percent).collect())
    assert got == components(docs, size, percent)


def test_tables_without_rows_or_words(spark, tmp_path, no_docs):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert shingle_components(spark, str(tmp_path)).count() == 0
    blank = spark.createDataFrame([(2, None), (3, ""), (4, " ")], "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(blank).collect())) == [(2, 0, 2), (3, 0, 3), (4, 0, 4)]
