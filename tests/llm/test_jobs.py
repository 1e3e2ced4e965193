"""The jobs over stored tables: columns and digests against plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabshift.llm.bpe import bpe_digest
from tabshift.llm.exact_search import inner_product_top20
from tabshift.llm.html_text import page_texts
from tabshift.llm.line_dedup import drop_repeated_lines, line_dedup_digest
from tabshift.llm.neighbours import cosine_top5
from tabshift.llm.simhash import simhash_components
from tabshift.llm.tables import tokenizer_file

from .test_duplicates import simhash


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def root(spark, odd_docs, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    odd_docs.where("doc_id IS NOT NULL").write.parquet(f"{folder}/documents.parquet")
    random = np.random.default_rng(8)
    rows = [(i, random.normal(size=6).tolist()) for i in range(300)] + [(300, None), (350, [0.0] * 6)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    # Invented pages; the last two have no text.
    pages = [(i, f"http://a.example/{i}", f"<nav>Menu</nav><article><h1>Page {i}</h1><p>Text é {i}</article>") for i in range(6)]
    spark.createDataFrame([*pages, (6, None, None), (7, "x", "")], "page_id long, url string, html string").write.parquet(
        f"{folder}/pages.parquet")
    return folder


def test_bpe_digest(spark, root, odd_texts):
    library = Tokenizer.from_file(tokenizer_file())
    rows = {r["doc_id"]: tuple(r)[1:] for r in bpe_digest(spark, root).collect()}
    assert rows == {i: (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(t or "")) for i, t in odd_texts if i is not None
                    for ids in [library.encode(t or "", add_special_tokens=False).ids]}


def test_line_dedup_digest(spark, root, odd_docs):
    kept = {r["doc_id"]: (r["n_lines"], r["n_dropped"], sha256(r["text"])) for r in drop_repeated_lines(odd_docs, batches=1).collect()}
    assert {r["doc_id"]: tuple(r)[1:] for r in line_dedup_digest(spark, root).collect()} == kept


def test_simhash_components(spark, root, odd_texts):
    rows = {r["doc_id"]: r for r in simhash_components(spark, root).collect()}
    assert {i: r["fingerprint"] for i, r in rows.items()} == {i: f"{simhash(t or ''):016x}" for i, t in odd_texts if i is not None}
    assert rows[3]["component_id"] == rows[4]["component_id"] == rows[5]["component_id"] == 3


def test_vector_searches(spark, root):
    exact = inner_product_top20(spark, root).collect()
    assert len(exact) == 15 * 20 and {r["query_id"] for r in exact} == set(range(0, 300, 20))
    close = cosine_top5(spark, root).collect()
    assert len(close) == 6 * 5 and {r["query_id"] for r in close} == set(range(0, 300, 50))
    assert all(sorted(r["rank"] for r in close if r["query_id"] == q) == [1, 2, 3, 4, 5] for q in range(0, 300, 50))


def test_page_texts(spark, root):
    rows = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_texts(spark, root).collect()}
    assert rows == {i: (f"Page {i}\nText é {i}", 15) for i in range(6)} | {6: ("", 0), 7: ("", 0)}
