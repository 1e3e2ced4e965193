"""The manifest against a tree built level by level from plain lists."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tabshift.llm.manifest import FIELDS, document_manifest, folded, row_digest, with_proofs

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row: dict, more: int = 0) -> str:
    values = [row[f] + more if f == "n_chars" and row[f] is not None else row[f] for f in FIELDS]
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and per leaf its siblings with the side on which they stand."""
    below, proofs, nodes = [[i] for i in range(len(digests))], [[] for _ in digests], digests
    while len(nodes) > 1:
        for i, members in enumerate(below):
            other = i ^ 1
            step = ("<" if i % 2 else ">", nodes[other]) if other < len(nodes) else ("=", "")
            for m in members:
                proofs[m].append(step)
        below = [sum(below[i:i + 2], []) for i in range(0, len(below), 2)]
        nodes = [h("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def expected(rows: list[dict]) -> list[tuple]:
    """The result of ``document_manifest``, recomputed on the driver."""
    langs = sorted({r["lang"] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        members = sorted((r for r in rows if r["lang"] == lang),
                         key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r)))
        trees[lang] = (members, *climb([leaf_of(r) for r in members]))
    root, upper = climb([trees[lang][1] for lang in langs])
    out = []
    for lang, above in zip(langs, upper):
        members, subroot, proofs = trees[lang]
        for r, below in zip(members, proofs):
            steps, leaf = below + above, leaf_of(r)
            tampered = r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0
            fold = leaf_of(r, 1) if tampered else leaf
            for side, sibling in steps:
                fold = h(sibling + fold if side == "<" else fold + sibling)
            out.append((r["doc_id"], leaf, subroot, root, h("".join(s for _, s in steps)), fold, fold == root))
    return out


def table_at(spark, tmp_path, rows) -> str:
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("block_bits", [2, 10])
def test_manifest_equals_a_plain_tree(spark, tmp_path, block_bits):
    rows = [(i, f"text {i} é\n", "en" if i % 3 else "de", None if i % 5 else "s", None if i % 4 == 1 else i)
            for i in range(1, 60)]
    rows += [(100, None, None, None, None), (101, "", "", "", 0), (5, "again", "en", "s", 1), (5, "again", "en", "s", 1),
             (None, "no id", "en", None, 2), (102, "x" * 100_000, "日本", "s", 2 ** 31 - 1)]
    root = table_at(spark, tmp_path, rows)
    got = [tuple(r) for r in document_manifest(spark, root, block_bits).collect()]
    names = [f.split()[0] for f in DOCS.split(", ")]
    want = expected([dict(zip(names, r)) for r in rows])
    assert sorted(got, key=lambda r: (str(r[0]), r[1:])) == sorted(want, key=lambda r: (str(r[0]), r[1:]))
    assert {r[6] for r in got} == {True, False}


def test_single_row_and_empty_table(spark, tmp_path):
    one = document_manifest(spark, table_at(spark, tmp_path / "one", [(3, "t", "en", "s", 1)])).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof_sha256"] == h("")
    assert document_manifest(spark, table_at(spark, tmp_path / "none", [])).count() == 0


def test_other_columns_stay(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "b", "z")], "k int, part string, digest string")
    found = with_proofs(rows.withColumn("leaf", row_digest(F.col("k"), F.col("digest"))), "part", ["k"])
    assert found.columns == ["k", "part", "digest", "leaf", "subroot", "root", "proof"]
    assert found.where(folded("leaf", "proof") == F.col("root")).count() == 3
