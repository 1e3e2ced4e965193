"""Merkle manifest of a table: one root digest that fixes every row, and a proof for each row.

Rows are leaves of one binary tree per partition value (here a language), in key order; the trees' roots
are the leaves of a last tree.  The trees are built by time-forward processing.  Every inner node has a
label, its level and index, and a priority queue ordered by label delivers the children's digests to it.
A reversed sweep over the same labels then hands each node's proof on to its children.

Trees are cut into aligned blocks of ``1 << BLOCK_BITS`` nodes.  A block is swept in one task with a queue
in memory; between blocks, a table partitioned and sorted by label is the queue.  No task sees more than a
block, however many rows share a partition value.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabshift.llm.tables import read_table, saved

BLOCK_BITS = 10
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def digest_of(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def levels_to_climb(total: int, bits: int) -> int:
    """Levels between a block's nodes and its top, in a tree that has ``total`` nodes at this height."""
    return min(bits, (total - 1).bit_length())


def sweep(digests: list[str], levels: int) -> tuple[list[tuple[int, int, list[str]]], str]:
    """Every inner node of a block as (level, index, children's digests) in label order, and the top digest."""
    queue = [(1, i // 2, i, d) for i, d in enumerate(digests)]  # sorted, so it is a heap
    nodes = []
    while queue[0][0] <= levels:
        level, index = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, index):
            children.append(heapq.heappop(queue)[3])
        nodes.append((level, index, children))
        heapq.heappush(queue, (level + 1, index // 2, index, digest_of(children)))
    return nodes, queue[0][3]


def proofs_below(digests: list[str], levels: int, above: str) -> list[str]:
    """Proof of each node of a block, given the proof ``above`` of its top.

    A proof has one step per level, from the node up: ``<`` or ``>`` and the sibling's digest, by the side
    on which it stands, or ``=`` if the node has none.
    """
    nodes, _ = sweep(digests, levels)
    waiting = {(levels, 0): above}
    for level, index, children in reversed(nodes):
        rest = waiting.pop((level, index))
        steps = ["="] if len(children) == 1 else [">" + children[1], "<" + children[0]]
        for side, step in enumerate(steps):
            waiting[level - 1, 2 * index + side] = f"{step},{rest}" if rest else step
    return [waiting[0, i] for i in range(len(digests))]


@F.pandas_udf(StringType())
def folded(leaf: pd.Series, proof: pd.Series) -> pd.Series:
    """The root that a leaf's digest leads to along its proof."""
    def fold(digest: str, steps: str) -> str:
        for step in steps.split(",") if steps else []:
            digest = digest_of([step[1:], digest] if step[0] == "<" else [digest, step[1:]])
        return digest
    return pd.Series([fold(d, s) for d, s in zip(leaf, proof)], dtype=object)


def numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add each row's ``__place`` in its ``__tree`` and the tree's size ``__total``.

    Rows are range-partitioned by tree and order, and written once, so that places never change.
    """
    rows = saved(rows.orderBy("__tree", *order).withColumn("__row", F.monotonically_increasing_id()), "leaves")
    rows = rows.withColumn("__part", F.shiftright("__row", 33))
    parts = rows.groupBy("__tree", "__part").agg(F.count("*").alias("__n"), F.min("__row").alias("__first"))
    tree = Window.partitionBy("__tree")  # one row per partition of the sort
    before = F.sum("__n").over(tree.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("__tree", "__part", (F.coalesce(before, F.lit(0)) - F.col("__first")).alias("__shift"),
                         F.sum("__n").over(tree).alias("__total"))
    return rows.join(parts, ["__tree", "__part"]).withColumn("__place", F.col("__row") + F.col("__shift")).drop(
        "__row", "__part", "__shift")


def blocks_of(nodes: DataFrame, digest: str, bits: int) -> DataFrame:
    """One node per block of ``nodes``: the block's top."""
    def climb(key: tuple, block: pa.Table) -> pa.Table:
        block, total = block.sort_by("__place"), block["__total"][0].as_py()
        _, top = sweep(block["digest"].to_pylist(), levels_to_climb(total, bits))
        return pa.table({"__tree": [key[0].as_py()], "__place": [key[1].as_py()], "digest": [top],
                         "__total": [-(-total >> bits)]})
    return (nodes.select("__tree", "__place", F.col(digest).alias("digest"), "__total")
            .groupBy("__tree", F.shiftright("__place", bits).alias("__block"))
            .applyInArrow(climb, "__tree string, __place long, digest string, __total long"))


def tiers_of(nodes: DataFrame, digest: str, bits: int) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of those, and so on up to one node per tree."""
    largest = nodes.agg(F.max("__total")).first()[0] or 1
    tiers = [nodes]
    while largest > 1:
        tiers.append(saved(blocks_of(tiers[-1], digest, bits), "merkle_tier"))
        largest, digest = -(-largest >> bits), "digest"
    return tiers


def delivered(nodes: DataFrame, digest: str, above: DataFrame, bits: int) -> DataFrame:
    """``nodes`` with the ``proof`` and ``subroot`` that follow from those of their blocks."""
    names = nodes.columns

    def hand_down(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("__place").select(names)
        levels = levels_to_climb(block["__total"][0].as_py(), bits)
        found = proofs_below(block[digest].to_pylist(), levels, top["proof"][0].as_py())
        subroots = top["subroot"].to_pylist() * len(block)
        return block.append_column("proof", pa.array(found, "string")).append_column("subroot", pa.array(subroots, "string"))
    schema = nodes.withColumns({"proof": F.lit(""), "subroot": F.lit("")}).schema
    block = F.shiftright("__place", bits).alias("__block")
    tops = above.select("__tree", F.col("__place").alias("__block"), "proof", "subroot")
    return nodes.groupBy("__tree", block).cogroup(tops.groupBy("__tree", "__block")).applyInArrow(hand_down, schema)


def with_proofs(leaves: DataFrame, tree: str, order: list[str], digest: str = "leaf",
                block_bits: int = BLOCK_BITS) -> DataFrame:
    """``leaves`` with their ``subroot``, ``root`` and ``proof`` (see :func:`proofs_below`).

    One tree per value of ``tree``, null first and the others by their bytes, with its leaves in ``order``,
    null first and ties by digest.  An empty table gives an empty result.
    """
    names = leaves.columns
    keyed = leaves.withColumn("__tree", F.coalesce(F.concat(F.lit("+"), F.col(tree).cast("string")), F.lit("")))
    keyed = numbered(keyed, [F.col(c).asc_nulls_first() for c in [*order, digest]])
    tiers = tiers_of(keyed, digest, block_bits)
    subroots = tiers[-1].select(F.col("__tree").alias("name"), F.col("digest" if len(tiers) > 1 else digest).alias("digest"))
    upper = tiers_of(numbered(subroots.withColumn("__tree", F.lit("")), [F.col("name")]), "digest", block_bits)
    top = upper[-1].select("__tree", "__place", "digest").first()
    above = upper[-1].select("__tree", "__place", F.lit("").alias("proof"), F.lit("").alias("subroot"))
    for tier in reversed(upper[:-1]):
        above = delivered(tier, "digest", above, block_bits)
    if len(upper) == 1:
        above = upper[0].withColumn("proof", F.lit(""))
    above = saved(above.select(F.col("name").alias("__tree"), F.lit(0).cast("long").alias("__place"), "proof",
                               F.col("digest").alias("subroot")), "merkle_subroots")
    for tier in reversed(tiers[1:-1]):
        above = saved(delivered(tier, "digest", above, block_bits).drop("digest"), "merkle_proofs")
    return delivered(tiers[0], digest, above, block_bits).select(
        *names, "subroot", F.lit(top["digest"] if top else None).cast("string").alias("root"), "proof")


def document_manifest(spark: SparkSession, root: str, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Per document its digests and proof, and whether it still leads to the root.

    To show that the proofs detect changes, documents whose id has a checksum that 7 divides are checked
    as if someone had added 1 to their n_chars; a missing n_chars stays missing.
    """
    docs = read_table(spark, root, "documents").select(*FIELDS)
    changed = [F.col("n_chars").cast("long") + 1 if f == "n_chars" else F.col(f) for f in FIELDS]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select("doc_id", "lang", row_digest(*[F.col(f) for f in FIELDS]).alias("leaf"),
                         F.when(tampered, row_digest(*changed)).alias("tampered"))
    proven = with_proofs(leaves, "lang", ["doc_id"], block_bits=block_bits).withColumn(
        "folded_root", folded(F.coalesce("tampered", "leaf"), F.col("proof")))
    siblings = F.regexp_replace("proof", "[^0-9a-f]", "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
