"""Removal of lines that repeat across documents, batch by batch.

A store keeps a hash of every line met so far in sorted runs.  A new batch is compared with the runs
by a merge anti-join; the lines it brings for the first time become a run of their own.  When a level
holds ``fanout`` runs they are merged into one run of the next level, so a store that has taken many
batches still has few runs.  Runs are bucketed by hash: a new batch is shuffled, the store is not.

The first document to hold a line keeps it.  Batches are taken in ascending document order, so that is
the smallest id of all.  Everything is DataFrame work; lines are compared by 128 bits of hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.llm.tables import read_table, remove_made, saved, scratch_path, texts_by_id

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The form in which lines are compared: blanks at both ends cut, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, pos, h1, h2) of each line whose key has at least ``min_chars`` characters."""
    keys = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line")).select(
        "doc_id", "pos", line_key(F.col("line")).alias("key"))
    return keys.where(F.char_length("key") >= min_chars).select(
        "doc_id", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


class LineStore:
    """Levels of sorted runs of line hashes."""

    def __init__(self, spark: SparkSession, fanout: int = 2):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[tuple[str, str]]] = [[]]

    def _write_run(self, hashes: DataFrame) -> tuple[str, str]:
        path = scratch_path(self.spark, "line_run")
        name = path.rsplit("/", 1)[1].replace("-", "_")
        (hashes.write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", path).saveAsTable(name))
        return name, path

    def add(self, lines: DataFrame, last: bool = False) -> DataFrame:
        """Take a batch of hashed lines; return (doc_id, pos) of those held by an earlier document.

        The ``last`` batch leaves no run behind, as none will be compared with it.
        """
        hashed = scratch_path(self.spark, "hashed_lines")  # hashed once, read for the owners and for the lines
        lines.write.parquet(hashed)
        lines = self.spark.read.schema(lines.schema).parquet(hashed)
        first = lines.groupBy(*HASH).agg(F.min("doc_id").alias("owner"))
        for run in [run for level in self.levels for run in level]:
            first = first.join(self.spark.table(run[0]).select(*HASH), HASH, "left_anti")
        if not last:
            run = self._write_run(first)
            self.levels[0].append(run)
            first = self.spark.table(run[0])
        owned = first.withColumnRenamed("owner", "doc_id")
        repeated = saved(lines.join(owned, [*HASH, "doc_id"], "left_anti").select("doc_id", "pos"), "repeated_lines")
        remove_made([hashed])
        if not last:
            self._compact()
        return repeated

    def _compact(self) -> None:
        for depth, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                merged = self._write_run(reduce(DataFrame.union, [self.spark.table(n) for n, _ in runs]))
                self._drop(runs)
                self.levels[depth] = []
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(merged)

    def _drop(self, runs: list[tuple[str, str]]) -> None:
        for name, path in runs:
            self.spark.sql(f"DROP TABLE {name}")
            remove_made([path])

    def close(self) -> None:
        """Forget all runs."""
        for runs in self.levels:
            self._drop(runs)
        self.levels = [[]]


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10, batches: int = 3, carry: Sequence[str] = ()) -> DataFrame:
    """Per document: doc_id, text without repeated lines, n_lines, n_dropped, and the columns ``carry``.

    A line goes if its key has ``min_chars`` characters or more and a document with a smaller id
    holds it too; lines that only repeat inside one document stay.  A missing or empty text is one
    empty line.  Rows without an id take no part; rows that share an id count as one document, and
    each keeps its own text less the positions dropped from either.
    """
    texts = texts_by_id(docs, id_col, text_col, carry)
    cuts = texts.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    cuts = sorted({int(c) for c in cuts})
    store, repeated = LineStore(texts.sparkSession), []
    try:
        for low, high in zip([None, *cuts], [*cuts, None]):
            batch = texts if low is None else texts.where(F.col("doc_id") > low)
            batch = batch if high is None else batch.where(F.col("doc_id") <= high)
            repeated.append(store.add(hashed_lines(batch, min_chars), last=high is None))
    finally:
        store.close()
    gone = reduce(DataFrame.union, repeated).distinct().groupBy("doc_id").agg(
        F.sort_array(F.collect_list("pos")).alias("gone"))
    # Marks hold one byte per line, 1 for a dropped one: the dropped positions part runs of zeros.
    lines = F.split("text", "\n")
    marked = (texts.join(gone, "doc_id", "left")
              .withColumn("n_lines", F.size(lines))
              .withColumn("ends", F.concat(F.array(F.lit(-1)), F.coalesce("gone", F.array().cast("array<int>")),
                                           F.array("n_lines")))
              .withColumn("marks", F.array_join(F.transform(
                  F.sequence(F.lit(1), F.size("ends") - 1),
                  lambda i: F.repeat(F.lit("0"), F.get("ends", i) - F.get("ends", i - 1) - 1)), "1").cast("binary")))
    kept = F.filter(lines, lambda line, i: F.substring("marks", i + 1, F.lit(1)) == F.lit(b"0"))
    return marked.select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.octet_length("marks").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"), *carry)


def line_dedup_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
