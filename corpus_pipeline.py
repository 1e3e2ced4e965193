"""From raw documents to packed training sequences.

Each stage takes what the one before kept and returns the columns of ``documents``; the last returns
packed pieces.  Stages are written and read again one by one, so a lost executor never repeats a finished
one.  A new run starts from the documents.  Rows without a doc_id are dropped with the repeated lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.llm.language import UNKNOWN, fit_language, language_of
from tabshift.llm.line_dedup import drop_repeated_lines
from tabshift.llm.packing import pack_documents
from tabshift.llm.quality import KEEP_SCORE, fit_quality, quality_of
from tabshift.llm.simhash import near_duplicates
from tabshift.llm.tables import read_table, saved, tokenizer_file

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set each document's language; documents without a letter have none and go.

    If no document tells its language there is nothing to learn from, and the others stay as they are.
    """
    model = fit_language(docs)
    if model is None:
        return docs.select(*COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(*COLUMNS, language_of(F.col("text"), model).alias("found"))
    return found.where(F.col("found.lang") != UNKNOWN).withColumn("lang", F.col("found.lang")).select(*COLUMNS)


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of low quality."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return docs.select(*COLUMNS).where(quality_of(F.col("text"), model) >= KEEP_SCORE)


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that an earlier document holds; every document stays."""
    kept = drop_repeated_lines(docs, carry=["lang", "source"])
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = near_duplicates(docs, shingle=3, max_bits=2)
    copies = saved(groups.where("doc_id != component_id").select("doc_id").distinct(), "near_copies")
    return docs.select(*COLUMNS).join(copies, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into training windows."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_text),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name)
    return docs
