"""Shared helpers of the corpus jobs: reading tables and saving intermediate ones.

Intermediate tables go to the folder that ``spark.checkpoint.dir`` names, which every executor can
read, so a lost executor never takes a finished step with it.  Tables made by this process are
removed when it ends.
"""

from __future__ import annotations

import atexit
import os
import uuid
from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.session import checkpoint_dir

_made: list[str] = []


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def texts_by_id(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Id and text of every document with an id, and the columns ``carry``; a missing text is empty.

    Other columns are left out, so their names cannot clash with those an operator adds.
    """
    return docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *carry)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared scratch folder, removed when this process ends."""
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    if not _made:
        atexit.register(remove_made)
    _made.append(path)
    return path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back: cuts its lineage for good."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_made(paths: list[str] | None = None) -> None:
    """Remove scratch paths that this process made (all of them by default)."""
    context = SparkContext._active_spark_context
    for path in list(_made) if paths is None else paths:
        if path in _made:
            _made.remove(path)
            if context is not None and context._jsc is not None:
                target = context._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)


def tokenizer_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or ``name`` in the folder that TOKENIZER_DIR names on every machine."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0


def hash_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones each time, whatever their order and partitions."""
    return df.orderBy(F.xxhash64(id_col), id_col).limit(rows)
