"""Spark session settings the library relies on.

The jobs are written for large clusters: adaptive query execution re-plans
joins at run time (it broadcasts a side only after measuring it), splits
skewed join partitions and coalesces small shuffle partitions.  Times are
read and written in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 1 << 16

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tabshift",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    context).  Jobs that cut lineage need it to be on storage every executor
    can reach, so a missing setting is an error rather than a silent local
    fallback.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def measured(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, where the session has one.

    A join with an aggregate of the same key keeps that aggregate's partitioning, which stops adaptive
    execution from splitting a hot key.  Joined with a written table, it is free to do so.
    """
    try:
        checkpoint_dir(df.sparkSession)
    except RuntimeError:
        return df
    return df.checkpoint()


def written_small(df: DataFrame) -> DataFrame:
    """``df``, a table of few short rows as a rule, written to the checkpoint folder and broadcast in joins.

    Adaptive execution would broadcast it too, but only after shuffling the other side by the key, which leaves
    most of that side's partitions empty if the key has few values.  A table that is large after all is joined as usual.
    """
    checkpoint_dir(df.sparkSession)
    written = df.checkpoint()
    return F.broadcast(written) if written.count() <= BROADCAST_ROWS else written
