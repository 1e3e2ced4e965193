"""Reduce re-delivered and corrected records to one current record per key.

A roster receives exact re-deliveries, later corrections and, rarely, two
different records stamped with the same time.  The current record of a key is
its record with the greatest time; exact copies count once; a key whose
different records tie at the greatest time is a conflict and gets no current
record (the conflict table lists it instead).

The reduction is one hash-partitioned aggregation with map-side partial
aggregation: per key it keeps the greatest and the smallest whole record
among those at the greatest time (``max``/``min`` of a struct led by the
time).  The two differ exactly when different records tie, so a hot key
never has to be gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabshift.sources.tables import ROSTER_COLUMNS

_HI, _LO, _SRC_HI, _SRC_LO = "__hi", "__lo", "__src_hi", "__src_lo"


def _same(a: Column, b: Column, fields: list[str]) -> Column:
    return reduce(lambda x, y: x & y, [a[f].eqNullSafe(b[f]) for f in fields])


def _reduce(df: DataFrame, key: str, time_col: str, source_col: str | None,
            extra_aggs: tuple = ()) -> DataFrame:
    rest = [c for c in df.columns if c not in (key, time_col)]
    newest_first = F.negative(F.unix_micros(F.col(time_col)))
    aggs = [
        F.max(F.struct(F.col(time_col).alias("t"), *rest)).alias(_HI),
        F.min(F.struct(newest_first.alias("t"), F.col(time_col).alias("__t"), *rest)).alias(_LO),
    ]
    if source_col is not None:
        aggs += [F.max(F.col(source_col).cast("int")).alias(_SRC_HI),
                 F.min(F.col(source_col).cast("int")).alias(_SRC_LO)]
    grouped = df.groupBy(key).agg(*aggs, *extra_aggs)
    conflict = ~_same(F.col(_HI), F.col(_LO), rest)
    if source_col is not None:
        conflict = conflict | (F.col(_SRC_HI) != F.col(_SRC_LO))
    return grouped.withColumn("__conflict", conflict)


def latest_records(df: DataFrame, key: str = "passenger_id", time_col: str = "recorded_at",
                   source_col: str | None = None) -> DataFrame:
    """One current record per key; keys with conflicting latest records dropped.

    With ``source_col`` (a boolean naming the source table), a key found in
    more than one source is a conflict as well.  Columns keep their order.
    """
    rest = [c for c in df.columns if c not in (key, time_col)]
    reduced = _reduce(df, key, time_col, source_col).filter(~F.col("__conflict"))
    return reduced.select(
        F.col(key), *[F.col(f"{_HI}.{c}").alias(c) for c in rest],
        F.col(f"{_HI}.t").alias(time_col)).select(*df.columns)


def latest_or_conflict(df: DataFrame, key: str = "passenger_id", time_col: str = "recorded_at",
                       source_col: str | None = None) -> DataFrame:
    """One row per key, conflicting keys included; also works on a stream.

    ``reason`` is null for a current record.  For a conflicting key it names the conflict, the row is the
    greatest of its latest records, and ``tied`` is the smallest, if that is another one.
    """
    rest = [c for c in df.columns if c not in (key, time_col)]
    reduced = _reduce(df, key, time_col, source_col)
    reason = F.when(F.col("__conflict"), F.lit("tied_latest"))
    if source_col is not None:
        reason = F.when(F.col(_SRC_HI) != F.col(_SRC_LO), F.lit("several_sources")).otherwise(reason)
    other = F.struct(*[F.col(f"{_LO}.{c}").alias(c) for c in rest], F.col(f"{_LO}.__t").alias(time_col))
    latest = [F.col(f"{_HI}.{c}").alias(c) for c in rest] + [F.col(f"{_HI}.t").alias(time_col)]
    return reduced.select(key, *latest, reason.alias("reason"),
                          F.when(~_same(F.col(_HI), F.col(_LO), rest), other).alias("tied"))


def conflicting_records(df: DataFrame, key: str = "passenger_id", time_col: str = "recorded_at",
                        source_col: str | None = None) -> DataFrame:
    """The latest records of conflicting keys, each distinct record once, with a reason."""
    reduced = _reduce(df, key, time_col, source_col).filter(F.col("__conflict"))
    reason = F.lit("tied_latest")
    if source_col is not None:
        reason = F.when(F.col(_SRC_HI) != F.col(_SRC_LO), F.lit("several_sources")).otherwise(reason)
    keys = reduced.select(key, F.col(f"{_HI}.t").alias("__latest"), reason.alias("reason"))
    return (df.join(keys, key)
            .filter(F.col(time_col) == F.col("__latest"))
            .drop("__latest").dropDuplicates())


def stack_rosters(labelled: DataFrame, unlabelled: DataFrame,
                  source_col: str = "is_labelled") -> DataFrame:
    """Both rosters in one table with the source flag; unlabelled rows get null ``survived``."""
    cols = [c for c in ROSTER_COLUMNS]
    lab = labelled.select(*cols).withColumn(source_col, F.lit(True))
    unl = (unlabelled.withColumn("survived", F.lit(None).cast("int"))
           .select(*cols).withColumn(source_col, F.lit(False)))
    return lab.unionByName(unl).select("passenger_id", source_col, *cols[1:])


def current_passengers(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Current record of every passenger of either roster.

    Columns: passenger_id, is_labelled, then the roster columns.  A passenger
    found in both rosters, or whose different latest records tie, is left out.
    """
    return latest_records(stack_rosters(labelled, unlabelled), source_col="is_labelled")


def current_labelled(labelled: DataFrame) -> DataFrame:
    """Current record of every passenger of the labelled roster alone."""
    return latest_records(labelled.select(*ROSTER_COLUMNS))


def repeat_report(df: DataFrame, key: str = "passenger_id", time_col: str = "recorded_at") -> DataFrame:
    """One row: rows, keys, exact repeat rows, corrected keys and conflicting keys.

    A corrected key has two or more different records; a conflicting key has
    different records tied at its greatest time.  Nulls compare equal.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = _reduce(distinct.drop("__copies"), key, time_col, None,
                      extra_aggs=(F.count(F.lit(1)).alias("__variants"),))
    key_totals = per_key.agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(F.col("__variants") >= 2).alias("corrected"),
        F.count_if(F.col("__conflict")).alias("conflicts"))
    rows = distinct.agg(F.sum("__copies")).scalar()
    repeat_rows = distinct.agg(F.sum(F.col("__copies") - 1)).scalar()
    return key_totals.select(
        F.coalesce(rows, F.lit(0)).cast("long").alias("rows"), F.col("passengers").cast("long"),
        F.coalesce(repeat_rows, F.lit(0)).cast("long").alias("repeat_rows"),
        F.col("corrected").cast("long"), F.col("conflicts").cast("long"))
