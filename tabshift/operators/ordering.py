"""Dense 0-based ordinals and running sums over a global sort order.

A window with an ``ORDER BY`` and no ``PARTITION BY`` runs in a single task,
and a window partitioned by a key with few values runs in few tasks.  Here
the rows are range-partitioned by the full sort key instead (Spark samples
the key, so heavy ties on a leading column are split by the later ones),
then each partition is numbered locally and shifted by the sizes of the
partitions before it.  The offsets table has one row per partition, so it
is small by construction and is broadcast.

The sorted, locally numbered rows are written with a reliable ``checkpoint``
to the folder in ``spark.checkpoint.dir`` before the partition sizes are
taken.  Re-running the sort after a lost executor could place rows in other
partitions; reading the checkpoint never does.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabshift.session import checkpoint_dir, written_small

_P, _M, _N, _M0, _OFF = "__part", "__mono", "__n", "__mono0", "__offset"


def _sorted_and_tagged(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias(_P), F.monotonically_increasing_id().alias(_M))
    return tagged.checkpoint(eager=True)


def _partition_offsets(tagged: DataFrame, weights: dict[str, Column] | None = None) -> DataFrame:
    weights = weights or {}
    sizes = tagged.groupBy(_P).agg(
        F.count(F.lit(1)).alias(_N), F.min(_M).alias(_M0),
        *[F.sum(w).alias(f"__tot_{name}") for name, w in weights.items()])
    before = Window.orderBy(_P).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        _P, _M0,
        F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF),
        *[F.coalesce(F.sum(f"__tot_{name}").over(before), F.lit(0)).alias(f"__off_{name}")
          for name in weights])


def with_ordinal(df: DataFrame, order: Sequence[Column | str], out_col: str = "ordinal",
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col``: each row's 0-based place in ``order``.

    ``order`` must make the order total (end it with a unique column) for the
    result to be deterministic.  With ``partition_by``, numbering restarts at
    0 for every group; the groups are sorted first and their starting places
    subtracted, so a large group is still spread over many tasks.
    """
    full_order = [F.col(c) for c in partition_by] + list(order)
    tagged = _sorted_and_tagged(df, full_order)
    offsets = _partition_offsets(tagged)
    numbered = tagged.join(F.broadcast(offsets), _P).withColumn(
        out_col, F.col(_OFF) + F.col(_M) - F.col(_M0))
    if partition_by:
        renamed = [f"__g{i}" for i in range(len(partition_by))]
        starts = numbered.groupBy(*[F.col(c).alias(r) for c, r in zip(partition_by, renamed)]).agg(
            F.min(out_col).alias("__start"))
        cond = [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(partition_by, renamed)]
        numbered = (numbered.join(written_small(starts), cond)
                    .withColumn(out_col, F.col(out_col) - F.col("__start")))
    return numbered.select(*df.columns, out_col)


def with_running_sum(df: DataFrame, order: Sequence[Column | str],
                     values: dict[str, str]) -> DataFrame:
    """Add, for each ``out: col`` in ``values``, the sum of ``col`` over rows before this one.

    The sum excludes the row itself (an exclusive prefix sum), in ``order``,
    which should be total.  Within a partition the sums are taken by a
    vectorised pandas ``cumsum`` over the already sorted rows.
    """
    tagged = _sorted_and_tagged(df, list(order))
    offsets = _partition_offsets(tagged, {out: F.col(src) for out, src in values.items()})
    srcs = list(values.values())
    outs = list(values.keys())
    local_schema = T.StructType(
        [f for f in tagged.schema.fields] +
        [T.StructField(f"__loc_{o}", T.DoubleType()) for o in outs])

    def local_prefix(batches):
        carry = {o: 0.0 for o in outs}
        current_part = None
        for pdf in batches:
            if pdf.empty:
                continue
            part = int(pdf[_P].iloc[0])
            if part != current_part:
                carry = {o: 0.0 for o in outs}
                current_part = part
            for o, s in zip(outs, srcs):
                vals = pd.to_numeric(pdf[s]).fillna(0).astype("float64")
                csum = vals.cumsum()
                pdf[f"__loc_{o}"] = carry[o] + csum - vals
                carry[o] += float(vals.sum())
            yield pdf

    local = tagged.mapInPandas(local_prefix, local_schema)
    joined = local.join(F.broadcast(offsets), _P)
    return joined.select(
        *df.columns,
        *[(F.col(f"__off_{o}").cast("double") + F.col(f"__loc_{o}")).alias(o) for o in outs])
