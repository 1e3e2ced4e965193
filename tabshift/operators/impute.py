"""Missing-value filling: exact and approximate medians, constants.

Spark's exact ``median``/``percentile`` aggregates hold all of a group's
values in one task's memory.  ``exact_medians`` instead counts the rows per
distinct value, which pre-aggregates before the shuffle, and takes running
counts over the range-partitioned values: exact, no group is ever gathered in
one place, and a value that most rows share is a single row of the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabshift.operators.ordering import with_running_sum
from tabshift.session import written_small


def exact_medians(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = (),
                  name_col: str = "column_name", median_col: str = "median", leave_out: Sequence = ()) -> DataFrame:
    """Median of the non-null values of each column (per group), long format.

    An even count gives the mean of the two middle values.  A column (group)
    without non-null values has no row.  With ``leave_out``, the values of the
    only group column, each group's medians are those of all other groups.
    """
    groups = list(group_cols)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("__name"), F.col(c).cast("double").alias("__v")) for c in cols]))
    long = (df.select(*groups, cells.alias("__cell"))
            .select(*groups, F.col("__cell.__name").alias(name_col), F.col("__cell.__v").alias("__v"))
            .filter(F.col("__v").isNotNull()))
    keys = [name_col, *groups]
    counts = long.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c"))
    if leave_out:
        own = F.col(groups[0])
        others = F.explode(F.filter(F.array(*map(F.lit, leave_out)), lambda g: g != own))
        counts = counts.withColumn(groups[0], others).groupBy(*keys, "__v").agg(F.sum("__c").alias("__c"))
    placed = with_running_sum(counts, [F.col(c) for c in [*keys, "__v"]], {"__before": "__c"}).checkpoint()
    renamed = [f"__k{i}" for i in range(len(keys))]
    sizes = placed.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(
        F.sum("__c").alias("__n"), F.min("__before").alias("__start"))
    lo = F.floor((F.col("__n") - 1) / 2)
    hi = F.ceil((F.col("__n") - 1) / 2)
    first = F.col("__before") - F.col("__start")
    middle = placed.join(written_small(sizes), [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)])
    at = [F.max(F.when((first <= place) & (place < first + F.col("__c")), F.col("__v"))) for place in (lo, hi)]
    return middle.groupBy(*keys).agg(((at[0] + at[1]) / 2).alias(median_col))


def fill_values(medians: DataFrame, cols: Sequence[str], name_col: str = "column_name",
                median_col: str = "median") -> dict[str, float]:
    """Collect one fill value per column (a table of len(cols) rows).

    Raises ``ValueError`` naming any column without a non-null value, which
    cannot be filled.
    """
    found = {r[name_col]: r[median_col] for r in medians.collect()}
    missing = [c for c in cols if found.get(c) is None]
    if missing:
        raise ValueError(f"no non-null values to fill from in column(s): {', '.join(missing)}")
    return {c: float(found[c]) for c in cols}


def median_fill(df: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Fill nulls of each column with its exact median over all rows of ``df``."""
    values = fill_values(exact_medians(df, cols), cols)
    return df.withColumns({f"{c}{suffix}": F.coalesce(F.col(c).cast("double"), F.lit(values[c]))
                           for c in cols})


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> dict[str, float]:
    """Approximate medians (Greenwald-Khanna sketches merged across tasks)."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c)
                   for c in cols]).first()
    missing = [c for c in cols if row[c] is None]
    if missing:
        raise ValueError(f"no non-null values to fill from in column(s): {', '.join(missing)}")
    return {c: float(row[c]) for c in cols}


def constant_fill(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Replace nulls in ``cols`` with a constant."""
    return df.na.fill(value, subset=list(cols))
