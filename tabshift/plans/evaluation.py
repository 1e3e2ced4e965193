"""Folds, holdouts and rank metrics over current passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.operators.metrics import roc_auc
from tabshift.operators.split import score_holdout, stratified_folds as assign_folds
from tabshift.plans.passengers import labelled_passengers, passengers
from tabshift.plans.sql import CURRENT_LABELLED_CTE, CURRENT_PASSENGERS_CTE
from tabshift.sources.tables import NUMERIC_FEATURES


def stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five shuffled folds of the labelled passengers, even within each survival class."""
    lab = labelled_passengers(spark, root).select("passenger_id", "survived")
    return assign_folds(lab, "passenger_id", "survived", k=k, seed=seed)


def holdout_by_fare(spark: SparkSession, root: str, fraction: float = 0.10) -> DataFrame:
    """Hold out the lowest-fare 10% of labelled passengers (fare descending, nulls last, then id)."""
    lab = labelled_passengers(spark, root).select("passenger_id", "fare")
    return score_holdout(lab, "passenger_id", "fare", fraction).select("passenger_id", "position", "split")


HOLDOUT_BY_FARE_SQL = f"""
WITH {CURRENT_LABELLED_CTE},
placed AS (
  SELECT passenger_id,
         CAST(row_number() OVER (ORDER BY fare DESC NULLS LAST, passenger_id) - 1 AS BIGINT) AS position,
         count(*) OVER () AS n
  FROM passengers
)
SELECT passenger_id, position,
       CASE WHEN position >= n - floor(0.10 * n) THEN 'holdout' ELSE 'train' END AS split
FROM placed
"""


def fare_survival_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of fare as a score for survival among labelled passengers with a fare."""
    lab = labelled_passengers(spark, root).select("survived", "fare")
    return roc_auc(lab, "survived", "fare")


FARE_SURVIVAL_AUC_SQL = f"""
WITH {CURRENT_LABELLED_CTE},
s AS (SELECT survived, fare FROM passengers WHERE fare IS NOT NULL AND survived IS NOT NULL),
pairs AS (
  SELECT sum(CASE WHEN p.fare > n.fare THEN 1.0 WHEN p.fare = n.fare THEN 0.5 ELSE 0.0 END) AS won
  FROM s p JOIN s n ON p.survived = 1 AND n.survived = 0
)
SELECT CAST((SELECT count(*) FROM s WHERE survived = 1) AS BIGINT) AS positives,
       CAST((SELECT count(*) FROM s WHERE survived = 0) AS BIGINT) AS negatives,
       (SELECT won FROM pairs) / NULLIF((SELECT count(*) FROM s WHERE survived = 1)
         * (SELECT count(*) FROM s WHERE survived = 0), 0) AS auc
"""


def column_shift_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric column, the AUC of its value for telling unlabelled from labelled passengers.

    All columns are scored in one pass: the values are stacked in long
    format and the AUC is grouped by column name.
    """
    current = passengers(spark, root)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("double").alias("value"))
                                for c in NUMERIC_FEATURES]))
    long = current.select((~F.col("is_labelled")).cast("int").alias("is_test"), cells.alias("__c")) \
        .select("is_test", "__c.column_name", "__c.value")
    aucs = roc_auc(long, "is_test", "value", group_cols=["column_name"],
                   positives_col="unlabelled_n", negatives_col="labelled_n")
    # A column without any value has no AUC row of its own.
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, NUMERIC_FEATURES))).alias("column_name"))
    return names.join(aucs, "column_name", "left").select(
        "column_name", F.coalesce("labelled_n", F.lit(0)).alias("labelled_n"),
        F.coalesce("unlabelled_n", F.lit(0)).alias("unlabelled_n"), "auc")


def id_origin_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of passenger_id alone for telling unlabelled from labelled passengers."""
    current = passengers(spark, root).select(
        (~F.col("is_labelled")).cast("int").alias("is_test"), "passenger_id")
    aucs = roc_auc(current, "is_test", "passenger_id",
                   positives_col="unlabelled_n", negatives_col="labelled_n")
    return aucs.select("labelled_n", "unlabelled_n", "auc")


ID_ORIGIN_AUC_SQL = f"""
WITH {CURRENT_PASSENGERS_CTE},
s AS (SELECT CASE WHEN is_labelled THEN 0 ELSE 1 END AS is_test, passenger_id AS v FROM passengers),
ranked AS (SELECT is_test, v, rank() OVER (ORDER BY v) AS r, count(*) OVER (PARTITION BY v) AS t FROM s),
mid AS (SELECT is_test, r + (t - 1) / 2.0 AS midrank FROM ranked)
SELECT CAST(count(*) FILTER (WHERE is_test = 0) AS BIGINT) AS labelled_n,
       CAST(count(*) FILTER (WHERE is_test = 1) AS BIGINT) AS unlabelled_n,
       (sum(midrank) FILTER (WHERE is_test = 1)
         - count(*) FILTER (WHERE is_test = 1) * (count(*) FILTER (WHERE is_test = 1) + 1) / 2.0)
         / NULLIF(count(*) FILTER (WHERE is_test = 1) * count(*) FILTER (WHERE is_test = 0), 0) AS auc
FROM mid
"""


def _shift_sql_for(col: str) -> str:
    return f"""
  SELECT '{col}' AS column_name,
         CAST(count(*) FILTER (WHERE is_test = 0) AS BIGINT) AS labelled_n,
         CAST(count(*) FILTER (WHERE is_test = 1) AS BIGINT) AS unlabelled_n,
         (sum(midrank) FILTER (WHERE is_test = 1)
           - count(*) FILTER (WHERE is_test = 1) * (count(*) FILTER (WHERE is_test = 1) + 1) / 2.0)
           / NULLIF(count(*) FILTER (WHERE is_test = 1) * count(*) FILTER (WHERE is_test = 0), 0) AS auc
  FROM (
    SELECT is_test, rank() OVER (ORDER BY v) + (count(*) OVER (PARTITION BY v) - 1) / 2.0 AS midrank
    FROM (SELECT CASE WHEN is_labelled THEN 0 ELSE 1 END AS is_test, CAST({col} AS DOUBLE) AS v
          FROM passengers WHERE {col} IS NOT NULL)
  )"""


COLUMN_SHIFT_AUC_SQL = f"WITH {CURRENT_PASSENGERS_CTE} " + " UNION ALL ".join(
    _shift_sql_for(c) for c in NUMERIC_FEATURES)
