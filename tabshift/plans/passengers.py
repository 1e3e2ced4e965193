"""Passenger-level jobs: stacking, current records, checks, fills and simple summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.functions.text import indicator
from tabshift.operators.current import (conflicting_records, current_labelled, current_passengers,
                                        repeat_report, stack_rosters)
from tabshift.operators.impute import approx_medians, exact_medians, fill_values
from tabshift.operators.ordering import with_ordinal
from tabshift.plans.sql import CURRENT_LABELLED_CTE, CURRENT_PASSENGERS_CTE
from tabshift.sources.sinks import write_versioned
from tabshift.sources.tables import (NUMERIC_FEATURES, ROSTER_COLUMNS, hometowns, read_table,
                                     roster_labelled, roster_unlabelled)


def passengers(spark: SparkSession, root: str) -> DataFrame:
    """Current record of every passenger of either roster (see ``roster_current``)."""
    return current_passengers(roster_labelled(spark, root), roster_unlabelled(spark, root))


def labelled_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Current record of every passenger of the labelled roster."""
    return current_labelled(roster_labelled(spark, root))


def roster_union(spark: SparkSession, root: str) -> DataFrame:
    """Every row of both rosters, matched by column name; unlabelled rows have null survived."""
    return roster_labelled(spark, root).unionByName(
        roster_unlabelled(spark, root), allowMissingColumns=True).select(*ROSTER_COLUMNS)


ROSTER_UNION_SQL = """
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked,
       recorded_at FROM roster_labelled
UNION ALL
SELECT passenger_id, CAST(NULL AS INTEGER), pclass, name, sex, age, sibsp, parch, ticket, fare, cabin,
       embarked, recorded_at FROM roster_unlabelled
"""


def origin_marked(spark: SparkSession, root: str) -> DataFrame:
    """Current passengers flagged 0 (labelled roster) or 1 (unlabelled), outcome removed."""
    cols = [c for c in ROSTER_COLUMNS if c != "survived"]
    return passengers(spark, root).select(
        *cols, (~F.col("is_labelled")).cast("int").alias("is_test"))


ORIGIN_MARKED_SQL = f"""
WITH {CURRENT_PASSENGERS_CTE}
SELECT passenger_id, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked, recorded_at,
       CAST(NOT is_labelled AS INTEGER) AS is_test
FROM passengers
"""


def roster_current(spark: SparkSession, root: str) -> DataFrame:
    """One current record per passenger of either roster; conflicting passengers left out."""
    return passengers(spark, root)


ROSTER_CURRENT_SQL = f"""
WITH {CURRENT_PASSENGERS_CTE}
SELECT * FROM passengers
"""


def roster_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Latest records of the passengers left out of the current roster, with the reason."""
    return conflicting_records(
        stack_rosters(roster_labelled(spark, root), roster_unlabelled(spark, root)),
        source_col="is_labelled")


def write_current_roster(spark: SparkSession, root: str, out_base: str) -> dict[str, str]:
    """Write the current roster and its quarantine as new runs under ``out_base``.

    Returns the two run folders.  Each run is a fresh folder, so re-running
    after a stop writes the same tables again without touching earlier output.
    """
    current = write_versioned(roster_current(spark, root), f"{out_base.rstrip('/')}/current")
    quarantine = write_versioned(roster_conflicts(spark, root), f"{out_base.rstrip('/')}/conflicts")
    return {"current": current, "conflicts": quarantine}


def roster_row_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Number current passengers 0..n-1 by record time, then passenger id."""
    current = passengers(spark, root).select("passenger_id", "recorded_at")
    return with_ordinal(current, [F.col("recorded_at"), F.col("passenger_id")], "ordinal")


ROSTER_ROW_ORDINAL_SQL = f"""
WITH {CURRENT_PASSENGERS_CTE}
SELECT passenger_id, recorded_at,
       CAST(row_number() OVER (ORDER BY recorded_at, passenger_id) - 1 AS BIGINT) AS ordinal
FROM passengers
"""


def roster_repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Per roster: rows, passengers, exact repeats, corrected and conflicting passengers."""
    lab = repeat_report(roster_labelled(spark, root)).select(F.lit("labelled").alias("roster"), "*")
    unl = repeat_report(roster_unlabelled(spark, root)).select(F.lit("unlabelled").alias("roster"), "*")
    return lab.unionByName(unl)


def _repeat_sql(table: str, name: str) -> str:
    return f"""
SELECT '{name}' AS roster,
  (SELECT CAST(count(*) AS BIGINT) FROM {table}) AS rows,
  (SELECT CAST(count(DISTINCT passenger_id) AS BIGINT) FROM {table}) AS passengers,
  (SELECT CAST(count(*) AS BIGINT) FROM {table}) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {table})) AS repeat_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT passenger_id FROM (SELECT DISTINCT * FROM {table})
     GROUP BY passenger_id HAVING count(*) >= 2)) AS corrected,
  (SELECT CAST(count(*) AS BIGINT) FROM (
     SELECT d.passenger_id FROM (SELECT DISTINCT * FROM {table}) d
     JOIN (SELECT passenger_id, max(recorded_at) AS m FROM {table} GROUP BY 1) l
       ON d.passenger_id = l.passenger_id AND d.recorded_at = l.m
     GROUP BY d.passenger_id HAVING count(*) >= 2)) AS conflicts
"""


ROSTER_REPEAT_REPORT_SQL = (_repeat_sql("roster_labelled", "labelled") + " UNION ALL " +
                            _repeat_sql("roster_unlabelled", "unlabelled"))


def _null_counts(df: DataFrame, table: str) -> DataFrame:
    def missing(field):
        c = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            return c.isNull() | F.isnan(c)
        return c.isNull()
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(missing(f)).alias(f.name) for f in df.schema.fields])
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                         F.col(f.name).alias("nulls")) for f in df.schema.fields]))
    return counts.select(F.lit(table).alias("table_name"), F.col("__rows").alias("rows"),
                         cells.alias("__c")).select(
        "table_name", "__c.column_name", F.col("rows").cast("long").alias("rows"),
        F.col("__c.nulls").cast("long").alias("nulls"))


def null_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells per column of both rosters and the hometown list (NaN counts as missing)."""
    parts = [_null_counts(read_table(spark, root, t), t)
             for t in ("roster_labelled", "roster_unlabelled", "hometowns")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def class_sex_survival_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Deaths and survivals of labelled passengers per (ticket class, sex)."""
    lab = labelled_passengers(spark, root).filter(
        F.col("pclass").isNotNull() & F.col("sex").isNotNull() & F.col("survived").isNotNull())
    return lab.groupBy("pclass", "sex").agg(
        F.count_if(F.col("survived") == 0).alias("died"),
        F.count_if(F.col("survived") == 1).alias("lived"))


CLASS_SEX_SURVIVAL_CROSSTAB_SQL = f"""
WITH {CURRENT_LABELLED_CTE}
SELECT pclass, sex, CAST(count(*) FILTER (WHERE survived = 0) AS BIGINT) AS died,
       CAST(count(*) FILTER (WHERE survived = 1) AS BIGINT) AS lived
FROM passengers WHERE pclass IS NOT NULL AND sex IS NOT NULL AND survived IS NOT NULL
GROUP BY pclass, sex
"""


def sex_rule_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of predicting survival for women and death for men."""
    predicted = F.when(F.col("sex") == "female", 1).otherwise(0)
    lab = labelled_passengers(spark, root)
    return lab.agg(F.count(F.lit(1)).alias("passengers"),
                   F.count_if(predicted == F.col("survived")).alias("correct")).withColumn(
        "accuracy", F.try_divide(F.col("correct"), F.col("passengers")))


SEX_RULE_ACCURACY_SQL = f"""
WITH {CURRENT_LABELLED_CTE}
SELECT CAST(count(*) AS BIGINT) AS passengers,
       CAST(count(*) FILTER (WHERE (CASE WHEN sex = 'female' THEN 1 ELSE 0 END) = survived) AS BIGINT) AS correct,
       CAST(count(*) FILTER (WHERE (CASE WHEN sex = 'female' THEN 1 ELSE 0 END) = survived) AS DOUBLE)
         / NULLIF(count(*), 0) AS accuracy
FROM passengers
"""


def scoring_zero_fill(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled passengers' model features with every null replaced by 0."""
    unl = passengers(spark, root).filter(~F.col("is_labelled"))
    feats = unl.select("passenger_id", "pclass", indicator("sex", "male").alias("sex_int"),
                       "age", "sibsp", "parch", "fare")
    return feats.na.fill(0, ["pclass", "sex_int", "sibsp", "parch"]).na.fill(0.0, ["age", "fare"])


SCORING_ZERO_FILL_SQL = f"""
WITH {CURRENT_PASSENGERS_CTE}
SELECT passenger_id, coalesce(pclass, 0) AS pclass, CAST(sex = 'male' AS INTEGER) AS sex_int,
       coalesce(age, 0.0) AS age, coalesce(sibsp, 0) AS sibsp, coalesce(parch, 0) AS parch,
       coalesce(fare, 0.0) AS fare
FROM passengers WHERE NOT is_labelled
"""


def median_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing ages and fares filled with their exact pooled medians over all current passengers."""
    current = passengers(spark, root).select("passenger_id", "age", "fare")
    values = fill_values(exact_medians(current, ["age", "fare"]), ["age", "fare"])
    return current.select(
        "passenger_id",
        F.coalesce(F.col("age"), F.lit(values["age"])).alias("age_filled"),
        F.coalesce(F.col("fare"), F.lit(values["fare"])).alias("fare_filled"))


MEDIAN_FILL_SQL = f"""
WITH {CURRENT_PASSENGERS_CTE}
SELECT passenger_id, coalesce(age, (SELECT median(age) FROM passengers)) AS age_filled,
       coalesce(fare, (SELECT median(fare) FROM passengers)) AS fare_filled
FROM passengers
"""


def approx_median_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing ages and fares filled with approximate pooled medians (mergeable sketches)."""
    current = passengers(spark, root).select("passenger_id", "age", "fare")
    values = approx_medians(current, ["age", "fare"])
    return current.select(
        "passenger_id",
        F.coalesce(F.col("age"), F.lit(values["age"])).alias("age_filled"),
        F.coalesce(F.col("fare"), F.lit(values["fare"])).alias("fare_filled"))


def origin_median_compare(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric column: median and missing share in each roster's current passengers."""
    current = passengers(spark, root)
    medians = exact_medians(current, NUMERIC_FEATURES, group_cols=["is_labelled"])
    med = medians.groupBy("column_name").agg(
        F.max(F.when(F.col("is_labelled"), F.col("median"))).alias("labelled_median"),
        F.max(F.when(~F.col("is_labelled"), F.col("median"))).alias("unlabelled_median"))
    shares = current.groupBy("is_labelled").agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in NUMERIC_FEATURES])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("__nulls"))
                                for c in NUMERIC_FEATURES]))
    long = shares.select("is_labelled", "__n", cells.alias("__c")).select(
        "is_labelled", "__n", "__c.column_name", "__c.__nulls")
    share = F.col("__nulls") / F.col("__n")
    null_share = long.groupBy("column_name").agg(
        F.max(F.when(F.col("is_labelled"), share)).alias("labelled_null_share"),
        F.max(F.when(~F.col("is_labelled"), share)).alias("unlabelled_null_share"))
    names = spark.createDataFrame([(c,) for c in NUMERIC_FEATURES], "column_name string")
    return (names.join(med, "column_name", "left").join(null_share, "column_name", "left")
            .select("column_name", "labelled_median", "unlabelled_median",
                    "labelled_null_share", "unlabelled_null_share"))


ORIGIN_MEDIAN_COMPARE_SQL = f"""
WITH {CURRENT_PASSENGERS_CTE},
long AS (
  SELECT is_labelled, 'pclass' AS column_name, CAST(pclass AS DOUBLE) AS v FROM passengers UNION ALL
  SELECT is_labelled, 'age', age FROM passengers UNION ALL
  SELECT is_labelled, 'sibsp', CAST(sibsp AS DOUBLE) FROM passengers UNION ALL
  SELECT is_labelled, 'parch', CAST(parch AS DOUBLE) FROM passengers UNION ALL
  SELECT is_labelled, 'fare', fare FROM passengers
)
SELECT column_name,
       median(v) FILTER (WHERE is_labelled) AS labelled_median,
       median(v) FILTER (WHERE NOT is_labelled) AS unlabelled_median,
       CAST(count(*) FILTER (WHERE is_labelled AND v IS NULL) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE is_labelled), 0) AS labelled_null_share,
       CAST(count(*) FILTER (WHERE NOT is_labelled AND v IS NULL) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE NOT is_labelled), 0) AS unlabelled_null_share
FROM long GROUP BY column_name
"""


def approx_age_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate age quartiles per (ticket class, sex) from mergeable quantile sketches."""
    aged = passengers(spark, root).filter(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return aged.groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("passengers_with_age"), q.alias("__q")).select(
        "pclass", "sex", "passengers_with_age",
        F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"))
