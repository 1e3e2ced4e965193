"""Replay of the survival model over time: what it would have said each week about the passengers new then."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabshift.operators.current import latest_or_conflict
from tabshift.operators.impute import exact_medians
from tabshift.operators.logistic import fit_logistic
from tabshift.operators.metrics import accuracy, roc_auc
from tabshift.plans.survival import FILLED, with_sex_indicator
from tabshift.session import checkpoint_dir
from tabshift.sources.tables import ROSTER_COLUMNS, SURVIVAL_FEATURES, roster_labelled


def weekly_states(records: DataFrame) -> DataFrame:
    """One row per passenger and week with records: the latest of them, the passenger's first week, and the next one.

    ``tied`` marks weeks whose latest records differ, which leave the passenger without a state until the next.
    """
    week = F.date_trunc("week", "recorded_at").cast("date")
    latest = latest_or_conflict(records.withColumn("of", F.struct("passenger_id", week.alias("week"))).drop("passenger_id"), "of")
    passenger = Window.partitionBy("passenger_id")
    return latest.select("of.*", "survived", *[c for c in SURVIVAL_FEATURES if c in latest.columns], "sex",
                         F.col("reason").isNotNull().alias("tied")).withColumns(
        {"first_week": F.min("week").over(passenger), "next_week": F.lead("week").over(passenger.orderBy("week"))})


def backtest(records: DataFrame) -> DataFrame:
    """Per week with new passengers: known and new passengers, and the AUC and accuracy of that week's model.

    A week's model is fit on what was recorded before the week, so later records never change its row.  Each
    passenger is copied once for every later week, and all models are fit in the same passes.
    """
    checkpoint_dir(records.sparkSession)
    states = with_sex_indicator(weekly_states(records.select(*ROSTER_COLUMNS))).checkpoint()
    new = states.filter("week = first_week AND NOT tied").withColumn("week_start", F.col("week"))
    weeks = sorted(r[0] for r in new.select("week").distinct().collect())
    if not weeks:
        return new.select("week_start", *[F.lit(0).cast(t).alias(c) for c, t in (
            ("known", "long"), ("scored", "long"), ("auc", "double"), ("accuracy", "double"))])
    # A state holds for the weeks after its own, up to and with the one that brings the next.
    holds = lambda w: (w > F.col("week")) & (F.col("next_week").isNull() | (w <= F.col("next_week")))
    known = states.filter("NOT tied").withColumn("week_start", F.explode(F.filter(F.array(*map(F.lit, weeks)), holds)))
    medians = exact_medians(known, FILLED, group_cols=["week_start"]).groupBy("week_start").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(f"{c}_median") for c in FILLED]).checkpoint()

    def filled(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(medians), "week_start", "left").withColumns(  # one row per week
            {c: F.coalesce(F.col(c).cast("double"), f"{c}_median", F.lit(0.0)) for c in FILLED})

    models = fit_logistic(filled(known), SURVIVAL_FEATURES, "survived", group_col="week_start")
    chance = reduce(lambda rest, m: F.when(F.col("week_start") == m[0], m[1].probability()).otherwise(rest),
                    models.items(), F.lit(None).cast("double"))
    scored = filled(new).withColumn("score", chance).withColumn("said", (F.col("score") > 0.5).cast("int")).checkpoint()
    right = accuracy(scored, "survived", "said", ["week_start"])
    return (right.join(known.groupBy("week_start").agg(F.count("*").alias("known")), "week_start", "left")
            .join(roc_auc(scored, "survived", "score", group_cols=["week_start"]), "week_start", "left")
            .select("week_start", F.coalesce("known", F.lit(0)).cast("long").alias("known"), F.col("rows").alias("scored"), "auc",
                    F.when(F.col("known") > 0, F.col("accuracy")).alias("accuracy")))


def survival_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well the survival model would have judged each week's new labelled passengers."""
    return backtest(roster_labelled(spark, root))
