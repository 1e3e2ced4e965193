"""Which validation holdout foretells how a survival model does on passengers unlike those it learnt from?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabshift.operators.impute import exact_medians
from tabshift.operators.logistic import fit_logistic
from tabshift.operators.metrics import roc_auc
from tabshift.operators.shift import DEFAULT_CANDIDATES
from tabshift.operators.split import score_holdout
from tabshift.plans.adversarial import origin_scores
from tabshift.plans.survival import FILLED, with_sex_indicator
from tabshift.session import checkpoint_dir
from tabshift.sources.tables import SURVIVAL_FEATURES


def compare_holdouts(marked: DataFrame, fraction: float = 0.10, seed: int = 42, candidates=DEFAULT_CANDIDATES) -> DataFrame:
    """One row per way to cut a holdout: its AUC, and the same model's AUC on the shifted passengers.

    ``marked`` holds labelled passengers, the shifted ones with ``is_test`` = 1.  The holdouts are the other
    passengers most like the shifted ones, those least like them, and a random share.  For each, the survival
    model is fit on the rest, whose medians fill all gaps.  Outcomes of shifted passengers are only judged against.
    ``high_fare_share`` is the holdout's share of fares above the median of all.
    """
    checkpoint_dir(marked.sparkSession)
    # Each passenger is copied once per holdout, so only what the models need is kept.
    marked = with_sex_indicator(marked).select("passenger_id", "is_test", "survived", *SURVIVAL_FEATURES).checkpoint()
    known = marked.filter("is_test = 0").select("passenger_id").join(
        origin_scores(marked, candidates).scores.select("passenger_id", "test_score"), "passenger_id").checkpoint()
    # Each order ends with the rows to hold out.
    orders = {"most_alike": F.col("test_score"), "least_alike": -F.col("test_score"),
              "random": F.xxhash64(F.lit(seed), "passenger_id")}
    cuts = None
    for name, order in orders.items():
        cut = score_holdout(known.select("passenger_id", order.alias("place")), "passenger_id", "place", fraction, descending=False)
        cut = cut.select("passenger_id", "split", F.lit(name).alias("holdout"))
        cuts = cut if cuts is None else cuts.unionByName(cut)
    copies = marked.withColumn("holdout", F.explode(F.array(*map(F.lit, orders)))).join(
        cuts, ["passenger_id", "holdout"], "left").withColumn("split", F.coalesce("split", F.lit("shifted")))
    medians = exact_medians(copies.filter("split = 'train'"), FILLED, group_cols=["holdout"]).groupBy("holdout").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(f"{c}_median") for c in FILLED])
    middle = {r["column_name"]: r["median"] for r in exact_medians(marked, ["fare"]).collect()}.get("fare")
    rows = copies.withColumn("high_fare", F.coalesce(F.col("fare") > F.lit(middle), F.lit(False)).cast("int")).join(
        F.broadcast(medians), "holdout", "left").withColumns(  # one row per holdout
        {c: F.coalesce(F.col(c).cast("double"), f"{c}_median", F.lit(0.0)) for c in FILLED}).checkpoint()
    score = F.lit(None).cast("double")
    for name, model in fit_logistic(rows.filter("split = 'train'"), SURVIVAL_FEATURES, "survived", group_col="holdout").items():
        score = F.when(F.col("holdout") == name, model.probability()).otherwise(score)
    judged = rows.filter("split != 'train'").withColumn("score", score)
    aucs = roc_auc(judged, "survived", "score", ["holdout", "split"]).groupBy("holdout").agg(
        *[F.max(F.when(F.col("split") == s, F.col("auc"))).alias(f"{s}_auc") for s in ("holdout", "shifted")])
    sizes = rows.groupBy("holdout").agg(F.count_if(F.col("split") == "holdout").alias("holdout_rows"),
                                        F.avg(F.when(F.col("split") == "holdout", F.col("high_fare"))).alias("high_fare_share"))
    return sizes.join(aucs, "holdout", "left")
