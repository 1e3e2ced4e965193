"""Feature selection keeps a planted signal and rejects noise."""

from pyspark.sql import functions as F
from tabshift.operators import selection
from tabshift.operators.selection import boruta, decide


def test_planted_feature_kept_and_noise_rejected(spark):
    # Made-up rows: the label follows `signal`; `noise` is a hash unrelated to it.
    df = spark.range(0, 3000).select(
        F.col("id"),
        (F.pmod(F.xxhash64(F.col("id"), F.lit(1)), F.lit(1000)) / 1000.0).alias("signal"),
        (F.pmod(F.xxhash64(F.col("id"), F.lit(2)), F.lit(1000)) / 1000.0).alias("noise"))
    df = df.withColumn("y", (F.col("signal") > 0.6).cast("int"))
    out = {r.feature: r.decision for r in boruta(df, "id", "y", ["signal", "noise"], rounds=8,
                                                 num_trees=20).collect()}
    assert out["signal"] == "confirmed"
    assert out["noise"] != "confirmed"


def test_decisions():
    level = 0.05 / 6
    assert [decide(h, 7, level) for h in (0, 1, 6, 7)] == ["rejected", "tentative", "tentative", "confirmed"]
    assert decide(9, 10, 0.05 / 6) == "tentative" and decide(12, 13, level) == "confirmed"
