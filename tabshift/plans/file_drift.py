"""Do newly arrived roster files hold passengers unlike those that the current models know?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabshift.operators.ordering import with_ordinal, with_running_sum
from tabshift.operators.shift import EstimatorCandidate, ForestCandidate, LogisticCandidate, adversarial_scores
from tabshift.operators.tables import numeric_columns
from tabshift.plans.passengers import passengers
from tabshift.session import checkpoint_dir
from tabshift.sources.csv_lines import FIELD_COLUMNS, classify_lines, typed_rows
from tabshift.sources.tables import roster_csv_lines


def default_candidates() -> tuple:
    """Random forest, boosted trees and logistic regression; a later one wins a tie.  Needs a running session."""
    return ForestCandidate(), EstimatorCandidate("boosted_trees", GBTClassifier(seed=7)), LogisticCandidate()


def file_drift(arrivals: DataFrame, current: DataFrame, candidates=None, types: type | tuple[type, ...] = NumericType,
               fill=F.avg, exclude: Sequence[str] = ("passenger_id", "survived")) -> tuple[DataFrame, DataFrame]:
    """(drift per file, every candidate's AUC per fold with the winner).

    Classifiers learn to tell the ``arrivals`` of all files from the ``current`` passengers; each row is scored by
    a model that has not seen it.  ``auc`` is the chance that an arrival of the file scores above a passenger of
    the roster, ties counting half: 0.5 means no drift.  Features are the current table's columns of the given
    ``types``, less ``exclude``; ``fill`` is the rule for gaps (see ``operators.shift.fill_features``).
    Equal rows of one file count once.  Fewer than five arrivals or passengers are an error.
    """
    checkpoint_dir(current.sparkSession)
    features = numeric_columns(current, exclude, types)
    fields = list(FIELD_COLUMNS.values())
    new = with_ordinal(arrivals.select("file_name", *fields).distinct(), ["file_name", *fields], "place")
    # Both sides get keys of their own, since an arrival may be a passenger of the roster.
    new = new.select(F.concat(F.lit("arrival "), "place").alias("row"), F.lit(1).alias("arrived"), "file_name", *features)
    old = current.select(F.concat(F.lit("passenger "), "passenger_id").alias("row"), F.lit(0).alias("arrived"), *features)
    both = new.unionByName(old, allowMissingColumns=True).checkpoint()
    result = adversarial_scores(both, "row", features, "arrived", candidates or default_candidates(), fill)
    scores = result.scores.select("row", "test_score").join(both.select("row", "arrived", "file_name"), "row").checkpoint()
    # Roster passengers at and below each score, so that files need not each meet the whole roster.
    levels = with_running_sum(scores.groupBy("test_score").agg(F.count_if(F.col("arrived") == 0).alias("level")),
                              ["test_score"], {"below": "level"}).checkpoint()
    beaten = (F.col("below") + F.col("level") / 2) / levels.agg(F.sum("level")).first()[0]
    report = scores.filter("arrived = 1").join(levels, "test_score").groupBy("file_name").agg(
        F.count("*").alias("arrivals"), F.avg("test_score").alias("mean_score"), F.avg(beaten).alias("auc"))
    return report, result.fold_report


def roster_file_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per raw roster file: how far its valid lines differ from the current passengers."""
    checkpoint_dir(spark)
    return file_drift(typed_rows(classify_lines(roster_csv_lines(spark, root))), passengers(spark, root))[0]
