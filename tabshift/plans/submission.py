"""From a batch of raw roster files to a submission file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.operators.impute import exact_medians
from tabshift.operators.logistic import fit_logistic
from tabshift.plans.survival import FILLED, fill_with, prediction_lines, with_sex_indicator
from tabshift.session import checkpoint_dir
from tabshift.sources.csv_lines import FIELD_COLUMNS, classify_lines, quarantined_lines, typed_rows
from tabshift.sources.sinks import new_run_folder, write_lines
from tabshift.sources.tables import SURVIVAL_FEATURES, roster_csv_lines


def agreed_passengers(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passengers whose valid lines all agree, the differing lines of the others with a reason).

    A line counts once, whichever files hold it.  Lines with and without an outcome differ.
    """
    distinct = rows.select(*FIELD_COLUMNS.values()).distinct()
    lines = distinct.groupBy("passenger_id").agg(
        F.count("*").alias("__lines"), F.count_if(F.col("survived").isNull()).alias("__open"))
    several = lines.filter("__lines > 1").select("passenger_id", F.when(
        F.col("__open").between(1, F.col("__lines") - 1), "with_and_without_outcome").otherwise("lines_differ").alias("reason"))
    return distinct.join(several, "passenger_id", "left_anti"), distinct.join(several, "passenger_id")


def score_files(lines: DataFrame, out: str) -> DataFrame:
    """Learn survival from the files with outcomes and predict the passengers of the others.

    Writes to ``out``: ``rejected_lines`` and ``conflicting_passengers``, each with a reason, and the
    ``submission`` as CSV text.  Returns passenger_id, probability and the 0/1 prediction ``survived``.
    Without a passenger with an outcome every probability is 0.5.
    """
    classified = classify_lines(lines)
    quarantined_lines(classified).write.parquet(f"{out}/rejected_lines")
    agreed, conflicts = agreed_passengers(typed_rows(classified))
    conflicts.write.parquet(f"{out}/conflicting_passengers")
    agreed = with_sex_indicator(agreed).checkpoint()
    train = agreed.filter("survived IS NOT NULL")
    medians = {c: 0.0 for c in FILLED} | {r["column_name"]: r["median"] for r in exact_medians(train, FILLED).collect()}
    probability = F.lit(0.5) if train.isEmpty() else fit_logistic(
        fill_with(train, medians), SURVIVAL_FEATURES, "survived")[None].probability()
    wanted = fill_with(agreed.filter("survived IS NULL"), {c: 0.0 for c in FILLED})
    predicted = wanted.select("passenger_id", probability.alias("probability")).withColumn(
        "survived", (F.col("probability") > 0.5).cast("int")).checkpoint()
    write_lines(prediction_lines(predicted.select("passenger_id", "survived")), f"{out}/submission")
    return predicted


def csv_files_submission(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Survival of the passengers in the files without outcomes, learnt from those with outcomes.

    The files are written to a new folder under ``out``, by default in the checkpoint folder.
    """
    return score_files(roster_csv_lines(spark, root), new_run_folder(out or f"{checkpoint_dir(spark)}/csv-submission"))
