"""Structured Streaming jobs over roster records.

Roster records arrive as files.  Per passenger the stream keeps its greatest and smallest record among
those with the latest time, by the same aggregation as the batch job, so a late record never replaces a
newer one and different records with the same time show up as a conflict.  The state lives in the
checkpointed state store; every micro-batch puts the passengers that it touched into a table by key.

Each job takes a ``work`` folder for its table and checkpoint.  Run again with the same folder, it goes on
where it stopped; without one it starts in a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.functions.text import indicator
from tabshift.operators.current import latest_or_conflict, stack_rosters
from tabshift.operators.logistic import LogisticModel
from tabshift.plans.passengers import labelled_passengers
from tabshift.plans.survival import fit_survival_model
from tabshift.plans.tickets import ticket_group_summary_of
from tabshift.session import checkpoint_dir
from tabshift.sources.tables import ROSTER_COLUMNS, nan_to_null
from tabshift.streaming.batches import read_newest, table_writer, write_batch

# Most files of a table that one micro-batch takes.
FILES_PER_BATCH = 1000


def roster_stream(spark: SparkSession, folder: str, table: str,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream one roster table of ``folder``, stored as single files or as folders of part files."""
    files = f"{folder.rstrip('/')}/{table}*.parquet"
    return nan_to_null(spark.readStream.schema(spark.read.parquet(files).schema)
                       .option("maxFilesPerTrigger", files_per_batch).parquet(files))


def both_rosters_stream(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Records of both rosters as one stream with ``is_labelled``."""
    return stack_rosters(roster_stream(spark, folder, "roster_labelled", files_per_batch),
                         roster_stream(spark, folder, "roster_unlabelled", files_per_batch))


def fresh_work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a stream's table and checkpoint, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def run_available(stream: DataFrame, write, checkpoint: str, mode: str = "update") -> None:
    """Process all files that are there and stop."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_of(table: DataFrame) -> DataFrame:
    """The current roster: passengers of the maintained table without a conflict."""
    return table.where("reason IS NULL").drop("reason", "tied")


def conflicts_of(table: DataFrame) -> DataFrame:
    """The quarantine: the first and last of each conflicting passenger's latest records, with the reason."""
    held = table.where("reason IS NOT NULL")
    own = held.drop("tied")
    other = held.where("tied IS NOT NULL").select("passenger_id", "reason", "tied.*")
    return own.unionByName(other)


def run_roster_upserts(spark: SparkSession, folder: str, work: str, files_per_batch: int = FILES_PER_BATCH,
                       then=None) -> DataFrame:
    """Bring the roster table under ``work`` up to date with the files in ``folder``; returns the table."""
    records = both_rosters_stream(spark, folder, files_per_batch)
    run_available(latest_or_conflict(records, source_col="is_labelled"),
                  table_writer(f"{work}/roster", "passenger_id", then), f"{work}/checkpoint")
    return read_newest(spark, f"{work}/roster")


def roster_upsert_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream both rosters into the current-roster table; return the table once all records are in."""
    return current_of(run_roster_upserts(spark, root, work or fresh_work_folder(spark, "roster-upsert")))


def ticket_counts_stream(spark: SparkSession, root: str, work: str | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream both rosters, keeping the ticket groups' counts of current passengers up to date."""
    work = work or fresh_work_folder(spark, "ticket-counts")

    def count(table: DataFrame, batch_id: int) -> None:
        write_batch(ticket_group_summary_of(current_of(table)), f"{work}/counts", batch_id)

    run_roster_upserts(spark, root, work, files_per_batch, then=count)
    return read_newest(spark, f"{work}/counts")


def scored_records(records: DataFrame, model: LogisticModel) -> DataFrame:
    """Score each passenger's latest record; missing features count as 0, conflicts get no score."""
    feats = records.withColumn("sex_int", indicator("sex", "male"))
    feats = feats.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in model.features})
    scored = feats.select("passenger_id", F.when(F.col("reason").isNull(), model.probability()).alias("probability"))
    return scored.withColumn("survived", (F.col("probability") > 0.5).cast("int"))


def unlabelled_scoring_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Score unlabelled records as they stream in with a model fit beforehand on the labelled roster."""
    model, _ = fit_survival_model(labelled_passengers(spark, root))
    work = work or fresh_work_folder(spark, "unlabelled-scoring")
    records = roster_stream(spark, root, "roster_unlabelled").select(*[c for c in ROSTER_COLUMNS if c != "survived"])
    run_available(scored_records(latest_or_conflict(records), model),
                  table_writer(f"{work}/scores", "passenger_id"), f"{work}/checkpoint")
    return read_newest(spark, f"{work}/scores").where("probability IS NOT NULL")


def hourly_counts(records: DataFrame) -> DataFrame:
    """Rows per hour of record time, labelled and unlabelled (a streaming aggregation).

    No watermark: a late row days older than the rest still lands in its own
    hour.  The state holds one row per distinct hour, which stays small.
    """
    return records.groupBy(F.window("recorded_at", "1 hour").start.alias("window_start")).agg(
        F.count_if(F.col("is_labelled")).alias("labelled_rows"),
        F.count_if(~F.col("is_labelled")).alias("unlabelled_rows"))


def hourly_record_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream both rosters and count records per hour; return the final counts."""
    work = work or fresh_work_folder(spark, "hourly-counts")
    run_available(hourly_counts(both_rosters_stream(spark, root)),
                  table_writer(f"{work}/hours", "window_start"), f"{work}/checkpoint")
    return read_newest(spark, f"{work}/hours")
