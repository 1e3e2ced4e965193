"""Streaming ingest of raw roster CSV lines.

A file's header (line 1) may arrive after some of its data lines.  Each micro-batch adds the headers that
it brings to a table with one row per file, and joins its lines, and those still waiting, with that table.
Lines with a header are parsed by the rules of the batch ingest; the others wait for the next batch.
Every table is written once per micro-batch, so a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.sources.csv_lines import classify_with_header, headers_of, quarantined_lines, typed_rows
from tabshift.streaming.batches import read_batch, read_log, upsert_batch, write_batch
from tabshift.streaming.rosters import FILES_PER_BATCH, fresh_work_folder, run_available

LINE_SCHEMA = "file_name string, line_no long, line string"
ROW_SCHEMA = ("file_name string, line_no long, passenger_id long, survived int, pclass int, name string, "
              "sex string, age double, sibsp int, parch int, ticket string, fare double, cabin string, "
              "embarked string")
# Parts into which the lines of one file are split for the join with its header.
FILE_PARTS = 32


def with_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each line with its file's ``header``, null if unknown; a long file is spread over several tasks."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(FILE_PARTS - 1)))
    part = F.pmod(F.xxhash64("line_no"), F.lit(FILE_PARTS)).cast("int")
    return (lines.withColumn("__part", part)
            .join(headers.withColumn("__part", parts), ["file_name", "__part"], "left").drop("__part"))


def _ingest(work: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert_batch(headers_of(batch).dropDuplicates(["file_name"]), f"{work}/headers", batch_id, "file_name")
        lines = batch
        if batch_id > 0:
            lines = lines.unionByName(read_batch(spark, f"{work}/waiting", batch_id - 1))
        matched = with_header(lines, read_batch(spark, f"{work}/headers", batch_id))
        classified = classify_with_header(matched.where("header IS NOT NULL")).persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(typed_rows(classified), f"{work}/rows", batch_id)
        write_batch(quarantined_lines(classified), f"{work}/quarantine", batch_id)
        classified.unpersist()
        write_batch(matched.where("header IS NULL").drop("header"), f"{work}/waiting", batch_id)
    return write


def run_csv_stream(spark: SparkSession, folder: str, work: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest every available ``roster_csv_lines`` file in ``folder``; returns all typed rows under ``work``."""
    lines = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .parquet(f"{folder.rstrip('/')}/roster_csv_lines*.parquet"))
    run_available(lines, _ingest(work), f"{work}/checkpoint", mode="append")
    return read_log(spark, f"{work}/rows", ROW_SCHEMA)


def csv_lines_stream_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the raw CSV lines and return the typed rows once all lines are in."""
    return run_csv_stream(spark, root, work or fresh_work_folder(spark, "csv-ingest"))
