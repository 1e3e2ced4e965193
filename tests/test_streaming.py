"""Streaming jobs: final tables equal the batch jobs, whatever the batching or restarts."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tabshift.streaming import rosters


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_folder(spark):
    """The odd tables cut into several files, late rows first, to stream in many batches."""
    root = data_root("odd")
    folder = tempfile.mkdtemp(prefix="tabshift-stream-")
    for table in ("roster_labelled", "roster_unlabelled"):
        df = spark.read.parquet(f"{root}/{table}.parquet")
        parts = df.orderBy(F.col("recorded_at").desc()).randomSplit([1.0] * 4, seed=3)
        for i, part in enumerate(parts):
            part.coalesce(1).write.parquet(f"{folder}/tmp-{table}-{i}")
            src = [f for f in os.listdir(f"{folder}/tmp-{table}-{i}") if f.endswith(".parquet")][0]
            os.link(f"{folder}/tmp-{table}-{i}/{src}", f"{folder}/{table}-{i}.parquet")
    return folder


def test_conflict_within_one_batch(spark):
    """Two different records of one time, and a passenger of both rosters, first seen in the same batch."""
    folder = tempfile.mkdtemp(prefix="tabshift-stream-")
    row = spark.read.parquet(f"{data_root('sf0.001')}/roster_labelled.parquet").limit(1)
    tied = row.unionByName(row.withColumn("fare", F.lit(-1.0)))
    both = row.withColumn("passenger_id", F.lit(-5).cast("long"))
    plain = row.withColumn("passenger_id", F.lit(-6).cast("long"))
    tied.unionByName(both).unionByName(plain).write.parquet(f"{folder}/roster_labelled.parquet")
    both.drop("survived").write.parquet(f"{folder}/roster_unlabelled.parquet")
    table = rosters.run_roster_upserts(spark, folder, tempfile.mkdtemp(prefix="tabshift-work-"))
    assert [r.passenger_id for r in rosters.current_of(table).collect()] == [-6]
    reasons = sorted(r.reason for r in rosters.conflicts_of(table).collect())
    assert reasons.count("tied_latest") == 2 and "several_sources" in reasons


def test_csv_stream_with_late_headers(spark):
    root = data_root("sf0.01")
    lines = spark.read.parquet(f"{root}/roster_csv_lines.parquet")
    folder = tempfile.mkdtemp(prefix="tabshift-csv-")
    # Headers come last: data lines first, then every file's line 1.
    for i, part in enumerate([lines.filter("line_no > 1"), lines.filter("line_no = 1")]):
        part.coalesce(1).write.parquet(f"{folder}/tmp-{i}")
        src = [f for f in os.listdir(f"{folder}/tmp-{i}") if f.endswith(".parquet")][0]
        os.link(f"{folder}/tmp-{i}/{src}", f"{folder}/roster_csv_lines-{i}.parquet")
    from tabshift.plans import csv_jobs
    from tabshift.streaming import csv_stream
    work = tempfile.mkdtemp(prefix="tabshift-work-")
    got = csv_stream.run_csv_stream(spark, folder, work, files_per_batch=1)
    same(got, csv_jobs.roster_csv_ingest(spark, root))
    assert csv_stream.csv_lines_stream_ingest(spark, data_root("sf0.001")).count() == \
        csv_jobs.roster_csv_ingest(spark, data_root("sf0.001")).count()
