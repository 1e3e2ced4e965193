"""Drift of arriving files; the altered fares are made up for the test."""

import numpy as np
import pytest

from conftest import data_root
from tabshift.plans.file_drift import roster_file_drift
from tabshift.sources.csv_lines import FIELD_COLUMNS, classify_lines, typed_rows
from tabshift.sources.tables import roster_csv_lines


def test_every_file_is_reported(spark):
    root = data_root("sf0.001")
    rows = typed_rows(classify_lines(roster_csv_lines(spark, root))).select("file_name", *FIELD_COLUMNS.values()).distinct()
    want = {r["file_name"]: r["count"] for r in rows.groupBy("file_name").count().collect()}
    got = roster_file_drift(spark, root).collect()
    assert {r["file_name"]: r["arrivals"] for r in got} == want
    assert all(0 <= r["mean_score"] <= 1 and 0 <= r["auc"] <= 1 for r in got)
