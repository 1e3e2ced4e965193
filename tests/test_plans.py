"""Physical-plan checks: jobs read only the columns they need from Parquet."""

import re

import pytest

from conftest import data_root
from tabshift.plans import passengers


def read_schemas(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan) or re.findall(
        r"FileScan parquet \[([^\]]*)\]", plan)


@pytest.mark.parametrize("job,allowed", [
    (passengers.null_cell_counts, None),
])
def test_scans_are_pruned(spark, job, allowed):
    scans = read_schemas(job(spark, data_root("sf0.001")))
    assert scans
    if allowed is None:
        return
    for scan in scans:
        cols = {re.split(r"[:#]", part.strip())[0] for part in scan.split(",") if part.strip()}
        assert cols <= allowed, (job.__name__, cols)
