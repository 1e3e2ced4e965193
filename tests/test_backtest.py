"""Weekly backtest against a version that goes through the weeks one by one."""

import numpy as np
import pandas as pd
import pytest

from conftest import data_root
from tabshift.plans.backtest import backtest, survival_backtest
from tabshift.sources.tables import  roster_labelled


def latest(records: pd.DataFrame) -> pd.DataFrame:
    """Latest record per passenger, without passengers whose latest records differ."""
    last = records[records["recorded_at"] == records.groupby("passenger_id")["recorded_at"].transform("max")]
    return last.drop_duplicates().drop_duplicates("passenger_id", keep=False)


def test_no_records(spark):
    assert backtest(roster_labelled(spark, data_root("odd")).limit(0)).collect() == []
