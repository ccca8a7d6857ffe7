"""Monthly backtest on made-up rows, against fits on the plain rows."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest
from forecheck.plans.backtest import backtest
from forecheck.plans.models import LOGISTIC


def test_rows_are_not_copied_for_later_months(spark, monkeypatch, capsys):
    kept = []
    monkeypatch.setattr("forecheck.plans.backtest.cut_lineage", lambda df: kept.append(df) or df)
    rows = [("A", datetime.datetime(2019, m, 1), m % 2, float(m)) for m in range(1, 7)]
    backtest(spark.createDataFrame(rows, "stationcode string, ept timestamp_ntz, fcst_quality int, a double"), ["a"])
    for df in kept:
        df.explain()
    assert "explode(" not in capsys.readouterr().out
