"""Shared fixtures: a local Spark session, DuckDB over the test tables, and a
frame comparison that ignores row order."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("fcst_hourly", "obs_hourly", "dst_periods", "station_ref")


def data_dir(sf: str) -> str:
    return os.path.join(DATA_ROOT, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="forecheck-test-")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("forecheck-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("forecheck.output.dir", os.path.join(scratch, "out"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def duck():
    cons = {}

    def get(sf: str):
        if sf not in cons:
            con = duckdb.connect()
            for t in TABLES:
                p = os.path.join(data_dir(sf), f"{t}.parquet")
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
            cons[sf] = con
        return cons[sf]

    return get


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns and the same multiset of rows; floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((tuple(_norm(v) for v in r) for r in actual.itertuples(index=False)), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)), key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(actual.columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None or va is ve, (i, c, va, ve, ra, re_)
                if va is not None:
                    assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), (i, c, va, ve, ra, re_)
            else:
                assert va == ve, (i, c, va, ve, ra, re_)
