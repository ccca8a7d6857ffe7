"""Feed files in other layouts load to the same typed rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from forecheck.functions.names import sanitize_names
from forecheck.plans import inputs
from forecheck.settings import VerificationSettings
from forecheck.sources.feeds import check_forecasts, read_feed_files, read_table, typed_observations_with_id
from tests.conftest import assert_same_rows, data_dir


def test_csv_feed_with_index_column_loads_like_parquet(spark):
    d = data_dir("sf0.001")
    raw = read_table(spark, d, "fcst_hourly")
    out = tempfile.mkdtemp(prefix="run-csv-")
    # an unnamed leading index column and a shuffled column order, as exported files may have
    shuffled = raw.select(F.monotonically_increasing_id().alias("_c0"), *reversed(raw.columns))
    shuffled.write.mode("overwrite").option("header", True).csv(os.path.join(out, "feed"))
    csv = read_feed_files(spark, [os.path.join(out, "feed")])
    a = check_forecasts(csv)[0].toPandas()
    b = check_forecasts(raw)[0].toPandas()
    assert_same_rows(a, b)


def test_station_filter_keeps_only_listed_stations(spark):
    d = data_dir("sf0.001")
    v = inputs.verified(spark, d, VerificationSettings(stations=("QAAB",)))
    assert {r[0] for r in v.select("stationcode").distinct().collect()} == {"QAAB"}


def test_sanitize_names(spark):
    df = spark.createDataFrame([(1, 2)], "`a[1]` int, `b<c` int")
    assert sanitize_names(df).columns == ["a_1_", "b_c"]
    with pytest.raises(ValueError):
        sanitize_names(spark.createDataFrame([(1, 2)], "`a[` int, `a<` int"))


@pytest.mark.parametrize("changes", [False, True])
def test_forecast_side_is_built_once(spark, capsys, changes):
    # the matched and unmatched halves of the observation join share one
    # forecast shuffle instead of scanning and de-duplicating the feed twice
    v = inputs.verified(spark, data_dir("sf0.001"), changes=changes)
    v.collect()
    capsys.readouterr()
    v.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_times_are_parsed_once(spark, capsys):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/fcst_hourly.parquet")
    check_forecasts(raw)[0].filter("year(ept) = 2018 and month(ept) > 3 and hour(historydate) = 7").explain()
    assert capsys.readouterr().out.count("RLIKE") == 2  # one for each of the two times


def test_times_of_observations_with_ids_are_parsed_once(spark, capsys):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/obs_hourly.parquet")
    typed_observations_with_id(raw).filter("year(ept) = 2018 and month(ept) > 3").explain()
    assert capsys.readouterr().out.count("RLIKE") == 1


def test_scored_forecasts_are_shuffled_once(spark, capsys):
    # the choice of the latest release leaves them where observations of the hour arrive
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        inputs.verified(spark, data_dir("sf0.001")).filter("err is not null").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # forecasts and observations


def test_horizon_and_year_filters_reach_the_forecast_scan(spark, capsys):
    v = inputs.verified(spark, data_dir("sf0.001"))
    capsys.readouterr()
    v.explain("formatted")
    plan = capsys.readouterr().out
    scans = [block for block in plan.split("\n\n") if "fcst_hourly" in block and "PushedFilters" in block]
    assert scans
    for block in scans:
        pushed = next(line for line in block.splitlines() if line.startswith("PushedFilters"))
        schema = next(line for line in block.splitlines() if line.startswith("ReadSchema"))
        assert "In(daysahead, [0,1])" in pushed and "GreaterThanOrEqual(ept,2018)" in pushed
        assert "rec_id" not in schema


def test_rows_without_station_or_valid_time_are_quarantined(spark):
    # made-up feed rows: one good, one without a station, one with a malformed
    # time and one with an impossible horizon
    raw = spark.createDataFrame(
        [
            (1, "QAAA", "2019-06-01 12:00:00", "2019-05-31 07:00:00", 1, 70.0),
            (2, None, "2019-06-01 12:00:00", "2019-05-31 07:00:00", 1, 71.0),
            (3, "QAAA", "2019-06-01T12:00", "2019-05-31 07:00:00", 1, 72.0),
            (4, "QAAA", "2019-06-01 13:00:00", "2019-05-31 07:00:00", 9, 73.0),
        ],
        "rec_id long, stationcode string, ept string, historydate string, daysahead int, temp double",
    )
    good, bad = check_forecasts(raw)
    assert [r["temp"] for r in good.collect()] == [70.0]
    reasons = {r["rec_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {2: "stationcode is missing", 3: "ept is not a feed time", 4: "daysahead outside 0..7"}


def test_feature_table_scans_the_forecast_feed_once(spark, capsys):
    from forecheck.plans import features

    f = features.feature_table(spark, data_dir("sf0.001"))
    f.collect()
    capsys.readouterr()
    f.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final.count("fcst_hourly.parquet") == 1
