"""Small hand-built cases for boundaries and documented quirks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecheck.functions.numeric import round_half_even
from forecheck.operators import curves
from forecheck.operators.boxstats import box_stats
from forecheck.operators.changes import add_forecast_changes, observed_changes
from forecheck.operators.verify import verification_table
from forecheck.settings import VerificationSettings

S = ["stationcode"]
FCST_SCHEMA = (
    "stationcode string, ept timestamp_ntz, historydate timestamp_ntz, daysahead int, temp double, "
    "rel_humidity double, wind_speed double, speed_gust double, cloud_cover double, cloud_cover_type string, "
    "visibility double, sunshine_min_total double, sunshine_pct_possible double, precip_probability double, "
    "water_equivalent double"
)
OBS_SCHEMA = (
    "stationcode string, ept timestamp_ntz, temp double, rel_humidity double, wind_speed double, speed_gust double, "
    "cloud_cover double, cloud_cover_type string, visibility double, sunshine_min_total double, "
    "sunshine_pct_possible double, precip_probability double, water_equivalent double"
)


def T(s):
    return dt.datetime.fromisoformat(s)


def _periods(spark):
    return spark.createDataFrame(
        [(2018, dt.date(2018, 3, 11), dt.date(2018, 11, 4)), (2019, dt.date(2019, 3, 10), dt.date(2019, 11, 3))],
        "year int, dst_start date, dst_end date",
    )


def _fc(spark, rows):
    full = [(st, T(e), T(h), d, t) + (None,) * 10 for st, e, h, d, t in rows]
    return spark.createDataFrame(full, FCST_SCHEMA)


def _obs(spark, rows):
    return spark.createDataFrame([(st, T(e), t) + (None,) * 10 for st, e, t in rows], OBS_SCHEMA)


def test_scored_examples(spark):
    df = spark.createDataFrame([("A", 0, 0.1), ("A", 0, 0.4), ("A", 1, 0.35), ("A", 1, 0.8)], "stationcode string, label int, score double")
    c = curves.threshold_counts(df, S)
    assert curves.auroc(c, S).first()["auroc"] == pytest.approx(0.75)
    assert curves.average_precision(c, S).first()["ap"] == pytest.approx(5 / 6)
    b = curves.best_threshold(c, S).first()
    assert b["best_thres"] == 0.8
    p = curves.pr_operating_point(curves.best_threshold(c, S), S).first()
    assert (p["recall"], p["precision"]) == (0.5, 1.0)


def test_rates_when_everything_is_predicted_bad(spark):
    df = spark.createDataFrame([("A", 0), ("A", 0), ("A", 0), ("A", 1)], "stationcode string, label int")
    r = curves.rates(curves.confusion(df, S, F.lit(True)), S).first()
    assert (r["accuracy"], r["tpr"], r["tnr"]) == (0.25, 1.0, 0.0)


def test_strict_cut(spark):
    df = spark.createDataFrame([("A", 1, 0.1713)], "stationcode string, label int, score double")
    r = curves.confusion(df, S, F.col("score") > 0.1713).first()
    assert r["fn"] == 1 and r["tp"] == 0


def test_box_stats_example(spark):
    df = spark.createDataFrame([("A", float(x)) for x in (1, 2, 3, 4, 5, 20)], "stationcode string, v double")
    r = box_stats(df, S, "v").first()
    assert (r["q1"], r["median"], r["q3"], r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == (2.25, 3.5, 4.75, 1.0, 5.0, 1)


def test_rounding_of_binary_values(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 1.01, 0.55]


def test_clock_shift_release_choice_and_year_filter(spark):
    fc = _fc(
        spark,
        [
            # around the spring change: 23:00 and 00:00 raw
            ("A", "2019-03-09 23:00:00", "2019-03-08 07:00:00", 1, 50.0),
            ("A", "2019-03-10 00:00:00", "2019-03-09 07:00:00", 1, 51.0),
            # one valid hour released at 07:00, 07:30 and 13:00
            ("A", "2019-06-01 12:00:00", "2019-05-31 07:00:00", 1, 60.0),
            ("A", "2019-06-01 12:00:00", "2019-05-31 07:30:00", 1, 61.0),
            ("A", "2019-06-01 12:00:00", "2019-05-31 13:00:00", 1, 69.0),
            # year boundary: only the 06:00 raw hour stays, as 2019-01-01 00:00
            ("B", "2019-01-01 05:00:00", "2018-12-31 07:00:00", 1, 40.0),
            ("B", "2019-01-01 06:00:00", "2018-12-31 07:00:00", 1, 41.0),
            ("B", "2020-01-01 02:00:00", "2019-12-31 07:00:00", 1, 42.0),
        ],
    )
    obs = _obs(spark, [("A", "2019-06-01 13:00:00", 58.0)])
    v = verification_table(fc, obs, _periods(spark), changes=False).toPandas()
    a = v[v.stationcode == "A"].sort_values("ept")
    assert list(a.ept.astype(str)) == ["2019-03-09 17:00:00", "2019-03-09 19:00:00", "2019-06-01 07:00:00"]
    assert list(a.DST) == [0, 0, 1]
    june = a[a.ept == T("2019-06-01 07:00:00")].iloc[0]
    assert june.temp_fcst == 61.0 and june.temp_actual == 58.0 and june.err == 3.0
    only_2019 = VerificationSettings(years=(2019,))
    v19 = verification_table(fc, obs, _periods(spark), only_2019).toPandas()
    b = v19[v19.stationcode == "B"]
    assert list(b.ept) == [T("2019-01-01 00:00:00")]


def test_duplicate_observations_multiply_rows(spark):
    fc = _fc(
        spark,
        [
            ("A", "2019-06-01 12:00:00", "2019-05-31 07:00:00", 1, 60.0),
            ("A", "2019-06-01 13:00:00", "2019-05-31 07:00:00", 1, 60.0),
        ],
    )
    obs = _obs(spark, [("A", "2019-06-01 13:00:00", 55.0), ("A", "2019-06-01 13:00:00", 57.0)])
    v = verification_table(fc, obs, _periods(spark)).toPandas()
    assert len(v) == 3
    assert v.abs_err.isna().sum() == 1


def test_changes_same_day_and_across_days(spark):
    rows = []
    for h in (0, 1):
        for e, t in (("2019-06-01 22:00:00", 50.0), ("2019-06-01 23:00:00", 48.0), ("2019-06-02 00:00:00", 47.0), ("2019-06-02 02:00:00", 43.0)):
            rows.append(("A", T(e), h, t, T(e).date()))
    df = spark.createDataFrame(rows, "stationcode string, ept timestamp_ntz, daysahead int, temp double, date date")
    out = add_forecast_changes(df, 1).orderBy("daysahead", "ept").toPandas()
    h0 = list(out[out.daysahead == 0].f_dif1)
    h1 = list(out[out.daysahead == 1].f_dif1)
    assert np.isnan(h0[0]) and h0[1] == -2 and np.isnan(h0[2]) and h0[3] == -4
    assert np.isnan(h1[0]) and h1[1:] == [-2, -1, -4]


def test_observed_changes_match_a_plain_window(spark):
    rng = np.random.default_rng(3)
    rows, rid = [], 0
    for st in ("A", "B"):
        for h in range(60):
            # some hours repeat (copies and corrections), some temps are missing
            for _ in range(int(rng.integers(1, 4)) if h % 7 == 0 else 1):
                t = None if rng.random() < 0.1 else float(rng.integers(30, 40))
                rows.append((rid, st, dt.datetime(2019, 1, 1) + dt.timedelta(hours=h), t))
                rid += 1
    # many copies with ids spread through the feed, of a value and of a missing one
    rows += [(rid + 70_001 * i, "C", dt.datetime(2019, 1, 1, i % 2), (5.0, None)[i % 2]) for i in range(60)]
    rows += [(rid + 70_001 * i + 1, "C", dt.datetime(2019, 1, 1, 2), 7.0 + i // 40) for i in range(60)]
    df = spark.createDataFrame(rows, "rec_id long, stationcode string, ept timestamp_ntz, temp double")
    got = observed_changes(df, 9).toPandas().set_index("rec_id").sort_index()
    pdf = df.toPandas().sort_values(["stationcode", "ept", "temp", "rec_id"], na_position="first")
    for k in range(1, 10):
        exp = pdf.groupby("stationcode")["temp"].diff(k)
        exp.index = pdf.rec_id
        a, e = got[f"a_dif{k}"], exp.sort_index()
        assert ((a.isna() & e.isna()) | (a == e)).all(), k


def test_season_hour_class_and_lagged_changes(spark):
    from forecheck.operators.features import optional_terms

    hours = [(7, 0, 0), (7, 1, 1), (7, 6, 6), (7, 12, 1), (7, 19, 19), (1, 6, 0)]
    rows = [("A", 1, dt.datetime(2019, m, 1, h), m, h, q, float(h)) for m, h, _ in hours for q in ((0, 1) if h == 12 else (0,))]
    df = spark.createDataFrame(
        rows, "stationcode string, daysahead int, ept timestamp_ntz, month int, hour int, fcst_quality int, abs_f_dif1 double"
    )
    got = sorted(optional_terms(df).collect(), key=lambda r: (r["ept"], r["fcst_quality"]))
    assert {(r["ept"].month, r["ept"].hour, r["class_hr_season"]) for r in got} == set(hours)
    july = [r for r in got if r["ept"].month == 7]
    assert [r["absf_dif1_lag1"] for r in july] == [6.0, 0.0, 1.0, 6.0, 12.0, 12.0]
    assert [r["absf_dif1_lag2"] for r in july] == [None, 6.0, 0.0, 1.0, 6.0, 12.0]


def test_distinct_days_and_after_hour(spark):
    from forecheck.operators.daily import distinct_days
    from forecheck.operators.verify import after_hour

    rows = [("A", 1, dt.date(2019, 6, 1), h, t, e) for h, t, e in ((9, 1.0, 2.0), (11, None, 4.0), (12, 4.0, 6.0))]
    rows += [("A", 1, dt.date(2019, 6, 2), 11, 3.0, 1.0), ("A", 1, dt.date(2019, 6, 2), 12, 7.0, None)]
    df = spark.createDataFrame(rows, "stationcode string, daysahead int, date date, hour int, temp_fcst double, abs_err double")
    d = {r["date"]: r for r in distinct_days(df).collect()}
    assert d[dt.date(2019, 6, 1)]["daily_f_range"] is None and d[dt.date(2019, 6, 1)]["daily_abs_err"] == 4.0
    assert d[dt.date(2019, 6, 2)]["daily_f_range"] == 4.0 and d[dt.date(2019, 6, 2)]["daily_abs_err"] == 1.0
    assert sorted(r["hour"] for r in after_hour(df).collect()) == [11, 11, 12, 12]


def test_reliability_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 400
    st = rng.choice(["A", "B"], n)
    score = rng.random(n)
    st[:5] = "A"
    score[:5] = [0.0, 1.0, 0.1, 0.3, 0.9999]  # both ends and exact bin edges
    label = (rng.random(n) < score).astype(int)
    rows = [(str(a), int(b), float(c)) for a, b, c in zip(st, label, score)]
    rows.append(("A", 1, None))  # no score: left out
    df = spark.createDataFrame(rows, "stationcode string, label int, score double")
    got = {(r["stationcode"], r["bin"]): r for r in curves.reliability(df, S, bins=10).collect()}
    expected = {}
    for a, b, c in rows:
        if c is None:
            continue
        k = (a, min(int(np.floor(c * 10)), 9))
        e = expected.setdefault(k, [0, 0, 0.0])
        e[0] += 1
        e[1] += b
        e[2] += c
    assert set(got) == set(expected)
    for k, (cnt, bad, tot) in expected.items():
        r = got[k]
        assert (r["n"], r["n_bad"]) == (cnt, bad)
        assert r["mean_score"] == pytest.approx(tot / cnt)
        assert r["bad_share"] == pytest.approx(bad / cnt)
        assert r["bin_low"] == pytest.approx(k[1] / 10)
    assert got[("A", 9)]["n"] >= 2  # 1.0 joins the last bin


def test_temperatures_alone_give_the_same_rows(spark):
    """Among releases of the same time the higher temperature counts, whatever the weather says."""
    time, release = "2018-06-02 15:00:00", "2018-06-01 07:00:00"
    fc = _fc(spark, [("A", time, release, 1, 70.0), ("A", time, release, 1, 75.0), ("A", "2018-06-02 16:00:00", release, 1, None)])
    fc = fc.withColumn("rel_humidity", 100 - F.col("temp"))
    obs = _obs(spark, [("A", "2018-06-02 16:00:00", 72.0), ("A", "2018-06-02 16:00:00", 73.0)])
    whole, short = (verification_table(fc, obs, _periods(spark), weather=w) for w in (True, False))
    assert not [c for c in short.columns if "humidity" in c or "sunshine" in c]
    assert sorted(map(str, short.collect())) == sorted(map(str, whole.select(short.columns).collect()))
    assert sorted(r.abs_err for r in short.collect() if r.abs_err is not None) == [2.0, 3.0]
