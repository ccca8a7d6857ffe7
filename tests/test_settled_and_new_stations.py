"""Settling a stream of observations, and models for stations without a history."""

from __future__ import annotations

import numpy as np
import pytest

from forecheck.operators.small_models import fit_predict
from forecheck.plans.models import LOGISTIC
from forecheck.plans.new_stations import GROUPS, score_unseen
from forecheck.sources.feeds import MEASUREMENT_TYPES
from forecheck.sources.settled import settle_stream, settled, settled_observations

SCHEMA = "rec_id long, stationcode string, ept string, " + ", ".join(f"{c} {t}" for c, t in MEASUREMENT_TYPES.items())


def test_order_and_cut_of_arrival_do_not_matter(spark, tmp_path):
    def row(i, station, ept, temp):
        return (i, station, ept, temp, *[None] * (len(MEASUREMENT_TYPES) - 1))

    rows = [row(5, "QAAA", "2018-01-01 00:00:00.000", 60.0), row(9, "QAAA", "2018-01-01 00:00:00", 62.0), row(7, "QAAA", "2018-01-01 00:00:00", 1.0)]
    rows += [row(11, "QAAB", "2018-01-01 00:00:00", 50.0), row(12, "QAAB", "2018-01-01 00:00:00", None), row(13, "QAAB", "never", 3.0), row(14, None, "2018-01-01 00:00:00", 3.0)]
    found = []
    for name, batches in {"forward": [rows[:2], rows[2:4], rows[4:]], "back": [rows[::-1]], "again": [rows, rows[:3]]}.items():
        feed, out = str(tmp_path / name / "feed"), str(tmp_path / name / "out")
        for batch in batches:  # each call goes on where the last one stopped
            spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(feed)
            settle_stream(spark.readStream.schema(SCHEMA).parquet(feed), out)
        found.append(sorted((r.stationcode, r.rec_id, r.temp, r.first_temp) for r in settled(spark, out).collect()))
        assert {r.rec_id for r in spark.read.parquet(f"{out}/quarantine").collect()} == {13, 14}
    assert found == [[("QAAA", 9, 62.0, 60.0), ("QAAB", 12, None, 50.0)]] * 3


def test_the_feed_may_be_a_folder_of_files(spark, tmp_path):
    rows = spark.createDataFrame([(i, "QAAA", f"2018-01-01 {i:02}:00:00", *[None] * len(MEASUREMENT_TYPES)) for i in range(9)], SCHEMA)
    rows.repartition(3).write.parquet(str(tmp_path / "obs_hourly.parquet"))
    assert settled_observations(spark, str(tmp_path)).count() == 9


def test_a_station_is_scored_by_a_model_of_other_groups(spark):
    r = np.random.default_rng(6)
    stations = [f"QA{i:02}" for i in range(7)]
    x = r.normal(size=(420, 2)).round(3)
    y = (x[:, 0] + r.normal(size=420) > 0.7).astype(int)
    code = np.array(stations)[np.arange(420) % 7]
    rows = spark.createDataFrame([(str(s), int(b), *map(float, v)) for s, b, v in zip(code, y, x)], "stationcode string, fcst_quality int, a double, b double")
    scored = score_unseen(rows, ["a", "b"]).toPandas()
    sizes = scored.groupby("stationcode").n_train.first()
    assert sorted(420 - sizes) == [60] * 3 + [120] * 4 and GROUPS == 5
    alone = sizes.idxmax()  # the only station of its group
    own = code == alone
    want = fit_predict(x[~own], y[~own], np.ones((~own).sum()), x[own], LOGISTIC, {"C": 1.0})
    assert sorted(scored[scored.stationcode == alone].score) == pytest.approx(sorted(want), abs=1e-4)
