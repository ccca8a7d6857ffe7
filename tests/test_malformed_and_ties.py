"""Malformed numbers in text feeds, and exact matches of nearest neighbours."""

from __future__ import annotations

import numpy as np

from forecheck.operators.small_models import _knn_scores
from forecheck.sources.feeds import check_forecasts


def test_text_feed_with_bad_numbers_loads_its_good_rows(spark):
    # made-up feed rows; the second has no number for a horizon, the third none for a temperature
    time = "2018-05-01 12:00:00.000"
    rows = [("1", "QAAA", time, time, "1", "70"), ("2", "QAAA", time, time, "x", "70"), ("3", "QAAA", time, time, "1", "warm")]
    raw = spark.createDataFrame(rows, "rec_id string, stationcode string, ept string, historydate string, daysahead string, temp string")
    good, bad = check_forecasts(raw)
    assert [r.temp for r in good.orderBy(good.temp.desc_nulls_last()).collect()] == [70.0, None]
    assert [(r.rec_id, r.reason) for r in bad.collect()] == [("2", "daysahead outside 0..7")]


def test_exact_matches_share_all_weight():
    rng = np.random.default_rng(3)
    for _ in range(100):
        rows = rng.normal(size=(30, 6)) * 3.7
        rows[1] = rows[0]
        labels = np.zeros(30)
        labels[1] = 1
        assert _knn_scores(rows, labels, np.ones(30, int), rows[:1], 5, "distance")[0] == 0.5
