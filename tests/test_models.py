"""Model properties on small built rows and on the smallest real tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecheck.operators import small_models as sm
from forecheck.plans import comparison, models
from tests.conftest import data_dir


def _planted(spark, n=400, seed=0):
    """Rows whose label depends on feature a; b is noise."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        a, b = rng.normal(), rng.normal()
        y = int(a + 0.3 * rng.normal() > 0.8)
        rows.append(("S", dt.datetime(2019, 1, 1) + dt.timedelta(hours=i), y, float(abs(a) * 3), a, b, int(i % 5 == 0), i % 5))
    return spark.createDataFrame(
        rows, "stationcode string, ept timestamp_ntz, fcst_quality int, abs_err double, a double, b double, is_test int, fold int"
    )


def test_test_rows_do_not_shape_the_model(spark):
    rows = _planted(spark)
    flipped = rows.withColumn("fcst_quality", F.when(F.col("is_test") == 1, 1 - F.col("fcst_quality")).otherwise(F.col("fcst_quality")))
    a = sm.run(rows, models.LOGISTIC, ["a", "b"], [{"C": 1.0}], None, True).toPandas().sort_values("ept")
    b = sm.run(flipped, models.LOGISTIC, ["a", "b"], [{"C": 1.0}], None, True).toPandas().sort_values("ept")
    assert np.allclose(a.score.to_numpy(), b.score.to_numpy())


def test_knn_matches_brute_force():
    rng = np.random.default_rng(5)
    Xt, Xe = rng.integers(0, 3, size=(60, 2)).astype(float), rng.integers(0, 3, size=(15, 2)).astype(float)
    yt = rng.integers(0, 2, size=60)
    mt = np.ones(60)
    got = sm._knn_scores(Xt, yt, mt, Xe, 5, "uniform")
    for i, q in enumerate(Xe):
        d = np.sqrt(((Xt - q) ** 2).sum(1))
        order = sorted(range(60), key=lambda j: (d[j], j))[:5]
        assert got[i] == pytest.approx(yt[order].mean())


def test_logistic_gradient_vanishes_at_the_fit():
    rng = np.random.default_rng(2)
    X = np.hstack([rng.normal(size=(200, 3)), np.ones((200, 1))])
    y = (X[:, 0] + rng.normal(size=200) > 0).astype(float)
    beta = sm._newton(X, y, np.ones(200), 1.0, "logistic")
    p = 1 / (1 + np.exp(-X @ beta))
    grad = X.T @ (p - y) + np.r_[beta[:3], 0.0]
    assert np.abs(grad).max() < 1e-6


def test_real_models_and_smote_counts(spark):
    d = data_dir("sf0.001")
    lin = models.linear_error_model(spark, d).toPandas()
    assert set(lin.prediction) <= {0, 1}
    assert ((lin.score >= 5) == (lin.prediction == 1)).all()
    syn = comparison.smote(spark, d).groupBy("stationcode").count().toPandas()
    from forecheck.plans import features as ft

    w = ft.class_weights(spark, d).toPandas().pivot(index="stationcode", columns="fcst_quality", values="n")
    for _, r in syn.iterrows():
        assert r["count"] == w.loc[r.stationcode, 0] - w.loc[r.stationcode, 1]


def test_calibration_bins_cover_every_scored_test_row(spark):
    d = data_dir("sf0.001")
    cal = comparison.calibration_table(spark, d).toPandas()
    assert set(cal.method) == set(comparison.PROBABILITY_FAMILIES)
    assert cal.bin.between(0, 9).all() and (cal.n_bad <= cal.n).all()
    assert ((cal.mean_score >= cal.bin_low - 1e-12) & (cal.mean_score <= cal.bin_high + 1e-12)).all()
    for name, fn in comparison.PROBABILITY_FAMILIES.items():
        s = fn(spark, d).toPandas()
        s = s[s.score.notna()]
        per = cal[cal.method == name].groupby("stationcode")[["n", "n_bad"]].sum()
        want = s.groupby("stationcode").agg(n=("score", "size"), n_bad=("fcst_quality", "sum"))
        assert per.sort_index().to_dict() == want.sort_index().astype("int64").to_dict()


def test_scorecard_by_horizon_has_both_lead_times(spark):
    d = data_dir("sf0.001")
    card = comparison.scorecard_by_horizon(spark, d).toPandas()
    assert set(card.horizon) == {0, 1}
    assert set(card.method) == {"linear", *comparison.HORIZON_FAMILIES}
    assert not card.duplicated(["horizon", "station", "method"]).any()
    day_ahead = card[card.horizon == 1].set_index(["station", "method"]).sort_index()
    same = comparison.compare_models(spark, d, methods=comparison.HORIZON_FAMILIES).toPandas()
    same = same.set_index(["station", "method"]).sort_index()
    assert np.allclose(day_ahead.acc.to_numpy(float), same.acc.to_numpy(float), equal_nan=True)


def test_knn_blocks_of_rows_to_score_leave_scores_unchanged(spark):
    rows = _planted(spark, n=300, seed=3)
    grid = [{"k": 5, "weights": "uniform"}, {"k": 3, "weights": "distance"}]
    keys = ["_fit", "_cand", "ept"]
    small = sm.run(rows, models.KNN, ["a", "b"], grid, folds=5, final=True, block_rows=7).toPandas()
    whole = sm.run(rows, models.KNN, ["a", "b"], grid, folds=5, final=True, block_rows=1 << 20).toPandas()
    small = small.sort_values(keys, ignore_index=True)
    whole = whole.sort_values(keys, ignore_index=True)
    assert len(small) == len(whole) == 2 * (240 + 60)
    assert (small[keys] == whole[keys]).all().all()
    assert np.allclose(small.score.to_numpy(), whole.score.to_numpy())


def test_calibrated_scores_rise_with_the_margin():
    import numpy as np
    import pandas as pd

    from forecheck.operators.small_models import sigmoid_coefficients

    margin = np.linspace(-2, 2, 41)
    for bad in (margin > 0.3, margin < 0.3, np.arange(41) % 2 == 0):
        rows = pd.DataFrame({"stationcode": "AAAA", "margin": margin, "fcst_quality": bad.astype(int), "_mult": 1})
        [fit] = sigmoid_coefficients(rows).itertuples()
        p = 1 / (1 + np.exp(fit.a * margin + fit.b))
        assert fit.a < 0 and (np.diff(p) >= 0).all()
        assert abs(p.mean() - bad.mean()) < 0.02


def test_neighbour_settings_share_one_search(monkeypatch):
    rng = np.random.default_rng(3)
    x, y, m, ask = rng.integers(0, 4, (700, 3)).astype(float), rng.integers(0, 2, 700), rng.integers(1, 4, 700).astype(float), rng.integers(0, 4, (90, 3)).astype(float)
    settings = [{"k": k, "weights": w} for k in (1, 3, 7) for w in ("uniform", "distance")]
    searches, search = [], sm.knn_scores
    monkeypatch.setattr(sm, "knn_scores", lambda *a: searches.append(1) or search(*a))
    got = sm._fit_all(x, y, m, ask, sm.Method("knn", "knn", scale=False), settings)
    assert len(searches) == 1
    order = np.arange(700)
    for p, (scores, _) in zip(settings, got):
        for q, score in zip(ask, scores):
            dist = np.sqrt(((x - q) ** 2).sum(1))
            copies = np.repeat(np.lexsort((order, dist)), m[np.lexsort((order, dist))].astype(int))[: p["k"]]
            weight = np.ones(len(copies)) if p["weights"] == "uniform" else (dist[copies] == 0) * 1.0 if dist[copies].min() == 0 else 1 / dist[copies]
            assert abs(score - (weight @ y[copies]) / weight.sum()) < 1e-12


def test_kernel_settings_of_one_gamma_share_their_features(monkeypatch):
    rng = np.random.default_rng(4)
    x, ask = rng.normal(size=(400, 3)), rng.normal(size=(50, 3))
    y, m, method = (np.abs(x[:, 0]) > 0.8).astype(int), np.ones(400), sm.Method("rbf_svm", "rbf_svm")
    settings = [{"C": c, "gamma": g} for c in (0.25, 4.0, 1.0) for g in (0.5, 2.0)]
    drawn, draw = [], sm._random_features
    monkeypatch.setattr(sm, "_random_features", lambda *a: drawn.append(1) or draw(*a))
    together = sm._fit_all(x, y, m, ask, method, settings)
    assert len(drawn) == 4  # training rows and rows to score, for each gamma
    for p, (margin, _) in zip(settings, together):
        assert np.abs(margin - sm._fit_all(x, y, m, ask, method, [p])[0][0]).max() < 1e-6


def test_quick_fits_share_one_copy_of_the_rows(spark, capsys):
    rows = spark.createDataFrame(
        [("A", dt.datetime(2019, 6, 1 + i % 28, i % 24), int(i % 3 == 0), float(i % 7), i % 5 == 4, i % 4, float(i % 3)) for i in range(120)],
        "stationcode string, ept timestamp_ntz, fcst_quality int, abs_err double, is_test boolean, fold int, a double",
    ).withColumn("is_test", F.col("is_test").cast("int"))
    s = sm.run(rows, models.LOGISTIC, ["a"], [{"C": 1.0}], folds=4, final=True)
    got = s.groupBy("_fit").agg(F.sum("_mult")).collect()
    train = rows.filter("is_test = 0").groupBy("fold").count().collect()
    assert {r[0]: r[1] for r in got} == {**{r[0]: r[1] for r in train}, -1: rows.filter("is_test = 1").count()}
    capsys.readouterr()
    s.explain()
    assert "explode(" not in capsys.readouterr().out
