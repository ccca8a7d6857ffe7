"""Properties of the seeded split, folds, class weights, bins and scaling."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecheck.operators import sampling
from forecheck.plans import features as ft
from tests.conftest import data_dir

T0 = datetime.datetime(2019, 5, 1)


def _rows(spark, n_good=80, n_bad=20, copies=0):
    rows = []
    for i in range(n_good + n_bad):
        rows.append(("QAAA", T0 + datetime.timedelta(hours=i), int(i >= n_good), float(i % 7), float(i)))
    # exact copies of one row stay separate rows
    rows += [rows[0]] * copies
    return spark.createDataFrame(rows, "stationcode string, ept timestamp_ntz, fcst_quality int, a double, b double")


def test_split_counts_and_weights(spark):
    s = sampling.assign_split(_rows(spark), ["stationcode"])
    c = {(r["fcst_quality"], r["is_test"]): r["n"] for r in s.groupBy("fcst_quality", "is_test").agg(F.count("*").alias("n")).collect()}
    assert c == {(0, 1): 16, (0, 0): 64, (1, 1): 4, (1, 0): 16}
    w = {r["fcst_quality"]: r for r in sampling.class_weights(s, ["stationcode"]).collect()}
    assert w[0]["weight_balanced"] == pytest.approx(0.625) and w[1]["weight_balanced"] == pytest.approx(2.5)
    assert w[0]["weight_ratio"] == 1.0 and w[1]["weight_ratio"] == pytest.approx(4.0)
    assert w[0]["n_total"] == 80


def test_split_ignores_partitioning_and_keeps_copies(spark):
    df = _rows(spark, copies=5)
    a = sampling.assign_split(df, ["stationcode"]).toPandas()
    b = sampling.assign_split(df.repartition(7).orderBy(F.rand(3)), ["stationcode"]).toPandas()
    key = ["ept", "is_test", "fold"]
    assert a.sort_values(key).reset_index(drop=True)[key].equals(b.sort_values(key).reset_index(drop=True)[key])
    assert len(a) == 105
    # 85 good rows: round(17) test rows
    assert int(a[(a.fcst_quality == 0)].is_test.sum()) == 17


def test_folds_balanced_per_class(spark):
    s = sampling.assign_split(_rows(spark, 83, 27), ["stationcode"]).filter("is_test = 0")
    sizes = s.groupBy("fcst_quality", "fold").count().toPandas()
    for _, g in sizes.groupby("fcst_quality"):
        assert g["count"].max() - g["count"].min() <= 1
        assert sorted(g["fold"]) == [0, 1, 2, 3, 4]


def test_bins_fit_on_training_rows(spark):
    s = sampling.assign_split(_rows(spark), ["stationcode"])
    b = sampling.quantile_bins(s, ["b"], ["stationcode"]).toPandas()
    train = b[b.is_test == 0].b.to_numpy()
    edges = np.unique(np.quantile(train, [0.2, 0.4, 0.6, 0.8]))
    expect = [(edges <= v).sum() for v in b.b]
    assert list(b.bin_b) == expect


def test_standardize_laws(spark):
    s = sampling.assign_split(_rows(spark), ["stationcode"])
    z = sampling.standardize(s, ["a", "b"], ["stationcode"]).toPandas()
    tr = z[z.is_test == 0]
    for c in ("z_a", "z_b"):
        assert abs(tr[c].mean()) < 1e-9
        assert tr[c].std(ddof=0) == pytest.approx(1.0)


def test_split_of_real_tables(spark):
    d = data_dir("sf0.001")
    s = ft.stratified_split(spark, d).toPandas()
    rows = ft.tree_design(spark, d).count()
    assert len(s) == rows
    for _, g in s.groupby(["stationcode", "fcst_quality"]):
        assert int(g.is_test.sum()) == int(np.floor(0.2 * len(g) + 0.5))
    again = ft.stratified_split(spark, d).toPandas()
    k = ["stationcode", "ept", "fcst_quality", "is_test"]
    assert s.sort_values(k).reset_index(drop=True).equals(again.sort_values(k).reset_index(drop=True))
