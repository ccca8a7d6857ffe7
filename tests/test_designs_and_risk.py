"""Models as tables, flags of open forecasts and the comparison of designs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecheck.operators import odds_models
from forecheck.plans import risk
from forecheck.plans.inputs import verified
from forecheck.plans.models import logistic_model
from tests.conftest import data_dir

TERMS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    r = np.random.default_rng(4)
    x = r.normal(size=(400, 3)).round(2)
    x[:, 2] = 0.1  # constant
    y = (x[:, 0] + r.normal(size=400) > 0.8).astype(int)
    out = [(("AAAA", "BBBB")[i % 2], int(y[i]), *map(float, x[i])) for i in range(400)]
    out += out[:50] + [("CCCC", 0, 1.0, 2.0, 0.1)] * 5  # repeated rows, and a station that never misses
    return spark.createDataFrame(out, "stationcode string, fcst_quality int, a double, b double, c double")


def test_the_table_is_the_minimum_and_suffices_to_score(rows):
    model = odds_models.fit_odds(rows, TERMS)
    table = model.toPandas()
    assert set(table.stationcode) == {"AAAA", "BBBB"}
    scored = odds_models.score_odds(model, rows, TERMS).toPandas()
    for station, own in scored.groupby("stationcode"):
        t = table[table.stationcode == station].set_index("term")
        y, n = own.fcst_quality.to_numpy(), len(own)
        w = np.where(y == 1, n / (2 * (y == 1).sum()), n / (2 * (y == 0).sum()))
        for term in TERMS:
            z = (own[term] - t["mean"][term]) / t["scale"][term]
            assert float((w * (own.score - y)) @ z) + t.coefficient[term] == pytest.approx(0, abs=1e-4)
        assert float((w * (own.score - y)).sum()) == pytest.approx(0, abs=1e-4)
        assert t.coefficient["c"] == 0 and t.scale["c"] == 1
        assert np.allclose(t.odds_ratio, np.exp(t.coefficient))


def test_only_chosen_terms_count(spark, rows):
    chosen = spark.createDataFrame([("AAAA", ["a"]), ("BBBB", ["b", "a"])], "stationcode string, features array<string>")
    model = odds_models.fit_odds(rows, TERMS, chosen)
    assert {(r.stationcode, r.term) for r in model.collect()} == {("AAAA", "a"), ("AAAA", "intercept"), ("BBBB", "a"), ("BBBB", "b"), ("BBBB", "intercept")}
    moved = rows.withColumns({"b": F.col("b") + 9, "c": F.lit(None).cast("double")})
    a, b = (odds_models.score_odds(model, r, TERMS).groupBy("stationcode").agg(F.avg("score")).collect() for r in (rows, moved))
    a, b = dict(a), dict(b)
    assert a["AAAA"] == pytest.approx(b["AAAA"]) and abs(a["BBBB"] - b["BBBB"]) > 1e-6


def test_open_hours_are_flagged(spark):
    sf = data_dir("sf0.001")
    flags = risk.flag_open_forecasts(spark, sf).toPandas()
    hours = verified(spark, sf).filter("daysahead = 1").groupBy("stationcode", "ept").agg(F.count("abs_err").alias("n"), F.max("temp_fcst").alias("t")).toPandas()
    still_open = {(r.stationcode, r.ept): r.t for r in hours.itertuples() if r.n == 0}
    assert len(flags) and not flags.duplicated(["stationcode", "ept"]).any()
    assert all(still_open[r.stationcode, r.ept] == r.temp_fcst for r in flags.itertuples())
    assert flags.score.between(0, 1).all() and ((flags.score >= 0.5) == (flags.prediction == 1)).all()
    assert (flags.cv_auroc > 0.5).all()
