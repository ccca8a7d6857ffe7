"""Feature selection on made-up rows whose label depends on two known terms."""

from __future__ import annotations

import numpy as np
import pytest

from forecheck.operators import small_models
from forecheck.operators.small_models import fit_predict
from forecheck.plans.models import LINEAR_SVM, LOGISTIC

TERMS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    out = []
    for station, used in (("A", (0, 1)), ("B", (2, 3))):
        x = rng.normal(size=(600, 4))
        y = x[:, used[0]] + x[:, used[1]] + rng.normal(scale=0.3, size=600) > 0.5
        out += [(station, int(q), i % 5, int(i % 6 == 0), *map(float, v)) for i, (q, v) in enumerate(zip(y, x))]
    return spark.createDataFrame(out, "stationcode string, fcst_quality int, fold int, is_test int, " + ", ".join(f"{t} double" for t in TERMS))


def test_svm_fits_start_from_the_solution_for_the_smaller_penalty_setting(monkeypatch):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(300, 4))
    y = (x[:, 2] + rng.normal(size=300) > 0.5).astype(int)
    settings, starts, newton = [{"C": c} for c in (4.0, 0.5, 1.0)], [], small_models._newton
    alone = [fit_predict(x, y, np.ones(300), x, LINEAR_SVM, s) for s in settings]
    monkeypatch.setattr(small_models, "_newton", lambda *a, start=None: starts.append(start is not None) or newton(*a, start=start))
    together = small_models._fit_all(x, y, np.ones(300), x, LINEAR_SVM, settings)
    assert starts == [False, True, True]
    assert all(np.abs(margin - want).max() < 1e-6 for (_, margin), want in zip(together, alone))
