"""Many small models fitted in one Spark job.

Every station gets its own model, and tuning needs one fit per parameter
candidate and cross-validation fold. Instead of launching one library fit per
(station, candidate, fold), the design rows are replicated once per fit
(``_fit`` = fold number, or -1 for the final fit on all training rows; quick
fits share one copy), and
``groupBy(station, fit).applyInPandas`` fits all of them at once: each group
holds the training rows and the rows to score of one fit, loops over the
parameter candidates, and a few vectorised NumPy lines solve each one.

Rows are compressed before the shuffle: identical design rows become one row
with a multiplicity ``_mult``, used as a weight. A group therefore holds the
distinct rows of one station, whatever the number of copies.

Everything a fit learns (class weights, scaling statistics, random features,
synthetic rows) is computed from that fit's training rows only.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["stationcode", "ept", "fcst_quality", "abs_err"]
LABEL = "fcst_quality"


@dataclass(frozen=True)
class Method:
    """One model family: ``kind`` is ``linear`` (least squares on ``target``),
    ``logistic``, ``svm`` (squared hinge), ``rbf_svm`` (squared hinge on random
    Fourier features) or ``knn``. ``scale`` standardizes with training-row
    statistics; ``weights`` is ``balanced``, ``ratio`` or ``None``."""

    name: str
    kind: str
    scale: bool = True
    weights: str | None = "balanced"
    target: str = LABEL
    n_random_features: int = 300
    seed: int = 1
    defaults: dict = field(default_factory=dict)


# ---------------------------------------------------------------- solvers


def _class_weights(y: np.ndarray, m: np.ndarray, mode: str | None) -> np.ndarray:
    if mode is None:
        return m.astype(float)
    n1 = m[y == 1].sum()
    n0 = m[y == 0].sum()
    n = n0 + n1
    if mode == "balanced":
        w1 = n / (2.0 * n1) if n1 else 0.0
        w0 = n / (2.0 * n0) if n0 else 0.0
    else:
        w1 = n0 / n1 if n1 else 0.0
        w0 = 1.0
    return m * np.where(y == 1, w1, w0)


#: Number of terms above which curvature is summed in single precision.
MANY_TERMS = 100


def _newton(X: np.ndarray, t: np.ndarray, w: np.ndarray, C: float, loss: str, iters: int = 100, start: np.ndarray | None = None) -> np.ndarray:
    """Minimise sum(w * loss) + |beta|^2 / (2C) with an unpenalised intercept
    (the last column of X). ``t`` is 0/1 for logistic, -1/+1 for the squared
    hinge. Newton steps with step halving, from ``start`` or zero."""
    p = X.shape[1]
    beta = np.zeros(p) if start is None else start
    reg = np.full(p, 1.0 / C)
    reg[-1] = 0.0

    # steps need no exact curvature: with many terms, single precision halves their work
    curved = X.astype(np.float32) if p > MANY_TERMS else X

    def objective(b, eta):
        if loss == "logistic":
            f = np.logaddexp(0.0, eta) - t * eta
        else:
            f = np.maximum(0.0, 1.0 - t * eta) ** 2
        return float(w @ f + 0.5 * (reg * b) @ b)

    eta = X @ beta
    obj = objective(beta, eta)
    for _ in range(iters):
        if loss == "logistic":
            pr = 1.0 / (1.0 + np.exp(-eta))
            g = X.T @ (w * (pr - t)) + reg * beta
            h = w * pr * (1.0 - pr)
        else:
            act = (1.0 - t * eta) > 0
            g = X.T @ (w * act * (-2.0 * t * (1.0 - t * eta))) + reg * beta
            h = 2.0 * w * act
        bent = h > 0  # for the squared hinge, rows short of their margin only
        root = curved[bent] * np.sqrt(h[bent]).astype(curved.dtype)[:, None]
        H = root.T @ root + np.diag(reg) + 1e-10 * np.eye(p)
        step = np.linalg.solve(H, g)
        s = 1.0
        while True:
            cand = beta - s * step
            eta = X @ cand
            new = objective(cand, eta)
            if new <= obj + 1e-12 or s < 1e-6:
                break
            s *= 0.5
        beta, done = cand, abs(obj - new) <= 1e-10 * max(1.0, abs(obj))
        obj = new
        if done or np.max(np.abs(s * step)) < 1e-9:
            break
    return beta


def _least_squares(X: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Weighted least squares; the minimum-norm solution, so collinear terms
    still give unique predictions."""
    sw = np.sqrt(w)
    return np.linalg.lstsq(X * sw[:, None], y * sw, rcond=None)[0]


def _random_features(X: np.ndarray, gamma: float, n: int, seed: int) -> np.ndarray:
    """Random Fourier features of the RBF kernel exp(-gamma |x - x'|^2)."""
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(X.shape[1], n))
    b = rng.uniform(0.0, 2.0 * np.pi, size=n)
    return np.sqrt(2.0 / n) * np.cos(X @ W + b)


#: Groups of training rows whose nearest members bound the distance of the k-th neighbour.
NEAR_GROUPS = 256


def _knn_scores(Xt, yt, mt, Xe, k: int, weighting: str) -> np.ndarray:
    return knn_scores(Xt, yt, mt, Xe, [(k, weighting)])[0]


def knn_scores(Xt, yt, mt, Xe, settings: list[tuple[int, str]], chunk: int = 64) -> np.ndarray:
    """For each (k, weighting) the weighted share of bad rows among the k nearest
    training rows (copies count through their multiplicity); distance ties are
    broken by the fixed order of the training rows; with distance weighting an
    exact match takes all the weight. All settings share the search for neighbours."""
    out = np.empty((len(settings), len(Xe)))
    kk = min(max(k for k, _ in settings), len(Xt))
    # one single-precision product gives |t|^2 - 2 q t, a query's distances less a constant
    tn = (Xt**2).sum(1)
    groups = max(NEAR_GROUPS, kk)
    width = -(-len(Xt) // groups) * groups
    near = np.zeros((Xt.shape[1] + 1, width), np.float32)
    near[:, : len(Xt)] = np.vstack([-2.0 * Xt.T, tn])
    near[-1, len(Xt) :] = np.finfo(np.float32).max
    asked = np.hstack([Xe, np.ones((len(Xe), 1))]).astype(np.float32)
    # k groups hold a row at or below the k-th smallest of the groups' least distances. Every row up to
    # there is a candidate, with a margin for the rounding of this formula; candidates are measured anew
    margin = 2.0 * (Xt.shape[1] + 4) * np.finfo(np.float32).eps * ((Xe**2).sum(1) + tn.max())
    for s in range(0, len(Xe), chunk):
        q = Xe[s : s + chunk]
        d2 = asked[s : s + chunk] @ near
        least = d2.reshape(len(q), -1, groups).min(1)
        most = np.partition(least, kk - 1, axis=1)[:, kk - 1] + margin[s : s + chunk]
        row, cand = np.divmod(np.flatnonzero(d2 <= most[:, None].astype(np.float32)), width)
        exact = ((Xt[cand] - q[row]) ** 2).sum(1)
        order = np.lexsort((cand, exact, row))
        row, cand, dist = row[order], cand[order], np.sqrt(exact[order])
        total = np.cumsum(mt[cand]) - mt[cand]
        before = total - total[np.searchsorted(row, np.arange(len(q)))][row]
        for i, (k, weighting) in enumerate(settings):
            wts = np.clip(k - before, 0.0, mt[cand])
            if weighting == "distance":
                zero = (dist == 0) & (wts > 0)
                matched = np.bincount(row, zero, len(q))[row] > 0
                wts = np.where(matched, np.where(zero, wts, 0.0), wts / np.where(dist > 0, dist, 1.0))
            out[i, s : s + chunk] = np.bincount(row, wts * yt[cand], len(q)) / np.bincount(row, wts, len(q))
    return out


# ---------------------------------------------------------------- one group


def standardized(x: np.ndarray, times: np.ndarray, ask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Training rows and rows to score, by the training rows' mean and deviation."""
    mean = np.average(x, axis=0, weights=times)
    scale = np.sqrt(np.average((x - mean) ** 2, axis=0, weights=times))
    scale = np.where(scale > 0, scale, 1.0)
    return (x - mean) / scale, (ask - mean) / scale


def _neighbours(params: dict) -> tuple[int, str]:
    return int(float(params.get("k", 5))), str(params.get("weights", "uniform"))


def fit_predict(Xt, yt, mt, Xe, method: Method, params: dict, target=None) -> np.ndarray:
    """Fit on training rows (``mt`` = multiplicities) and return the eval
    rows' scores; for the SVM kinds the margins."""
    return _fit_all(Xt, yt, mt, Xe, method, [params], target)[0][0]


def _fit_all(Xt, yt, mt, Xe, method: Method, settings: list[dict], target=None) -> list[tuple[np.ndarray, np.ndarray]]:
    """Scores and margins of the eval rows under each of ``settings``."""
    none = np.full(len(Xe), np.nan)
    if len(Xt) == 0 or len(Xe) == 0:
        return [(none, none)] * len(settings)
    if method.scale:
        Xt, Xe = standardized(Xt, mt, Xe)
    if method.kind == "knn":
        return [(s, none) for s in knn_scores(Xt, yt, mt, Xe, [_neighbours(p) for p in settings])]
    if method.kind == "rbf_svm":
        return _rbf_margins(Xt, yt, mt, Xe, method, settings)
    if method.kind == "svm":
        A, E = (np.hstack([x, np.ones((len(x), 1))]) for x in (Xt, Xe))
        found = _hinge_margins(A, yt, _class_weights(yt, mt, method.weights), E, {float(p.get("C", 1.0)) for p in settings})
        return [(found[float(p.get("C", 1.0))],) * 2 for p in settings]
    return [_fit(Xt, yt, mt, Xe, method, p, target) for p in settings]


def _hinge_margins(A, yt, w, E, penalties: set[float]) -> dict[float, np.ndarray]:
    """Margins of the rows ``E`` for each C. Fits go from small to large C, each from the solution before."""
    t, beta, found = np.where(yt == 1, 1.0, -1.0), None, {}
    for C in sorted(penalties):
        beta = _newton(A, t, w, C, "squared_hinge", start=beta)
        found[C] = E @ beta
    return found


def _rbf_margins(Xt, yt, mt, Xe, method: Method, settings: list[dict]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Random features are drawn once for each gamma."""
    w = _class_weights(yt, mt, method.weights)
    found = {}
    for gamma in dict.fromkeys(float(p.get("gamma", 1.0)) for p in settings):
        A, E = (np.hstack([_random_features(x, gamma, method.n_random_features, method.seed), np.ones((len(x), 1))]) for x in (Xt, Xe))
        found[gamma] = _hinge_margins(A, yt, w, E, {float(p.get("C", 1.0)) for p in settings if float(p.get("gamma", 1.0)) == gamma})
    margins = [found[float(p.get("gamma", 1.0))][float(p.get("C", 1.0))] for p in settings]
    return [(m, m) for m in margins]


def _fit(Xt, yt, mt, Xe, method: Method, params: dict, target=None) -> tuple[np.ndarray, np.ndarray]:
    margin = np.full(len(Xe), np.nan)
    if method.kind == "linear":
        A = np.hstack([Xt, np.ones((len(Xt), 1))])
        beta = _least_squares(A, np.asarray(target, float), mt)
        return np.hstack([Xe, np.ones((len(Xe), 1))]) @ beta, margin
    A = np.hstack([Xt, np.ones((len(Xt), 1))])
    beta = _newton(A, yt.astype(float), _class_weights(yt, mt, method.weights), float(params.get("C", 1.0)), "logistic")
    margin = np.hstack([Xe, np.ones((len(Xe), 1))]) @ beta
    return 1.0 / (1.0 + np.exp(-margin)), margin


def fit_and_score(pdf: pd.DataFrame, method: Method, features: list[str], candidates: list[tuple[int, dict]]) -> pd.DataFrame:
    """Fit the group's training rows under the settings of every candidate, and score its eval rows."""
    train, ev = pdf[pdf["_role"] == 0], pdf[pdf["_role"] == 1]
    out = ev[KEY + ["_mult", "_fit"]]
    if not len(ev):
        return out.assign(_cand=[], score=[], margin=[])
    target = train[method.target].to_numpy(float) if method.kind == "linear" else None
    y, m = train[LABEL].to_numpy(int), train["_mult"].to_numpy(float)
    settings = [(cand, {**method.defaults, **group_params(pd.DataFrame({"_params": [p]}))}) for cand, p in candidates]
    parts = []
    # candidates on the same terms are fitted together
    for mask in dict.fromkeys(p.get("features") for _, p in settings):
        cols = [c for c in features if mask is None or c in str(mask).split(",")]
        own = [(cand, p) for cand, p in settings if p.get("features") == mask]
        fitted = _fit_all(train[cols].to_numpy(float), y, m, ev[cols].to_numpy(float), method, [p for _, p in own], target)
        parts += [out.assign(_cand=cand, score=score, margin=margin) for (cand, _), (score, margin) in zip(own, fitted)]
    return pd.concat(parts, ignore_index=True)


#: Slope of the probability's log-odds where margins don't rank rows.
LEAST_SLOPE = 1e-6


def sigmoid_coefficients(pdf: pd.DataFrame) -> pd.DataFrame:
    """Platt scaling of one station: a and b of p = 1 / (1 + exp(a m + b))
    from margins ``margin`` and labels ``fcst_quality`` (weights ``_mult``). a
    is below 0, so that p rises with the margin."""
    m = pdf["margin"].to_numpy(float)
    y = pdf["fcst_quality"].to_numpy(float)
    w = pdf["_mult"].to_numpy(float)
    X = np.column_stack([m, np.ones_like(m)])
    beta = _newton(X, y, w, 1e6, "logistic")
    if beta[0] < LEAST_SLOPE:
        # margins that say nothing, or the opposite: all but the overall share of bad rows is dropped
        share = np.clip(np.average(y, weights=w), 1e-6, 1 - 1e-6)
        beta = np.array([LEAST_SLOPE, np.log(share / (1 - share))])
    return pd.DataFrame({"stationcode": [pdf["stationcode"].iloc[0]], "a": [-beta[0]], "b": [-beta[1]]})


def group_params(pdf: pd.DataFrame) -> dict:
    """The settings in a group's column ``_params``, numbers as such."""
    p = pdf["_params"].iloc[0] if len(pdf) else {}
    if isinstance(p, (list, tuple, np.ndarray)):
        p = dict(p)
    out = {}
    for k, v in (p or {}).items():
        try:
            out[k] = float(v) if k not in ("weights", "features") else v
        except (TypeError, ValueError):
            out[k] = v
    return out


# ---------------------------------------------------------------- Spark side

SCORED_SCHEMA = (
    "stationcode string, ept timestamp_ntz, fcst_quality int, abs_err double, _mult bigint, _cand int, _fit int, "
    "score double, margin double"
)


def compress(rows: DataFrame) -> DataFrame:
    """Identical design rows (split flags included) as one row with ``_mult``."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_mult"))


def fits_frame(rows: DataFrame, folds: int | None, final: bool) -> DataFrame:
    """Replicate compressed split rows into fits. Fold f: train on training
    rows outside fold f, score fold f. Final (-1): train on all training rows,
    score the test rows."""
    plans = []
    if folds:
        for f in range(folds):
            role = F.when(F.col("fold") == f, F.lit(1)).otherwise(F.lit(0))
            plans.append(F.when(F.col("is_test") == 0, F.struct(F.lit(f).alias("fit"), role.alias("role"))))
    if final:
        plans.append(F.struct(F.lit(-1).alias("fit"), F.col("is_test").cast("int").alias("role")))
    x = rows.withColumn("_p", F.explode(F.array(*plans))).filter(F.col("_p").isNotNull())
    return x.withColumns({"_fit": F.col("_p.fit"), "_role": F.col("_p.role")}).drop("_p")


def _candidate_table(candidates: DataFrame) -> DataFrame:
    """Per-station candidates ``(stationcode, _cand, _params)`` as one row per
    station holding the list of its candidates, as text, which is quick to
    hand over with every row."""
    listed = F.collect_list(F.struct(F.col("_cand").alias("c"), F.col("_params").alias("p")))
    return candidates.groupBy("stationcode").agg(F.to_json(listed).alias("_cands"))


#: Methods whose fits take less time than handing their rows over.
QUICK = ("linear", "logistic", "svm")


def split_fits(pdf: pd.DataFrame, folds: int | None, final: bool) -> list[pd.DataFrame]:
    """The rows of every fit of one station, as :func:`fits_frame` deals them."""
    train = pdf[pdf["is_test"] == 0]
    fits = [train.assign(_fit=f, _role=(train["fold"] == f).astype(int)) for f in range(folds or 0)]
    return fits + [pdf.assign(_fit=-1, _role=pdf["is_test"])] * final


# Rows to score per task for nearest neighbours: each block of rows to score
# gets its own copy of the fit's training rows.
KNN_BLOCK_ROWS = 4096


def block_queries(x: DataFrame, block_rows: int) -> DataFrame:
    """Add ``_block``: the rows to score of each (station, fit) are spread
    over ``ceil(n / block_rows)`` blocks by a hash of their key, and every
    training row is copied into each block of its (station, fit). Scoring a
    row by its neighbours needs the training rows only, so a large station's
    quadratic distance work runs in several tasks."""
    n = x.filter(F.col("_role") == 1).groupBy("stationcode", "_fit").agg(F.count(F.lit(1)).alias("_n_eval"))
    x = x.join(n, ["stationcode", "_fit"], "left")
    nb = F.greatest(F.lit(1), F.ceil(F.coalesce(F.col("_n_eval"), F.lit(0)) / block_rows)).cast("int")
    own = F.pmod(F.xxhash64(*KEY), nb).cast("int")
    blocks = F.when(F.col("_role") == 1, F.array(own)).otherwise(F.sequence(F.lit(0), nb - 1))
    return x.withColumn("_block", F.explode(blocks)).drop("_n_eval")


def run(
    rows: DataFrame,
    method: Method,
    features: list[str],
    candidates,
    folds: int | None,
    final: bool,
    block_rows: int = KNN_BLOCK_ROWS,
) -> DataFrame:
    """Scored eval rows of every (station, candidate, fit), one row per
    distinct eval row with its multiplicity.

    Rows are copied once per fit (folds, plus the final fit), not per
    candidate: each (station, fit) group loops over the candidates, which are
    either a literal grid shared by all stations or a table of per-station
    candidates ``(stationcode, _cand, _params)``. Methods that fit quickly get
    the rows of a station once, for all its fits. Nearest neighbours further
    split the rows to score into blocks of ``block_rows``."""
    quick = method.kind in QUICK
    cols = [*KEY, "is_test", "fold", *features] + ([method.target] if method.target not in (*KEY, *features) else [])
    x = compress(rows.select(*cols))
    if not quick:
        x = fits_frame(x, folds, final)
    keep = [*KEY, *features, "_mult", *(("is_test", "fold") if quick else ("_fit", "_role"))]
    if method.target not in keep:
        keep.append(method.target)
    grid: list[tuple[int, dict]] | None = None
    if isinstance(candidates, DataFrame):
        x = x.join(_candidate_table(candidates), "stationcode", "inner")
        keep.append("_cands")
    else:
        grid = [(i, {k: str(v) for k, v in c.items()}) for i, c in enumerate(candidates)]
    x = x.select(*keep)
    groups = ["stationcode"] if quick else ["stationcode", "_fit"]
    if method.kind == "knn":
        x = block_queries(x, block_rows)
        groups.append("_block")

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        if grid is not None:
            cands = grid
        else:
            cands = [(int(c["c"]), c["p"]) for c in json.loads(pdf["_cands"].iloc[0])]
        if method.kind == "knn":
            # neighbour ties are broken by training-row order: make it the key order
            pdf = pdf.sort_values(KEY, kind="mergesort", ignore_index=True)
        fits = split_fits(pdf, folds, final) if quick else [pdf]
        return pd.concat([fit_and_score(fit, method, features, cands) for fit in fits], ignore_index=True)

    return x.groupBy(*groups).applyInPandas(fn, SCORED_SCHEMA)


def expand(scored: DataFrame) -> DataFrame:
    """One row per original row (copies restored from ``_mult``)."""
    return scored.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_mult")))).drop("_i", "_mult")
