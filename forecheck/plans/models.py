"""Model jobs: fit per station on training rows, tune by five-fold
cross-validation, and score the test rows.

Linear, logistic, support-vector and nearest-neighbour models run through
:mod:`forecheck.operators.small_models` (every station, candidate and fold in
one job); complement naive Bayes is closed-form sums; tree ensembles are in
:mod:`forecheck.plans.trees`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecheck.operators import curves
from forecheck.operators import small_models as sm
from forecheck.operators.features import onehot_columns
from forecheck.plans.features import FOLDS, split_onehot
from forecheck.session import cut_lineage

S = ["stationcode"]
BAD_ERROR = 5.0
OUT = ["stationcode", "ept", "fcst_quality", "score", "prediction"]

LINEAR = sm.Method("linear", "linear", scale=False, weights=None, target="abs_err")
LOGISTIC = sm.Method("logistic", "logistic", scale=True, weights="balanced", defaults={"C": 1.0})
LINEAR_SVM = sm.Method("linear_svm", "svm", scale=True, weights="balanced")
RBF_SVM = sm.Method("rbf_svm", "rbf_svm", scale=True, weights="balanced")
KNN = sm.Method("knn", "knn", scale=True, weights=None)

# Parameter grids of the tuned families.
SVM_C = [0.25, 0.5, 1.0, 2.0, 4.0]
RBF_GAMMA = [0.125, 0.25, 0.5, 1.0, 2.0, 4.0]
GRIDS = {
    "knn": [{"k": k, "weights": w} for k in (1, 3, 5, 7) for w in ("uniform", "distance")],
    "linear_svm": [{"C": c} for c in SVM_C],
    "rbf_svm": [{"C": c, "gamma": g} for c in SVM_C for g in RBF_GAMMA],
}
METHODS = {"knn": KNN, "linear_svm": LINEAR_SVM, "rbf_svm": RBF_SVM, "logistic": LOGISTIC}


def _features() -> list[str]:
    return onehot_columns()


def _final(scored: DataFrame) -> DataFrame:
    return sm.expand(scored.filter(F.col("_fit") == -1))


def linear_error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of absolute error on the indicator design; a test row is
    flagged bad when the estimate reaches 5 °F."""
    rows = split_onehot(spark, data_dir)
    s = _final(sm.run(rows, LINEAR, _features(), [{}], folds=None, final=True))
    return s.select(
        "stationcode", "ept", "fcst_quality", "score",
        (F.col("score") >= BAD_ERROR).cast("int").alias("prediction"),
        F.col("score").alias("predicted_abs_err"),
    )


def _linear_with_error(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    rows = split_onehot(spark, data_dir, horizon)
    return _final(sm.run(rows, LINEAR, _features(), [{}], folds=None, final=True))


def regression_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute difference of actual and estimated absolute error on test rows."""
    s = _linear_with_error(spark, data_dir)
    g = s.groupBy(*S).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("abs_err") - F.col("score"))).alias("mae"))
    return g.select(*S, F.col("n").cast("bigint").alias("n"), "mae")


def threshold_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against estimated good/bad counts at 5 °F with 'All' margins."""
    s = _linear_with_error(spark, data_dir)
    a = F.col("abs_err") >= BAD_ERROR
    p = F.col("score") >= BAD_ERROR
    cells = []
    for an, ac in (("good", ~a), ("bad", a), ("All", F.lit(True))):
        for pn, pc in (("good", ~p), ("bad", p), ("All", F.lit(True))):
            cells.append(F.struct(F.lit(an).alias("actual"), F.lit(pn).alias("predicted"), F.count_if(ac & pc).alias("n")))
    g = s.groupBy(*S).agg(F.array(*cells).alias("_c"))
    x = g.select(*S, F.explode("_c").alias("_x"))
    return x.select(*S, "_x.actual", "_x.predicted", F.col("_x.n").cast("bigint").alias("n"))


def logistic_model(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Class-balanced L2 logistic regression (C = 1) on standardized terms."""
    rows = split_onehot(spark, data_dir, horizon)
    s = _final(sm.run(rows, LOGISTIC, _features(), [{"C": 1.0}], folds=None, final=True))
    return s.select("stationcode", "ept", "fcst_quality", "score", (F.col("score") >= 0.5).cast("int").alias("prediction"))


# ------------------------------------------------------------------ tuning


def fold_scores(scored: DataFrame) -> DataFrame:
    """AUROC of every (station, candidate, fold) from scored eval rows."""
    s = scored.filter(F.col("_fit") >= 0).withColumn("label", F.col("fcst_quality"))
    counts = curves.threshold_counts(s, ["stationcode", "_cand", "_fit"], weight="_mult")
    return curves.auroc(counts, ["stationcode", "_cand", "_fit"])


def rank_candidates(scores: DataFrame, candidates: list[dict], method: str) -> DataFrame:
    """Mean fold score per candidate and the best one (first on ties)."""
    g = scores.groupBy("stationcode", "_cand").agg(F.avg("auroc").alias("mean_score"))
    w = Window.partitionBy("stationcode").orderBy(F.col("mean_score").desc_nulls_last(), F.col("_cand").asc())
    g = g.withColumn("is_best", F.row_number().over(w) == 1)
    params = F.array(
        *[F.create_map(*[x for k, v in c.items() for x in (F.lit(k), F.lit(str(v)))]) for c in candidates]
    )
    return g.select(
        "stationcode",
        F.lit(method).alias("method"),
        F.col("_cand").cast("int").alias("candidate"),
        F.element_at(params, F.col("_cand") + 1).alias("params"),
        "mean_score",
        "is_best",
    )


def tuned(spark: SparkSession, data_dir: str, method: sm.Method, grid: list[dict]) -> tuple[DataFrame, DataFrame]:
    """Cross-validated search over ``grid``, then the final fit of each
    station's best candidate. Returns (search table, all scored eval rows)."""
    rows = cut_lineage(split_onehot(spark, data_dir))  # read several times below
    cv = cut_lineage(sm.run(rows, method, _features(), grid, folds=FOLDS, final=False))
    table = rank_candidates(fold_scores(cv), grid, method.name)
    best = table.filter("is_best").select("stationcode", F.col("candidate").alias("_cand"), F.col("params").alias("_params"))
    fin = sm.run(rows, method, _features(), best, folds=None, final=True)
    oof = cv.join(best.select("stationcode", "_cand"), ["stationcode", "_cand"], "inner")
    return table, oof.unionByName(fin)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold AUROC of each KNN candidate (k in 1, 3, 5, 7, uniform or
    distance weighting) per station, with the best marked."""
    rows = cut_lineage(split_onehot(spark, data_dir))  # read several times below
    grid = GRIDS["knn"]
    cv = sm.run(rows, KNN, _features(), grid, folds=FOLDS, final=False)
    return rank_candidates(fold_scores(cv), grid, "knn")


def knn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-nearest-neighbour vote on standardized terms, k and weighting tuned."""
    _, s = tuned(spark, data_dir, KNN, GRIDS["knn"])
    s = _final(s)
    return s.select("stationcode", "ept", "fcst_quality", "score", (F.col("score") > 0.5).cast("int").alias("prediction"))


def platt(oof: DataFrame, final: DataFrame) -> DataFrame:
    """Fit p = 1 / (1 + exp(a * m + b)) per station on out-of-fold margins of
    training rows, and apply it to the final model's test margins."""
    coef = oof.select("stationcode", "margin", "fcst_quality", "_mult").groupBy("stationcode").applyInPandas(
        sm.sigmoid_coefficients, "stationcode string, a double, b double"
    )
    j = final.join(coef, "stationcode", "left")
    return j.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("a") * F.col("margin") + F.col("b"))))


def _svm(spark: SparkSession, data_dir: str, method: sm.Method) -> DataFrame:
    _, s = tuned(spark, data_dir, method, GRIDS[method.name])
    cal = platt(s.filter(F.col("_fit") >= 0), _final(s))
    return cal.select(
        "stationcode", "ept", "fcst_quality", "margin", "score", (F.col("margin") > 0).cast("int").alias("prediction")
    )


def calibrated_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM margins of test rows turned into probabilities by a sigmoid
    fitted on out-of-fold training margins."""
    return _svm(spark, data_dir, LINEAR_SVM)


def linear_svm_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced linear SVM, C tuned, calibrated probability as score."""
    return _svm(spark, data_dir, LINEAR_SVM).select(*OUT)


def rbf_svm_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced RBF-kernel SVM by random Fourier features, C and gamma
    tuned, calibrated probability as score."""
    return _svm(spark, data_dir, RBF_SVM).select(*OUT)


# ------------------------------------------------------------ naive Bayes


def complement_nb_model(spark: SparkSession, data_dir: str, alpha: float = 1.0, horizon: int = 1) -> DataFrame:
    """Complement naive Bayes on the unscaled indicator design: each class is
    described by the smoothed term shares of the *other* class; the class
    whose complement fits the row worst wins. All sums are one aggregate."""
    rows = split_onehot(spark, data_dir, horizon)
    feats = _features()
    train = rows.filter(F.col("is_test") == 0)
    sums = train.groupBy("stationcode").agg(
        *[F.sum(F.when(F.col("fcst_quality") == c, F.col(t)).otherwise(0.0)).alias(f"_s{c}_{i}") for c in (0, 1) for i, t in enumerate(feats)]
    )
    # complement of class c is the other class: its sums plus smoothing
    logw = {}
    for c in (0, 1):
        other = 1 - c
        comp = [F.col(f"_s{other}_{i}") + alpha for i in range(len(feats))]
        total = comp[0]
        for x in comp[1:]:
            total = total + x
        for i in range(len(feats)):
            logw[(c, i)] = -F.log(comp[i] / total)
    coef = sums.select("stationcode", *[logw[(c, i)].alias(f"_w{c}_{i}") for c in (0, 1) for i in range(len(feats))])
    test = rows.filter(F.col("is_test") == 1).join(coef, "stationcode", "inner")

    def jll(c: int):
        e = F.lit(0.0)
        for i, t in enumerate(feats):
            e = e + F.col(t) * F.col(f"_w{c}_{i}")
        return e

    test = test.withColumns({"_j0": jll(0), "_j1": jll(1)})
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("_j0") - F.col("_j1")))
    return test.select(
        "stationcode", "ept", "fcst_quality", score.alias("score"), (F.col("_j1") > F.col("_j0")).cast("int").alias("prediction")
    )
