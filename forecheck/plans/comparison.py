"""Comparing model families per station: SMOTE rows, the scorecard and its
writer."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.operators import curves
from forecheck.operators import sampling
from forecheck.operators.oversample import smote as smote_op
from forecheck.plans import features as ft
from forecheck.plans import models as md
from forecheck.plans import trees
from forecheck.session import cut_lineage
from forecheck.settings import DEFAULT_FEATURES, DEFAULT_VERIFICATION
from forecheck.sources.sinks import write_run

S = ["stationcode"]
SCORECARD_COLUMNS = [
    "station", "method", "null_acc", "mae", "acc", "tpr", "fpr", "tnr", "auroc", "auprc",
    "best_thres", "tpr_best", "fpr_best", "tnr_best", "exec_time",
]


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic bad training rows on the standardized 14-term design."""
    terms = DEFAULT_FEATURES.tree_terms()
    z = sampling.standardize(ft.split_tree(spark, data_dir), terms, S)
    train = z.filter(F.col("is_test") == 0).select("stationcode", "fcst_quality", *[f"z_{t}" for t in terms])
    return smote_op(train, [f"z_{t}" for t in terms])


def scorecard_rows(scored: DataFrame, method: str, seconds: float, null_acc: DataFrame, mae: DataFrame | None = None) -> DataFrame:
    """One scorecard row per station from a model's scored test rows
    (``fcst_quality``, ``score``, ``prediction``)."""
    s = scored.withColumn("label", F.col("fcst_quality"))
    cm = curves.rates(curves.confusion(s, S, F.col("prediction") == 1), S)
    out = cm.join(null_acc, S, "left")
    if mae is None:
        counts = curves.threshold_counts(s, S)
        best = curves.best_threshold(counts, S).select("stationcode", "best_thres", "tpr_best", "fpr_best", "tnr_best")
        out = (
            out.join(curves.auroc(counts, S), S, "left")
            .join(curves.average_precision(counts, S).withColumnRenamed("ap", "auprc"), S, "left")
            .join(best, S, "left")
            .withColumn("mae", F.lit(None).cast("double"))
        )
    else:
        out = out.join(mae, S, "left")
        for c in ("auroc", "auprc", "best_thres", "tpr_best", "fpr_best", "tnr_best"):
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out.select(
        F.col("stationcode").alias("station"),
        F.lit(method).alias("method"),
        "null_acc", "mae",
        F.col("accuracy").alias("acc"),
        "tpr", "fpr", "tnr", "auroc", "auprc", "best_thres", "tpr_best", "fpr_best", "tnr_best",
        F.lit(seconds / 60.0).alias("exec_time"),
    )


FAMILIES = {
    "logistic": md.logistic_model,
    "complement_nb": md.complement_nb_model,
    "knn": md.knn_model,
    "linear_svm": md.linear_svm_model,
    "rbf_svm": md.rbf_svm_model,
    "random_forest": trees.random_forest_model,
    "gradient_boosting": trees.gradient_boosting_model,
    "weighted_boosting": trees.weighted_boosting_model,
}


def compare_models(spark: SparkSession, data_dir: str, methods: tuple[str, ...] | None = None) -> DataFrame:
    """Split, tune, refit and score every model family per station and stack
    the scorecards (the linear error model reports its MAE instead of curve
    metrics). Each family's scored test rows are materialised before their
    metrics, so its elapsed time covers the fitting."""
    with ft.shared_split():
        return _compare(spark, data_dir, methods)


def _compare(spark: SparkSession, data_dir: str, methods: tuple[str, ...] | None, horizon: int = 1) -> DataFrame:
    bal = cut_lineage(ft.class_balance(spark, data_dir, horizon).select("stationcode", "null_acc"))
    cards = []
    t0 = time.time()
    lin = cut_lineage(
        md._linear_with_error(spark, data_dir, horizon).withColumn("prediction", (F.col("score") >= md.BAD_ERROR).cast("int"))
    )
    mae = lin.groupBy(*S).agg(F.avg(F.abs(F.col("abs_err") - F.col("score"))).alias("mae"))
    cards.append(scorecard_rows(lin, "linear", time.time() - t0, bal, mae))
    for name, fn in FAMILIES.items():
        if methods is not None and name not in methods:
            continue
        t0 = time.time()
        scored = cut_lineage(fn(spark, data_dir) if horizon == 1 else fn(spark, data_dir, horizon=horizon))
        cards.append(scorecard_rows(scored, name, time.time() - t0, bal))
    out = cards[0]
    for c in cards[1:]:
        out = out.unionByName(c, allowMissingColumns=True)
    # the scorecard is small; materialise it before the shared inputs are released
    return cut_lineage(out.select(*SCORECARD_COLUMNS))


# Families that can be fitted on any horizon's rows.
HORIZON_FAMILIES = ("logistic", "complement_nb")


def scorecard_by_horizon(spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = (0, 1)) -> DataFrame:
    """The scorecard of the linear error model, logistic regression and
    complement naive Bayes fitted separately on same-day (horizon 0) and
    day-ahead (horizon 1) rows, tagged with the horizon, to compare how
    predictable bad forecasts are at each lead time."""
    with ft.shared_split():
        cards = [
            _compare(spark, data_dir, HORIZON_FAMILIES, horizon=h).select(F.lit(h).alias("horizon"), *SCORECARD_COLUMNS)
            for h in horizons
        ]
    out = cards[0]
    for c in cards[1:]:
        out = out.unionByName(c)
    return out


# Families whose score is a probability of a bad forecast.
PROBABILITY_FAMILIES = {
    "logistic": md.logistic_model,
    "complement_nb": md.complement_nb_model,
    "linear_svm": md.linear_svm_model,
}


def calibration_table(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per station and method, the observed share of bad forecasts among test
    rows in each tenth of predicted probability, beside the bin's mean
    predicted probability. Checks whether a score near 0.7 means a bad
    forecast about 70 % of the time, which the best-threshold choice and the
    calibrated SVM scores rely on."""
    with ft.shared_split():
        parts = []
        for name, fn in PROBABILITY_FAMILIES.items():
            scored = cut_lineage(fn(spark, data_dir))
            parts.append(scored.select("stationcode", F.lit(name).alias("method"), F.col("fcst_quality").alias("label"), "score"))
        stacked = parts[0]
        for p in parts[1:]:
            stacked = stacked.unionByName(p)
        # small (bins rows per station and method); materialise before the shared inputs are released
        return cut_lineage(curves.reliability(stacked, ["stationcode", "method"], bins))


# Families fitted by grouped NumPy solvers, all stations in one job.
GROUPED_FAMILIES = ("logistic", "complement_nb", "knn", "linear_svm", "rbf_svm")


def store_scorecard(spark: SparkSession, data_dir: str, methods: tuple[str, ...] = GROUPED_FAMILIES) -> DataFrame:
    """Write the scorecard of the linear error model and ``methods`` to a new
    run folder, partitioned by station, and return it. Tags name the settings
    the models were fitted with: forecast years, whether sunshine is a term,
    the metric that tuning maximises, and that DST and standard time are both
    included. Tree ensembles take far longer and are left out by default."""
    card = compare_models(spark, data_dir, methods=methods)
    tagged = card.withColumns(
        {
            "year": F.lit("-".join(str(y) for y in DEFAULT_VERIFICATION.years)),
            "sunshine": F.lit(DEFAULT_FEATURES.sunshine),
            "metric": F.lit("roc_auc"),
            "dst": F.lit("both"),
        }
    )
    return write_run(tagged, "scorecard", ("station",), tagged.select("station")).select(tagged.columns)

