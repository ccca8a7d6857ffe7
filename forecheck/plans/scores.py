"""Threshold metrics of a bad-forecast score, per station.

The score used by these jobs is the forecast relative humidity scaled to 0..1
(humid hours are the ones whose forecasts miss most), evaluated on day-ahead
scored verification rows; a forecast is bad when it misses by 5 °F or more.
The same operators evaluate the scores of the fitted models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.operators import curves
from forecheck.plans import inputs

S = ["stationcode"]
BAD_ERROR = 5.0
THRESHOLD = 0.9
ALPHA = 0.1713


def humidity_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-ahead scored rows with ``label`` (1 = bad) and ``score`` = humidity / 100."""
    v = inputs.verified(spark, data_dir)
    v = v.filter((F.col("daysahead") == 1) & F.col("abs_err").isNotNull() & F.col("rel_humidity_fcst").isNotNull())
    return v.select(
        "stationcode",
        "ept",
        (F.col("abs_err") >= BAD_ERROR).cast("int").alias("label"),
        (F.col("rel_humidity_fcst") / 100.0).alias("score"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp per station with bad predicted when score >= 0.9."""
    return curves.confusion(humidity_scored(spark, data_dir), S, F.col("score") >= THRESHOLD)


def classification_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, TPR, TNR and FPR per station at score >= 0.9."""
    cm = curves.confusion(humidity_scored(spark, data_dir), S, F.col("score") >= THRESHOLD)
    return curves.rates(cm, S)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted means."""
    cm = curves.confusion(humidity_scored(spark, data_dir), S, F.col("score") >= THRESHOLD)
    return curves.report(cm, S)


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(humidity_scored(spark, data_dir), S)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points at every distinct score, plus the origin."""
    return curves.roc_curve(_counts(spark, data_dir), S)


def auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per station with both classes."""
    return curves.auroc(_counts(spark, data_dir), S)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score."""
    return curves.pr_curve(_counts(spark, data_dir), S)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (no interpolation) per station with a bad row."""
    return curves.average_precision(_counts(spark, data_dir), S)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold maximising TPR - FPR, with its rates."""
    b = curves.best_threshold(_counts(spark, data_dir), S)
    return b.select("stationcode", "best_thres", "tpr_best", "fpr_best", "tnr_best")


def pr_operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at the best ROC threshold."""
    return curves.pr_operating_point(curves.best_threshold(_counts(spark, data_dir), S), S)


def confusion_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts with bad predicted only when score > 0.1713."""
    return curves.confusion(humidity_scored(spark, data_dir), S, F.col("score") > ALPHA)
