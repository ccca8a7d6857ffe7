"""Feature jobs: the feature table, design matrices, the split and the
training-fitted transformations."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.functions.numeric import ratio
from forecheck.operators import features as feat
from forecheck.operators import sampling
from forecheck.plans import inputs
from forecheck.session import cut_lineage
from forecheck.settings import DEFAULT_FEATURES

S = ["stationcode"]
SEED = 1
TEST_SHARE = 0.2
FOLDS = 5


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_table(inputs.verified(spark, data_dir, changes=True))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored verification rows with daily weather, label, daily range, daily
    mean changes and hour class."""
    return features(spark, data_dir)


def class_balance(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Share of bad forecasts (day-ahead unless another horizon is named) and
    majority-class accuracy per station."""
    f = features(spark, data_dir).filter(F.col("daysahead") == horizon)
    g = f.groupBy(*S).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fcst_quality") == 1).alias("n_bad"))
    n, bad = F.col("n"), F.col("n_bad")
    return g.select(
        *S,
        n.cast("bigint").alias("n"),
        bad.cast("bigint").alias("n_bad"),
        ratio(bad, n).alias("bad_share"),
        ratio(F.greatest(bad, n - bad), n).alias("null_acc"),
        ratio(n - bad, bad).alias("neg_pos_ratio"),
    )


def model_rows(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Complete feature rows of one horizon. The horizon is chosen before the
    daily rollups (all of them are per horizon), so the hourly rows and the
    rollup joined onto them share one forecast shuffle."""
    changes = inputs.verified(spark, data_dir, changes=True).filter(F.col("daysahead") == horizon)
    return feat.model_rows(feat.feature_table(changes), horizon=horizon)


def tree_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-term numeric design with the label, per station."""
    return feat.tree_design(model_rows(spark, data_dir))


def onehot_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator-coded design with the label and absolute error, per station."""
    return feat.onehot_design(model_rows(spark, data_dir))


def hour_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-class interactions of the change terms, per station."""
    return feat.hour_interactions(model_rows(spark, data_dir))


SPLIT_COLUMNS = ("is_test", "fold")


_shared: dict[tuple[int, str, int], DataFrame] = {}
_scopes = [0]


@contextmanager
def shared_split():
    """Inside this block the split model rows of a table folder are built once
    and materialised (shared checkpoint folder, else persisted), so several
    model jobs over the same folder reuse them instead of rebuilding the
    verification and feature tables."""
    _scopes[0] += 1
    try:
        yield
    finally:
        _scopes[0] -= 1
        if _scopes[0] == 0:
            for df in _shared.values():
                df.unpersist()
            _shared.clear()


def split_rows(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Model rows of one horizon (day-ahead by default) with ``is_test`` and
    ``fold`` (seed 1, 20 % test, 5 folds)."""
    key = (id(spark), data_dir, horizon)
    if _scopes[0] and key in _shared:
        return _shared[key]
    base = feat.split_base(model_rows(spark, data_dir, horizon))
    rows = sampling.assign_split(base, S, test_share=TEST_SHARE, seed=SEED, folds=FOLDS)
    if _scopes[0]:
        rows = cut_lineage(rows)
        _shared[key] = rows
    return rows


def split_tree(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Tree design rows with ``is_test`` and ``fold``."""
    return feat.tree_design(split_rows(spark, data_dir, horizon), keep=("abs_err", *SPLIT_COLUMNS))


def split_onehot(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Indicator design rows with ``is_test`` and ``fold`` (same membership)."""
    return feat.onehot_design(split_rows(spark, data_dir, horizon), keep=SPLIT_COLUMNS)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split per station and class."""
    return split_tree(spark, data_dir).select("stationcode", "ept", "fcst_quality", "is_test")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified folds of the training rows."""
    s = split_tree(spark, data_dir).filter(F.col("is_test") == 0)
    return s.select("stationcode", "ept", "fcst_quality", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and ratio weights of good and bad training rows per station."""
    return sampling.class_weights(split_tree(spark, data_dir), S)


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-frequency bins of each numeric term, edges from training rows."""
    terms = [t for t in DEFAULT_FEATURES.tree_terms() if t != "class_hr"]
    b = sampling.quantile_bins(split_tree(spark, data_dir), terms, S)
    return b.select("stationcode", "ept", "fcst_quality", "is_test", *[f"bin_{t}" for t in terms])


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric indicator-design terms standardized with training statistics."""
    terms = DEFAULT_FEATURES.onehot_numeric_terms()
    z = sampling.standardize(split_tree(spark, data_dir), terms, S)
    return z.select("stationcode", "ept", "fcst_quality", "is_test", *[f"z_{t}" for t in terms])


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between every ordered pair of the 14 default terms."""
    return feat.correlation(tree_design(spark, data_dir), DEFAULT_FEATURES.tree_terms(), S)
