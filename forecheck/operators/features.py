"""Model inputs: the feature table and the design matrices.

The feature table keeps scored verification rows (incomplete rows are dropped
first), adds the day's weather summary, the bad-forecast label, the daily
forecast range, the daily mean changes and the hour class. Daily values are
grouped aggregates joined back on the day key.

Model rows are the day-ahead rows whose default terms and cloud type are all
present. Duplicate rows stay as rows of every design.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecheck.functions.numeric import round_half_even
from forecheck.operators import daily as daily_op
from forecheck.operators.changes import value_earlier, values_before
from forecheck.settings import (
    CLOUD_TYPE_LEVELS,
    DAILY_WEATHER_COLUMNS,
    DEFAULT_FEATURES,
    HOUR_CLASS_LEVELS,
    FeatureSpec,
)

BAD_ERROR = 5.0
LAGS = range(1, 10)

FEATURE_COLUMNS = (
    ["stationcode", "daysahead", "ept", "date", "hour", "month", "DST", "temp_fcst", "temp_actual", "err", "abs_err"]
    + ["fcst_quality", "class_hr", "daily_f_range"]
    + [f"abs_f_dif{k}" for k in LAGS]
    + [f"abs_f_dif{k}_avg" for k in LAGS]
    + [f"{c}_fcst_{g}" for c in DAILY_WEATHER_COLUMNS for g in ("hrly", "daily")]
    + ["cloud_cover_type_fcst"]
)


def label_quality(abs_err: Column, boundary: float = BAD_ERROR) -> Column:
    """1 (bad, the positive class) when the miss reaches the boundary, else 0."""
    return (abs_err >= boundary).cast("int")


def hour_class(dst: Column, hour: Column) -> Column:
    """0 outside DST; in DST the hour itself for 6-9 and 17-19, 0 at midnight
    and 1 for every other hour."""
    return (
        F.when(dst == 0, 0)
        .when(hour == 0, 0)
        .when(hour.between(6, 9) | hour.between(17, 19), hour)
        .otherwise(1)
        .cast("int")
    )


def season_hour_class(month: Column, hour: Column) -> Column:
    """The hour class with winter (December to February) in place of standard time."""
    return hour_class(F.when(month.isin(12, 1, 2), 0).otherwise(1), hour)


def optional_terms(features: DataFrame, n_lags: int = 4) -> DataFrame:
    """Per feature row the terms that designs leave out by default: the hour
    class by season, and the forecast change of the rows before it.

    Rows of one forecast hour differ only in their observation, so they are
    counted first and written out again after the look back; the window holds
    one row an hour, whatever the number of copies.
    """
    bad = F.count_if(F.col("fcst_quality") == 1)
    hours = features.groupBy("stationcode", "daysahead", "ept", "month", "hour").agg(
        F.max("abs_f_dif1").alias("abs_f_dif1"), F.count(F.lit(1)).alias("_n"), bad.alias("_bad")
    )
    before = values_before("abs_f_dif1", F.col("_n"), ["stationcode", "daysahead"], [F.col("ept")], n_lags)
    rows = hours.withColumn("_before", before).withColumn("_pos", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    return rows.select(
        "stationcode",
        "daysahead",
        "ept",
        (F.col("_pos") > F.col("_n") - F.col("_bad")).cast("int").alias("fcst_quality"),
        season_hour_class(F.col("month"), F.col("hour")).alias("class_hr_season"),
        *[value_earlier("abs_f_dif1", "_before", F.col("_pos"), i).alias(f"absf_dif1_lag{i}") for i in range(1, n_lags + 1)],
    )


def feature_table(changes: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES, scored_only: bool = True) -> DataFrame:
    """Feature rows from verification rows that carry forecast changes. Rows
    without an observed error are dropped first, unless ``scored_only`` is off."""
    # Station, horizon and date are never NULL on verification rows (the
    # loaders set such rows aside); stating it gives the hourly rows and the
    # daily rollup joined back onto them the same plan, so the forecast
    # shuffle underneath is built once.
    keys_present = F.col("stationcode").isNotNull() & F.col("daysahead").isNotNull() & F.col("date").isNotNull()
    v = changes.filter(F.col("abs_err").isNotNull() & keys_present if scored_only else keys_present)
    weather = daily_op.daily_weather_aggs()
    aggs = {"daily_f_range": daily_op.daily_range()}
    aggs.update({f"abs_f_dif{k}_avg": F.avg(f"abs_f_dif{k}") for k in LAGS})
    aggs.update({f"{c}_fcst_daily": weather[c] for c in DAILY_WEATHER_COLUMNS})
    days = v.groupBy(*daily_op.DAY).agg(*[a.alias(n) for n, a in aggs.items()])
    days = days.withColumns({f"{c}_fcst_daily": round_half_even(F.col(f"{c}_fcst_daily"), 2) for c in DAILY_WEATHER_COLUMNS})
    f = v.join(days, daily_op.DAY, "left")
    f = f.withColumns(
        {
            "fcst_quality": label_quality(F.col("abs_err")),
            "class_hr": hour_class(F.col("DST"), F.col("hour")),
            **{f"{c}_fcst_hrly": F.col(f"{c}_fcst") for c in DAILY_WEATHER_COLUMNS},
        }
    )
    extra = []
    if spec.n_change_lags > 0:
        w = Window.partitionBy("stationcode", "daysahead").orderBy("ept")
        for i in range(1, spec.n_change_lags + 1):
            f = f.withColumn(f"absf_dif1_lag{i}", F.lag("abs_f_dif1", i).over(w))
            extra.append(f"absf_dif1_lag{i}")
    return f.select(*FEATURE_COLUMNS, *extra)


def model_rows(features: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES, horizon: int = 1) -> DataFrame:
    """Rows of one horizon whose design terms and cloud type are all present."""
    need = spec.tree_terms() + ["cloud_cover_type_fcst"]
    cond = F.col("daysahead") == horizon
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)


def split_base(rows: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """The columns every design is built from; splitting these rows gives all
    designs the same train/test membership."""
    return rows.select("stationcode", "ept", "fcst_quality", "abs_err", *spec.tree_terms(), "cloud_cover_type_fcst")


def tree_design(rows: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Numeric design: every term as a double (hour class as its value)."""
    return rows.select(
        "stationcode", "ept", "fcst_quality", *[F.col(t).cast("double").alias(t) for t in spec.tree_terms()], *keep
    )


def onehot_columns(spec: FeatureSpec = DEFAULT_FEATURES) -> list[str]:
    cols = list(spec.onehot_numeric_terms())
    if spec.hour_class:
        cols += [f"class_hr_{h}" for h in HOUR_CLASS_LEVELS]
    cols += [f"cloud_cover_type_{lvl}" for lvl in CLOUD_TYPE_LEVELS[1:]]
    return cols


def onehot_design(rows: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Indicator design: the hour class keeps all its levels, the cloud type
    drops its first sorted level; no intercept."""
    ind = []
    if spec.hour_class:
        ind += [(F.col("class_hr") == h).cast("int").alias(f"class_hr_{h}") for h in HOUR_CLASS_LEVELS]
    ind += [
        (F.col("cloud_cover_type_fcst") == lvl).cast("int").alias(f"cloud_cover_type_{lvl}") for lvl in CLOUD_TYPE_LEVELS[1:]
    ]
    return rows.select(
        "stationcode",
        "ept",
        "fcst_quality",
        "abs_err",
        *[F.col(t).cast("double").alias(t) for t in spec.onehot_numeric_terms()],
        *ind,
        *keep,
    )


def hour_interactions(rows: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """Each change term times each hour-class indicator (main effects apart)."""
    cols = []
    for t in spec.change_terms():
        for h in HOUR_CLASS_LEVELS:
            cols.append(F.when(F.col("class_hr") == h, F.col(t)).otherwise(F.lit(0.0)).cast("double").alias(f"{t}_x_hr{h}"))
    return rows.select("stationcode", "ept", "fcst_quality", *cols)


def correlation(design: DataFrame, terms: list[str], group_cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of terms per group, diagonal included:
    sample covariance over the product of sample deviations, NULL when either
    term is constant. One aggregate over the rows; only the result is
    reshaped into long form."""
    aggs = []
    for i, a in enumerate(terms):
        for j, b in enumerate(terms):
            if j < i:
                continue
            r = F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
            # a constant term has zero deviation: r stays NULL
            aggs.append(F.when((F.stddev_samp(a) > 0) & (F.stddev_samp(b) > 0), r).alias(f"_r{i}_{j}"))
    wide = design.groupBy(*group_cols).agg(*aggs)
    cells = []
    for i, a in enumerate(terms):
        for j, b in enumerate(terms):
            src = f"_r{i}_{j}" if j >= i else f"_r{j}_{i}"
            cells.append(F.struct(F.lit(a).alias("term_a"), F.lit(b).alias("term_b"), F.col(src).alias("r")))
    long = wide.select(*group_cols, F.explode(F.array(*cells)).alias("_c"))
    return long.select(*group_cols, "_c.term_a", "_c.term_b", "_c.r")
