"""How good the forecasts are against other forecasts, over time and by day:
drift, skill over persistence, gains of revisions and of same-day releases,
and trends of the error on observed changes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecheck.functions.clock import DstPeriods, shift_hours
from forecheck.operators import features as feat
from forecheck.operators.daily import distinct_days as distinct_days_op
from forecheck.operators.trends import fit_lines
from forecheck.operators.verify import KEY, after_hour, align_observations, select_forecasts
from forecheck.plans import inputs
from forecheck.settings import DEFAULT_VERIFICATION
from forecheck.sources.sinks import run_path, write_table

SH = ["stationcode", "daysahead"]
LAGS = range(1, DEFAULT_VERIFICATION.max_lag + 1)
ALL_HORIZONS = replace(DEFAULT_VERIFICATION, horizons=tuple(range(8)))
REGULAR_RELEASE = 7


def error_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean absolute error per station and horizon, with the slope of a
    line through the months (°F a month), each month counting once."""
    v = inputs.verified(spark, data_dir, ALL_HORIZONS).filter(F.col("abs_err").isNotNull())
    months = v.groupBy(*SH, "year", "month").agg(F.count(F.lit(1)).alias("n"), F.avg("abs_err").alias("mae"))
    line = F.regr_slope("mae", F.col("year") * 12 + F.col("month")).over(Window.partitionBy(*SH))
    return months.withColumn("slope", line)


def persistence_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the forecasts beside that of repeating the temperature observed
    at the same hour of the last day known at release."""
    v = inputs.verified(spark, data_dir, ALL_HORIZONS, weather=False).filter(F.col("abs_err").isNotNull())
    v = v.withColumn("_known", shift_hours(F.col("ept"), (F.col("daysahead") + 1) * 24))
    seen = align_observations(inputs.observations(spark, data_dir), ALL_HORIZONS).filter(F.col("temp").isNotNull())
    seen = seen.groupBy("stationcode", F.col("ept").alias("_known")).agg(F.avg("temp").alias("_baseline"))
    out = v.join(seen, ["stationcode", "_known"]).groupBy(*SH).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("abs_err").alias("mae_forecast"),
        F.avg(F.abs(F.col("_baseline") - F.col("temp_actual"))).alias("mae_persistence"),
    )
    return out.withColumn("skill", 1 - F.try_divide("mae_forecast", "mae_persistence"))


def revision_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of forecasts revised after the regular release beside that of the
    regular one for the same hour, per station, horizon and release hour."""
    settings = replace(ALL_HORIZONS, release_hour=None)
    fc = inputs.forecasts(spark, data_dir, settings).filter(F.col("historydate") < F.col("ept"))
    fc = select_forecasts(fc, DstPeriods(inputs.dst_periods(spark, data_dir)), settings)
    fc = fc.filter(F.year("ept").isin(list(settings.years)))
    latest = fc.groupBy(*KEY, "rls_hr").agg(F.max(F.struct("historydate", "temp")).getField("temp").alias("revised"))
    # at most one row per hour of the day and forecast hour is left for the window
    regular = F.max(F.when(F.col("rls_hr") == REGULAR_RELEASE, F.col("revised"))).over(Window.partitionBy(*KEY))
    pairs = latest.withColumn("regular", regular).filter(
        (F.col("rls_hr") > REGULAR_RELEASE) & F.col("regular").isNotNull() & F.col("revised").isNotNull()
    )
    obs = align_observations(inputs.observations(spark, data_dir, settings), settings)
    pairs = pairs.join(obs.select("stationcode", "ept", "temp").filter(F.col("temp").isNotNull()), ["stationcode", "ept"])
    out = pairs.groupBy(*SH, "rls_hr").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("regular") - F.col("temp"))).alias("mae_regular"),
        F.avg(F.abs(F.col("revised") - F.col("temp"))).alias("mae_revised"),
    )
    return out.withColumn("gain", F.col("mae_regular") - F.col("mae_revised"))


def same_day_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of same-day beside day-ahead forecasts over the hours after 10:00
    that both cover; every hour counts once."""
    v = after_hour(inputs.verified(spark, data_dir)).filter(F.col("abs_err").isNotNull())
    same, ahead = F.col("_same"), F.col("_ahead")
    hours = v.groupBy("stationcode", "ept").agg(
        F.avg(F.when(F.col("daysahead") == 0, F.col("abs_err"))).alias("_same"),
        F.avg(F.when(F.col("daysahead") == 1, F.col("abs_err"))).alias("_ahead"),
    )
    equal = F.abs(same - ahead) <= 1e-9
    return hours.filter(same.isNotNull() & ahead.isNotNull()).groupBy("stationcode").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(same).alias("mae_same_day"),
        F.avg(ahead).alias("mae_day_ahead"),
        (F.avg(ahead) - F.avg(same)).alias("gain"),
        F.count_if(~equal & (same < ahead)).alias("n_better"),
        F.count_if(equal).alias("n_equal"),
        F.count_if(~equal & (same > ahead)).alias("n_worse"),
    )


def observed_change_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the verification table with the observed changes, and fit lines of
    the absolute and the signed error on them: over all changes (direction 0),
    rising (1) and falling ones (-1)."""
    v = write_table(inputs.verified(spark, data_dir, observed=True), run_path(spark, "verification_observed_changes"))
    labels = [("lag", "int"), ("direction", "int"), ("of", "string")]
    lines = []
    for k in LAGS:
        x = F.col(f"a_dif{k}")
        for direction, used in ((0, F.col(f"abs_a_dif{k}")), (1, F.when(x > 0, x)), (-1, F.when(x < 0, x))):
            lines += [({"lag": k, "direction": direction, "of": y}, used, F.col(y)) for y in ("abs_err", "err")]
    fits = fit_lines(v, SH, lines, labels).filter(F.col("n") > 0)

    def pick(y: str, c: str):
        return F.max(F.when(F.col("of") == y, F.col(c)))

    return fits.groupBy(*SH, "lag", "direction").agg(
        F.max("n").alias("n"),
        pick("abs_err", "slope").alias("slope_abs"),
        pick("abs_err", "intercept").alias("intercept_abs"),
        pick("err", "slope").alias("slope_err"),
        pick("err", "intercept").alias("intercept_err"),
    )


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station, horizon and day: forecast range, mean absolute error
    and mean absolute forecast changes over 1..9 rows."""
    return distinct_days_op(inputs.verified(spark, data_dir, changes=True), DEFAULT_VERIFICATION.max_lag)


def optional_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model terms that are off by default: hour class by season, and the
    forecast change of the four rows before."""
    return feat.optional_terms(feat.feature_table(inputs.verified(spark, data_dir, changes=True)))
