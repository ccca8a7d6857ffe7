"""Diagnostic jobs: how the forecast error depends on time of day, season,
forecast changes and weather, and which days and hours are worst or best."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.functions.numeric import round_half_even
from forecheck.operators import daily as daily_op
from forecheck.operators import extremes as ext
from forecheck.operators.boxstats import box_stats, outlying_rows
from forecheck.operators.trends import fit_lines, pair_density
from forecheck.plans import inputs
from forecheck.session import cut_lineage
from forecheck.settings import DEFAULT_VERIFICATION, VerificationSettings
from forecheck.sources.feeds import read_table, typed_observations_with_id
from forecheck.sources.sinks import write_run

SH = ["stationcode", "daysahead"]
LAGS = range(1, DEFAULT_VERIFICATION.max_lag + 1)
# Forecast weather variables of the hourly and daily trend lines, in order.
TREND_VARIABLES = (
    "sunshine_pct_possible",
    "rel_humidity",
    "cloud_cover",
    "visibility",
    "water_equivalent",
    "precip_probability",
)


def dst_hour_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which hours of the day is each station's day-ahead forecast least
    reliable during daylight saving time: box statistics and mean of the
    absolute error per station and hour, day-ahead DST rows only."""
    v = inputs.verified(spark, data_dir).filter((F.col("daysahead") == 1) & (F.col("DST") == 1))
    return box_stats(v, ["stationcode", "hour"], "abs_err", mean_name="mean_abs_err")


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, horizon and day: forecast weather summary and mean absolute error."""
    return daily_op.daily_weather(inputs.verified(spark, data_dir))


def daily_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error per station, horizon and day (NULL for unscored days)."""
    return daily_op.daily_mae(inputs.verified(spark, data_dir))


def forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed error per station and horizon, 3 decimals (positive = warm)."""
    v = inputs.verified(spark, data_dir)
    g = v.groupBy(*SH).agg(F.count("err").alias("n"), F.avg("err").alias("bias"))
    return g.select(*SH, F.col("n").cast("bigint").alias("n"), round_half_even(F.col("bias"), 3).alias("bias"))


def _mean_change(v: DataFrame, by: list[str], lags) -> DataFrame:
    wide = v.groupBy(*SH, *by).agg(*[F.avg(f"abs_f_dif{k}").alias(f"_m{k}") for k in lags])
    arr = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_m{k}").alias("m")) for k in lags])
    long = wide.select(*SH, *by, F.explode(arr).alias("_x"))
    return long.select(*SH, *by, F.col("_x.lag").alias("lag"), F.col("_x.m").alias("mean_abs_change"))


def change_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute forecast change over 1..6 rows by hour, per DST flag."""
    return _mean_change(inputs.verified(spark, data_dir, changes=True), ["DST", "hour"], range(1, 7))


def change_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute forecast change over 1..9 rows by month."""
    return _mean_change(inputs.verified(spark, data_dir, changes=True), ["month"], LAGS)


LAG_LABEL = [("lag", "int")]


def change_error_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each (absolute change, absolute error) pair per station,
    horizon and lag, scaled by the spread of the counts."""
    v = inputs.verified(spark, data_dir, changes=True)
    pairs = [({"lag": k}, F.col(f"abs_f_dif{k}"), F.col("abs_err")) for k in LAGS]
    out = pair_density(v, SH, pairs, LAG_LABEL)
    return out.select(*SH, "lag", "x", "y", F.col("n").cast("bigint").alias("n"), "density")


def change_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line of absolute error on absolute forecast change, per lag."""
    v = inputs.verified(spark, data_dir, changes=True)
    lines = [({"lag": k}, F.col(f"abs_f_dif{k}"), F.col("abs_err")) for k in LAGS]
    return fit_lines(v, SH, lines, LAG_LABEL)


def signed_change_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate lines for rising (direction 1) and falling (-1) forecast change."""
    v = inputs.verified(spark, data_dir, changes=True)
    lines = []
    for k in LAGS:
        x = F.col(f"f_dif{k}")
        for d, cond in ((1, x > 0), (-1, x < 0)):
            lines.append(({"lag": k, "direction": d}, F.when(cond, x), F.col("abs_err")))
    out = fit_lines(v, SH, lines, [("lag", "int"), ("direction", "int")])
    return out.filter(F.col("n") > 0)


def range_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line of hourly absolute error on the day's forecast temperature range."""
    v = inputs.verified(spark, data_dir)
    v = daily_op.attach_daily(v, {"daily_f_range": daily_op.daily_range()})
    out = fit_lines(v, SH, [({}, F.col("daily_f_range"), F.col("abs_err"))], [])
    return out.select(*SH, "n", "slope", "intercept")


def daily_change_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of hourly absolute error on the day's mean absolute change, per lag."""
    v = inputs.verified(spark, data_dir, changes=True)
    v = daily_op.attach_daily(v, {f"abs_f_dif{k}_avg": F.avg(f"abs_f_dif{k}") for k in LAGS})
    lines = [({"lag": k}, F.col(f"abs_f_dif{k}_avg"), F.col("abs_err")) for k in LAGS]
    return fit_lines(v, SH, lines, LAG_LABEL)


def weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of hourly absolute error on six forecast weather variables (sunshine
    on daylight rows only), with each variable's largest value used."""
    v = inputs.verified(spark, data_dir)
    lines = []
    for var in TREND_VARIABLES:
        x = F.col(f"{var}_fcst")
        if var == "sunshine_pct_possible":
            x = F.when(F.col("sunshine_ind") == 1, x)
        lines.append(({"variable": var}, x, F.col("abs_err")))
    return fit_lines(v, SH, lines, [("variable", "string")], with_max_x=True)


def daily_weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the daily mean absolute error on six daily weather summaries."""
    d = daily_op.daily_weather(inputs.verified(spark, data_dir))
    lines = [({"variable": var}, F.col(var), F.col("abs_err")) for var in TREND_VARIABLES]
    return fit_lines(d, SH, lines, [("variable", "string")])


def error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of absolute error by hour, per station, horizon and DST flag."""
    return box_stats(inputs.verified(spark, data_dir), [*SH, "DST", "hour"], "abs_err")


def error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of absolute error by month, per station and horizon."""
    return box_stats(inputs.verified(spark, data_dir), [*SH, "month"], "abs_err")


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of signed error for every horizon from 0 to 7 days."""
    settings = VerificationSettings(horizons=tuple(range(8)))
    return box_stats(inputs.verified(spark, data_dir, settings), SH, "err")


def error_by_lead_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of absolute error for every horizon from 0 to 7 days and
    season (1 = Dec-Feb ... 4 = Sep-Nov), per station: shows whether the error
    grows faster with lead time in some seasons."""
    settings = VerificationSettings(horizons=tuple(range(8)))
    return box_stats(inputs.verified(spark, data_dir, settings), [*SH, "season"], "abs_err")


def observation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed temperatures outside their station's box-plot fences (raw clock)."""
    obs = typed_observations_with_id(read_table(spark, data_dir, "obs_hourly"))
    out = outlying_rows(obs.select("rec_id", "stationcode", "ept", "temp"), ["stationcode"], "temp")
    return out.select("rec_id", "stationcode", "ept", "temp", "lo_fence", "hi_fence")


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five worst, middle and best days per station and horizon by daily MAE."""
    return ext.extreme_days(daily_op.daily_mae(inputs.verified(spark, data_dir)))


def extreme_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five worst, middle and best scored hours per station and horizon."""
    return ext.extreme_hours(inputs.verified(spark, data_dir))


def _day_profile(rows: DataFrame, cohorts: DataFrame, aggs: dict) -> DataFrame:
    """Aggregates per selected day: computed per day first (map-side partial
    aggregation), then matched with the selected days."""
    days = rows.groupBy(*daily_op.DAY).agg(*[a.alias(n) for n, a in aggs.items()])
    sel = ext.cohort_days(cohorts)
    j = sel.join(days, daily_op.DAY, "inner")
    return j.select("cohort", *daily_op.DAY, *[round_half_even(F.col(n), 2).alias(n) for n in aggs])


def cohort_mean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selected extreme day: daily means of temperatures, error and absolute change."""
    v = inputs.verified(spark, data_dir, changes=True)
    cohorts = ext.extreme_days(daily_op.daily_mae(v))
    cols = ["temp_fcst", "temp_actual", "err", "abs_err", *[f"abs_f_dif{k}" for k in LAGS]]
    return _day_profile(v, cohorts, {c: F.avg(c) for c in cols})


def cohort_max_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selected extreme day: largest temperatures and absolute changes, mean error."""
    v = inputs.verified(spark, data_dir, changes=True)
    cohorts = ext.extreme_days(daily_op.daily_mae(v))
    aggs = {"temp_fcst": F.max("temp_fcst"), "temp_actual": F.max("temp_actual"), "abs_err": F.avg("abs_err")}
    aggs.update({f"abs_f_dif{k}": F.max(f"abs_f_dif{k}") for k in LAGS})
    return _day_profile(v, cohorts, aggs)


def cohort_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast weather summary of each selected worst, middle and best day."""
    v = inputs.verified(spark, data_dir)
    cohorts = ext.extreme_days(daily_op.daily_mae(v))
    d = daily_op.daily_weather(v)
    sel = ext.cohort_days(cohorts)
    j = sel.join(d, daily_op.DAY, "inner")
    return j.select("cohort", *d.columns)


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station in the forecast feed."""
    return inputs.forecasts(spark, data_dir).select("stationcode").distinct()


def extreme_days_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the cohorts of days, write every hourly verification row of each
    selected day with the day's mean error, partitioned by station and cohort,
    and return the daily means. For readers of the current output, the run
    replaces what earlier runs wrote for its stations."""
    v = inputs.verified(spark, data_dir)
    cohorts = ext.extreme_days(daily_op.daily_mae(inputs.verified(spark, data_dir, weather=False)))
    day_mae = cohorts.select(
        "cohort", *daily_op.DAY, round_half_even(F.col("daily_mae"), 2).alias("day_mae")
    ).distinct()
    day_mae = cut_lineage(day_mae)  # so few that the hourly rows needn't be shuffled to find them
    written = write_run(day_mae.join(v, daily_op.DAY, "inner"), "extreme_days", ("stationcode", "cohort"), _stations(spark, data_dir))
    return written.select("cohort", *daily_op.DAY, "day_mae").distinct()


def extreme_hours_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each selected hour with every verification row of its day, write the
    pairs with the day's mean error, partitioned by station and cohort, and
    return one row per selected hour. For readers of the current output, the
    run replaces what earlier runs wrote for its stations."""
    v, errors = inputs.verified(spark, data_dir), inputs.verified(spark, data_dir, weather=False)
    hours = ext.extreme_hours(errors).select("cohort", *SH, F.col("ept").alias("anchor_ept"), "date").distinct()
    day = errors.groupBy(*daily_op.DAY).agg(round_half_even(F.avg("abs_err"), 2).alias("day_mae"))
    # so few that the hourly rows needn't be shuffled to find them
    selected = cut_lineage(hours.join(day, daily_op.DAY, "inner"))
    paired = selected.join(v, daily_op.DAY, "inner")
    written = write_run(paired, "extreme_hours", ("stationcode", "cohort"), _stations(spark, data_dir))
    return written.select("cohort", *SH, "anchor_ept", "date", "day_mae").distinct()


def station_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed station: its reference data (name with surrounding spaces
    removed, location, elevation) and the error of its day-ahead forecasts:
    scored rows, MAE, RMSE, bias and share of misses of 5 °F or more. A
    station without scored rows gets n_scored 0 and NULL statistics."""
    stations = read_table(spark, data_dir, "station_ref").select(
        "stationcode", F.trim("station_name").alias("station_name"), "latitude", "longitude", "elevation_ft"
    )
    v = inputs.verified(spark, data_dir).filter((F.col("daysahead") == 1) & F.col("abs_err").isNotNull())
    g = v.groupBy("stationcode").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg("abs_err").alias("mae"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.avg("err").alias("bias"),
        F.avg((F.col("abs_err") >= 5).cast("double")).alias("bad_share"),
    )
    out = stations.join(g, "stationcode", "left")
    return out.select(
        "stationcode", "station_name", "latitude", "longitude", "elevation_ft",
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"),
        "mae", "rmse", "bias", "bad_share",
    )
