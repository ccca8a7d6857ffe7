"""Jobs that load the feeds and build the verification tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.functions.clock import shift_hours
from forecheck.operators.changes import observed_changes as observed_changes_op
from forecheck.plans import inputs
from forecheck.settings import DEFAULT_VERIFICATION
from forecheck.sources.feeds import check_forecasts, check_observations, read_table, typed_observations_with_id
from forecheck.sources.sinks import new_run_id, run_path, write_table

CHANGE_BASE_COLUMNS = [
    "stationcode", "daysahead", "ept", "date", "year", "month", "hour", "DST",
    "temp_fcst", "temp_actual", "err", "abs_err",
]


def _load(spark: SparkSession, data_dir: str, name: str, checker, table: str) -> DataFrame:
    good, bad = checker(read_table(spark, data_dir, name))
    run_id = new_run_id()
    write_table(bad, run_path(spark, f"{table}_quarantine", run_id))
    return write_table(good, run_path(spark, table, run_id))


def load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type the raw forecast feed; write the forecast table and
    the quarantine of failing rows (with the reason) as a new run; return the
    table."""
    return _load(spark, data_dir, "fcst_hourly", check_forecasts, "forecasts")


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type the raw observation feed; write the observation table
    and its quarantine as a new run; return the table."""
    return _load(spark, data_dir, "obs_hourly", check_observations, "observations")


def verification_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the verification table with default settings (a new
    run folder) and return it read back."""
    v = inputs.verified(spark, data_dir)
    return write_table(v, run_path(spark, "verification"))


def forecast_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verification rows with the forecast changes over 1..9 rows."""
    v = inputs.verified(spark, data_dir, changes=True)
    k = range(1, DEFAULT_VERIFICATION.max_lag + 1)
    return v.select(*CHANGE_BASE_COLUMNS, *[f"f_dif{i}" for i in k], *[f"abs_f_dif{i}" for i in k])


def observed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed temperature changes over 1..9 rows per station, all rows and
    years, on the shifted clock."""
    obs = typed_observations_with_id(read_table(spark, data_dir, "obs_hourly"))
    obs = obs.select("rec_id", "stationcode", shift_hours(F.col("ept"), DEFAULT_VERIFICATION.obs_offset_hours).alias("ept"), "temp")
    out = observed_changes_op(obs, DEFAULT_VERIFICATION.max_lag)
    k = range(1, DEFAULT_VERIFICATION.max_lag + 1)
    return out.select("rec_id", "stationcode", "ept", "temp", *[f"a_dif{i}" for i in k], *[f"abs_a_dif{i}" for i in k])


def verification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed station: rows of each feed, verification rows, scored rows,
    bad forecasts and months covered; zeros for a station without rows."""
    stations = read_table(spark, data_dir, "station_ref").select("stationcode")
    n_obs = read_table(spark, data_dir, "obs_hourly").groupBy("stationcode").agg(F.count(F.lit(1)).alias("n_obs"))
    n_fcst = read_table(spark, data_dir, "fcst_hourly").groupBy("stationcode").agg(F.count(F.lit(1)).alias("n_fcst"))
    v = inputs.verified(spark, data_dir)
    n_ver = v.groupBy("stationcode").agg(
        F.count(F.lit(1)).alias("n_verified"),
        F.count("abs_err").alias("n_scored"),
        F.count_if(F.col("abs_err") >= 5).alias("n_bad"),
        F.count_distinct("year", "month").alias("n_months"),
    )
    out = stations.join(n_obs, "stationcode", "left").join(n_fcst, "stationcode", "left").join(n_ver, "stationcode", "left")
    cols = ["n_obs", "n_fcst", "n_verified", "n_scored", "n_bad", "n_months"]
    return out.select("stationcode", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
