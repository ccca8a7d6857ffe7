"""Reading the input tables and building the shared intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecheck.operators.verify import observation_text_prefilter, prefilter_forecast_text, verification_table
from forecheck.settings import DEFAULT_VERIFICATION, VerificationSettings
from forecheck.sources.feeds import check_forecasts, check_observations, read_table, typed_observations_with_id


def forecasts(spark: SparkSession, data_dir: str, settings: VerificationSettings | None = None) -> DataFrame:
    """Typed forecasts; with settings, only rows those settings can use."""
    raw = read_table(spark, data_dir, "fcst_hourly")
    if settings is not None:
        raw = prefilter_forecast_text(raw, settings)
    return check_forecasts(raw)[0]


def observations(spark: SparkSession, data_dir: str, settings: VerificationSettings | None = None) -> DataFrame:
    """Typed observations; with settings, only rows those settings can match."""
    raw = read_table(spark, data_dir, "obs_hourly")
    if settings is not None:
        raw = observation_text_prefilter(raw, settings)
    return check_observations(raw)[0]


def dst_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dst_periods")


def verified(
    spark: SparkSession,
    data_dir: str,
    settings: VerificationSettings = DEFAULT_VERIFICATION,
    changes: bool = False,
    observed: bool = False,
    weather: bool = True,
) -> DataFrame:
    """The verification table (optionally with forecast or observed changes, or without weather)."""
    if observed:  # changes look back over all observations
        obs = typed_observations_with_id(read_table(spark, data_dir, "obs_hourly"))
    else:
        obs = observations(spark, data_dir, settings)
    return verification_table(
        forecasts(spark, data_dir, settings),
        obs,
        dst_periods(spark, data_dir),
        settings,
        changes=changes,
        observed=observed,
        weather=weather,
    )
