"""The verification table: selected forecasts aligned with observations.

Order of steps (it is part of the meaning):

1. parse both feeds; keep forecasts of the listed raw years and horizons;
2. shift forecasts back 5 h inside DST (by raw date) or 6 h outside, and
   observations back 6 h all year;
3. add calendar fields; keep forecasts released in the release hour;
4. keep the latest release per station, horizon and shifted valid hour;
5. optionally take forecast changes (before the join and the last filter, so
   the first shifted hours still feed lags);
6. left-join observations on station and shifted hour (duplicate observations
   multiply rows), compute the error, flags and rescaled precipitation;
7. keep the listed shifted years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecheck.functions.clock import DstPeriods, raw_year_text_ranges, season, shift_hours
from forecheck.settings import MEASUREMENT_COLUMNS, WEATHER_COLUMNS, VerificationSettings

KEY = ["stationcode", "daysahead", "ept"]

# Output columns of the verification table, in order.
VERIFICATION_COLUMNS = (
    ["stationcode", "daysahead", "ept", "historydate", "date", "rls_hr", "year", "month", "hour", "season", "DST"]
    + ["temp_fcst", "temp_actual", "err", "abs_err", "sunshine_ind"]
    + [f"{c}_fcst" for c in WEATHER_COLUMNS]
    + [f"{c}_actual" for c in WEATHER_COLUMNS]
)


def prefilter_forecast_text(raw: DataFrame, settings: VerificationSettings) -> DataFrame:
    """Cheap filters on the raw feed that Parquet can evaluate from statistics:
    the listed horizons and a text range per listed year. The exact checks
    follow on parsed values."""
    if settings.stations is not None:
        raw = raw.filter(F.col("stationcode").isin(list(settings.stations)))
    if not settings.time_adjust:
        return raw
    return raw.filter(F.col("daysahead").isin(list(settings.horizons)) & raw_year_text_ranges("ept", settings.years))


def select_forecasts(fc: DataFrame, dst: DstPeriods, settings: VerificationSettings) -> DataFrame:
    """Steps 1-3 on typed forecasts: year and horizon filter, clock shift,
    calendar fields and the release-hour filter."""
    horizons = list(settings.horizons)
    if settings.time_adjust:
        fc = fc.filter(F.year("ept").isin(list(settings.years)) & F.col("daysahead").isin(horizons))
        offset = F.when(dst.contains(F.to_date("ept")), settings.dst_offset_hours).otherwise(
            settings.std_offset_hours
        ) if dst.literal else None
        if offset is None:
            fc = dst.flag(fc.withColumn("_raw_date", F.to_date("ept")), "_raw_date", "_raw_dst")
            offset = F.when(F.col("_raw_dst") == 1, settings.dst_offset_hours).otherwise(settings.std_offset_hours)
            fc = fc.withColumn("ept", shift_hours(F.col("ept"), offset)).drop("_raw_date", "_raw_dst")
        else:
            fc = fc.withColumn("ept", shift_hours(F.col("ept"), offset))
    fc = fc.withColumn("rls_hr", F.hour("historydate")).filter(F.col("daysahead").isin(horizons))
    return fc if settings.release_hour is None else fc.filter(F.col("rls_hr") == settings.release_hour)


def _measured(df: DataFrame) -> list[str]:
    return [c for c in MEASUREMENT_COLUMNS if c in df.columns]


def latest_release(fc: DataFrame, together: list[str] = ["stationcode", "ept"]) -> DataFrame:
    """One forecast per station, horizon and (shifted) valid hour: the latest
    release; among releases with the same time the larger values win, compared
    column by column in feed order (NULL is smallest).

    Rows that agree in ``together``, some of the keys, are brought together first: what
    follows on the same columns then needs no second shuffle of whole forecasts, and
    no task has to sort what it reads of the feed. Releases of an hour are merged
    one by one. ``fc`` may end after any measurement: later ones only decide between
    releases that are equal up to there.
    """
    payload = ["historydate", *_measured(fc)]
    # hours come before horizons, the order in which observations are joined
    keys = ["stationcode", "ept", "daysahead", "rls_hr"]
    best = fc.repartition(*together).groupBy(*keys).agg(F.max(F.struct(*payload)).alias("_best"))
    return best.select(*KEY, "rls_hr", *[F.col(f"_best.{c}").alias(c) for c in payload])


def after_hour(df: DataFrame, hour: int = 10) -> DataFrame:
    """Rows strictly after the given hour of the day. Horizon 0 only covers
    the later hours of its day, so comparing horizons on equal terms keeps
    these hours for every horizon."""
    return df.filter(F.col("hour") > hour)


def add_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "date": F.to_date("ept"),
            "year": F.year("ept"),
            "month": F.month("ept"),
            "hour": F.hour("ept"),
        }
    ).withColumn("season", season(F.col("month")))


def align_observations(obs: DataFrame, settings: VerificationSettings) -> DataFrame:
    """Observations on the station clock (moved back a fixed number of hours)."""
    if settings.time_adjust:
        obs = obs.withColumn("ept", shift_hours(F.col("ept"), settings.obs_offset_hours))
    return obs


def match_observations(fc: DataFrame, obs: DataFrame) -> DataFrame:
    """Left join of forecasts with every observation of the same station and
    hour. Shared measurement names get ``_fcst`` and ``_actual``; what else the
    observations carry, such as their changes, keeps its name.

    The join is written as an inner join plus an anti join on the distinct
    observed keys, so jobs that need scored hours only skip the second half.
    Where forecasts are shuffled for the join, as those with changes are,
    adaptive execution can also split a station-hour that holds a large group
    of duplicate observations; it cannot in a left outer join.
    """
    fcols = [F.col(c).alias(f"{c}_fcst") for c in _measured(fc)]
    keys = ["stationcode", "ept"]
    ocols = [F.col(c).alias(f"{c}_actual") for c in _measured(obs)]
    ocols += [F.col(c) for c in obs.columns if c not in (*keys, *MEASUREMENT_COLUMNS, "rec_id")]
    # Typed forecasts always carry a station and a time (the loaders set other
    # rows aside). Stating it here gives both joins the same forecast plan, so
    # the latest-release aggregate runs once and its shuffle is reused;
    # otherwise only the inner join infers the non-null filter and the two
    # plans differ.
    f = fc.filter(F.col("stationcode").isNotNull() & F.col("ept").isNotNull())
    f = f.select(*[c for c in fc.columns if c not in MEASUREMENT_COLUMNS], *fcols)
    o = obs.select("stationcode", "ept", *ocols)
    matched = f.join(o, keys, "inner")
    unmatched = f.join(o.select(*keys).distinct(), keys, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def finish(df: DataFrame, dst: DstPeriods, settings: VerificationSettings) -> DataFrame:
    """Step 6 flags and step 7 filter."""
    error = F.col("temp_fcst") - F.col("temp_actual")
    df = df.withColumns({"err": error, "abs_err": F.abs(error)})
    if "water_equivalent_fcst" in df.columns:
        df = df.withColumns(
            {
                "sunshine_ind": F.when(F.col("sunshine_min_total_fcst") == 0, 0).otherwise(1),
                "water_equivalent_fcst": F.col("water_equivalent_fcst") * 100,
                "water_equivalent_actual": F.col("water_equivalent_actual") * 100,
            }
        )
    df = dst.flag(df, "date", "DST")
    if settings.subset:
        df = df.filter(F.col("year").isin(list(settings.years)) & F.col("daysahead").isin(list(settings.horizons)))
    return df


def verification_table(
    fc: DataFrame,
    obs: DataFrame,
    periods: DataFrame,
    settings: VerificationSettings = VerificationSettings(),
    changes: bool = False,
    observed: bool = False,
    weather: bool = True,
) -> DataFrame:
    """The verification table from typed forecasts and observations.

    With ``changes=True`` the forecast changes ``f_dif{k}`` / ``abs_f_dif{k}``
    (k = 1..max_lag) are added and only horizons 0 and 1 remain (changes are
    defined for the same-day and day-ahead series only).

    With ``observed=True`` every row also carries the changes ``a_dif{k}`` /
    ``abs_a_dif{k}`` of the observation it matched, taken over all of ``obs``,
    which then needs ``rec_id``.

    With ``weather=False`` temperatures are the only measurements, so that the
    others needn't be read, sorted and shuffled; the rows are the same.
    """
    from forecheck.operators.changes import add_forecast_changes, observed_changes

    if not weather:
        fc, obs = fc.drop(*WEATHER_COLUMNS), obs.drop(*WEATHER_COLUMNS)
    dst = DstPeriods(periods)
    # changes look back over the hours of a horizon
    together = ["stationcode", "daysahead" if changes else "ept"]
    sel = latest_release(select_forecasts(fc, dst, settings), together)
    sel = add_calendar(sel)
    extra: list[str] = []
    if changes:
        sel = add_forecast_changes(sel, settings.max_lag)
        extra = [f"f_dif{k}" for k in range(1, settings.max_lag + 1)]
        extra += [f"abs_f_dif{k}" for k in range(1, settings.max_lag + 1)]
    o = align_observations(obs, settings)
    if observed:
        o = observed_changes(o, settings.max_lag)
        extra += [f"{p}a_dif{k}" for p in ("", "abs_") for k in range(1, settings.max_lag + 1)]
    if settings.subset and settings.time_adjust:
        o = o.filter(F.year("ept").isin(list(settings.years)))
    return _finish_join(sel, o, dst, settings, extra)


def observation_text_prefilter(raw: DataFrame, settings: VerificationSettings) -> DataFrame:
    """Text-range filter on the raw observation feed that keeps every row whose
    shifted time can fall in a listed year; Parquet evaluates it from column
    statistics. The exact year filter follows on parsed, shifted values."""
    if settings.stations is not None:
        raw = raw.filter(F.col("stationcode").isin(list(settings.stations)))
    if not (settings.subset and settings.time_adjust and 0 <= settings.obs_offset_hours <= 23):
        return raw
    h = settings.obs_offset_hours
    cond = None
    for y in sorted(set(settings.years)):
        c = (F.col("ept") >= F.lit(f"{y:04d}-01-01 {h:02d}:00:00")) & (F.col("ept") < F.lit(f"{y + 1:04d}-01-01 {h:02d}:00:00"))
        cond = c if cond is None else cond | c
    return raw.filter(cond)


def _finish_join(sel: DataFrame, o: DataFrame, dst: DstPeriods, settings: VerificationSettings, extra: list[str]) -> DataFrame:
    joined = finish(match_observations(sel, o), dst, settings)
    return joined.select(*[c for c in VERIFICATION_COLUMNS if c in joined.columns], *extra)
