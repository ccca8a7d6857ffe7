"""Per-day rollups of the hourly verification rows.

All rollups are grouped aggregates keyed by ``(stationcode, daysahead, date)``
(partial aggregation runs map-side), and values that belong on every hourly
row are joined back on that key instead of being computed by an unbounded
window: a day that holds a large group of duplicated rows is then split by the
adaptive skew-join handling rather than landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.functions.numeric import round_half_even
from forecheck.settings import DAILY_WEATHER_COLUMNS

DAY = ["stationcode", "daysahead", "date"]

# How each daily weather value is summarised.
_MEAN = ("sunshine_pct_possible", "rel_humidity", "cloud_cover", "visibility")
_SUM = ("water_equivalent",)
_MAX = ("wind_speed", "speed_gust", "precip_probability")


def daily_weather_aggs(suffix: str = "_fcst") -> dict[str, Column]:
    """Unrounded daily weather aggregates of the forecast columns."""
    aggs: dict[str, Column] = {}
    for c in DAILY_WEATHER_COLUMNS:
        src = F.col(f"{c}{suffix}")
        if c in _MEAN:
            aggs[c] = F.avg(src)
        elif c in _SUM:
            aggs[c] = F.coalesce(F.sum(src), F.lit(0.0))
        else:
            aggs[c] = F.max(src)
    return aggs


def daily_weather(v: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per day: means of sunshine %, humidity, cloud cover, visibility and
    absolute error; precipitation sum (0 when all missing); maxima of wind,
    gust and precipitation probability; all rounded to 2 decimals."""
    aggs = daily_weather_aggs()
    g = v.groupBy(*extra_keys, *DAY).agg(
        *[aggs[c].alias(c) for c in _MEAN],
        F.avg("abs_err").alias("abs_err"),
        *[aggs[c].alias(c) for c in _SUM + _MAX],
    )
    cols = [*_MEAN, "abs_err", *_SUM, *_MAX]
    return g.select(*extra_keys, *DAY, *[round_half_even(F.col(c), 2).alias(c) for c in cols])


def daily_mae(v: DataFrame) -> DataFrame:
    """Unrounded mean absolute error per day; NULL for a day without a score."""
    return v.groupBy(*DAY).agg(F.avg("abs_err").alias("daily_mae"))


def daily_range(temp: str = "temp_fcst") -> Column:
    """Aggregate: the day's max minus min forecast temperature, NULL when any
    forecast temperature of the day is missing."""
    return F.when(F.count(temp) == F.count(F.lit(1)), F.max(temp) - F.min(temp))


def attach_daily(v: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    """Join per-day aggregates onto every hourly row of the day."""
    days = v.groupBy(*DAY).agg(*[a.alias(n) for n, a in aggs.items()])
    return v.join(days, DAY, "left")


def distinct_days(v: DataFrame, max_lag: int = 0) -> DataFrame:
    """One row per station, horizon and day with the day's forecast range, mean
    absolute error and mean absolute forecast changes over 1..``max_lag`` rows
    (the daily points behind the diagnostics)."""
    return v.groupBy(*DAY).agg(
        daily_range().alias("daily_f_range"),
        F.avg("abs_err").alias("daily_abs_err"),
        *[F.avg(f"abs_f_dif{k}").alias(f"abs_f_dif{k}_avg") for k in range(1, max_lag + 1)],
    )
