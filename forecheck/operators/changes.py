"""Row differences of forecast and observed temperature series.

Differences count rows, not hours, so they span gaps in a series.

* Forecasts (one row per station, horizon and hour after the release choice):
  horizon 0 differences run within each shifted date, horizon 1 differences
  run across dates. Both are one window whose partition is
  ``(stationcode, daysahead, date-if-horizon-0)``; the day-ahead partitions
  hold at most one row per hour of the selected years, whatever the volume of
  raw releases.
* Observations are not deduplicated: copies and corrections are rows of the
  series. Rows of a station with equal hour and temperature are
  interchangeable, so they count as one run: :func:`observed_changes` takes
  the values before each run from a table of runs, which is as long as the
  hours covered, whatever the number of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_forecast_changes(fc: DataFrame, max_lag: int = 9) -> DataFrame:
    """``f_dif{k}`` = temp minus the temp k rows earlier, and ``abs_f_dif{k}``.

    Horizon 0 runs within each shifted date, horizon 1 across dates; rows of
    other horizons are dropped.
    """
    fc = fc.filter(F.col("daysahead").isin(0, 1))
    part = F.when(F.col("daysahead") == 0, F.col("date"))
    w = Window.partitionBy("stationcode", "daysahead", part).orderBy("ept")
    cols = {}
    for k in range(1, max_lag + 1):
        cols[f"f_dif{k}"] = F.col("temp") - F.lag("temp", k).over(w)
    fc = fc.withColumns(cols)
    return fc.withColumns({f"abs_f_dif{k}": F.abs(F.col(f"f_dif{k}")) for k in range(1, max_lag + 1)})


def values_before(value: str, copies: Column, partition_cols: list[str], order_cols: list[Column], max_lag: int) -> Column:
    """For a table of runs (``copies`` equal rows each): the values of the
    ``max_lag`` rows or more before each run, oldest first, as structs ``v``."""
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols).rowsBetween(-max_lag, -1)
    rows = F.array_repeat(F.struct(F.col(value).alias("v")), F.least(copies, F.lit(max_lag)).cast("int"))
    return F.flatten(F.collect_list(rows).over(w))


def value_earlier(value: str, before: str, position: Column, k: int) -> Column:
    """The value ``k`` rows before a row that stands at ``position`` (from 1)
    of its run, where ``before`` comes from :func:`values_before`."""
    back = F.greatest(F.lit(k + 1) - position, F.lit(1)).cast("int")
    return F.when(position > k, F.col(value)).otherwise(F.try_element_at(F.col(before), -back).getField("v"))


def observed_changes(obs: DataFrame, max_lag: int = 9) -> DataFrame:
    """``a_dif{k}`` and ``abs_a_dif{k}`` of observed temperature per station.

    ``obs`` has ``rec_id`` (unique), ``stationcode``, ``ept`` (already on the
    station clock) and ``temp``; other columns are kept. Rows are ordered by
    time, then temperature with NULL first. Among rows equal in both, only the
    ``max_lag`` lowest ``rec_id`` can look back past their run, so a run keeps
    those ids and the others take their own run's value.
    """
    run = ["stationcode", "ept", "temp"]
    lowest = Window.partitionBy(*run).orderBy("rec_id")
    runs = (
        obs.select(*run, "rec_id")
        .withColumn("_n", F.row_number().over(lowest))
        .filter(F.col("_n") <= max_lag)
        .groupBy(*run)
        .agg(F.sort_array(F.collect_list("rec_id")).alias("_ids"))
    )
    order = [F.col("ept").asc(), F.col("temp").asc_nulls_first()]
    runs = runs.withColumn("_before", values_before("temp", F.size("_ids"), ["stationcode"], order, max_lag))
    runs = runs.select(*[F.col(c).alias(f"_run_{c}") for c in run], "_ids", "_before")
    same_run = (
        (F.col("stationcode") == F.col("_run_stationcode"))
        & (F.col("ept") == F.col("_run_ept"))
        & F.col("temp").eqNullSafe(F.col("_run_temp"))
    )
    listed = F.array_position("_ids", F.col("rec_id"))
    d = obs.join(runs, same_run, "inner").withColumn("_pos", F.when(listed > 0, listed).otherwise(max_lag + 1))
    lags = range(1, max_lag + 1)
    d = d.withColumns({f"a_dif{k}": F.col("temp") - value_earlier("temp", "_before", F.col("_pos"), k) for k in lags})
    return d.select(*obs.columns, *[f"a_dif{k}" for k in lags], *[F.abs(f"a_dif{k}").alias(f"abs_a_dif{k}") for k in lags])
