"""Check SQL (DuckDB dialect) for the jobs that compare forecasts over time and
with other forecasts."""

from __future__ import annotations

from forecheck.plans.features_sql import FEATURE_CTES
from forecheck.plans.verification_sql import (
    ALL_HORIZONS_CTES,
    CHANGES_CTES,
    OBSERVED_CHANGES_SQL,
    TYPED_FORECASTS_SQL,
    TYPED_OBSERVATIONS_SQL,
    VERIFIED_CTES,
)

_LAGS = range(1, 10)

ERROR_DRIFT_SQL = f"""WITH {ALL_HORIZONS_CTES},
m AS (
  SELECT stationcode, daysahead, year, month, count(*) AS n, avg(abs_err) AS mae
  FROM verified WHERE abs_err IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT stationcode, daysahead, CASE WHEN count(*) > 1 THEN regr_slope(mae, 12 * year + month) END AS slope
  FROM m GROUP BY ALL
)
SELECT m.*, s.slope FROM m JOIN s USING (stationcode, daysahead)"""

PERSISTENCE_SKILL_SQL = f"""WITH {ALL_HORIZONS_CTES},
b AS (SELECT stationcode, ept, avg(temp) AS base FROM ob WHERE temp IS NOT NULL GROUP BY ALL),
r AS (
  SELECT v.stationcode, v.daysahead, v.abs_err, abs(b.base - v.temp_actual) AS base_err
  FROM verified v JOIN b ON b.stationcode = v.stationcode AND b.ept = v.ept - to_days(v.daysahead + 1)
  WHERE v.abs_err IS NOT NULL
)
SELECT stationcode, daysahead, count(*) AS n, avg(abs_err) AS mae_forecast, avg(base_err) AS mae_persistence,
       CASE WHEN avg(base_err) <> 0 THEN 1 - avg(abs_err) / avg(base_err) END AS skill
FROM r GROUP BY ALL"""

REVISION_GAIN_SQL = f"""WITH f AS (
  SELECT t.stationcode, daysahead, hour(historydate) AS rls_hr, historydate, temp,
         ept - to_hours(CASE WHEN EXISTS (SELECT 1 FROM dst_periods p WHERE CAST(t.ept AS DATE) BETWEEN p.dst_start AND p.dst_end)
                             THEN 5 ELSE 6 END) AS ept
  FROM ({TYPED_FORECASTS_SQL}) t
  WHERE year(ept) IN (2018, 2019) AND historydate < ept
),
l AS (
  SELECT * FROM f WHERE year(ept) IN (2018, 2019)
  QUALIFY row_number() OVER (PARTITION BY stationcode, daysahead, ept, rls_hr
                             ORDER BY historydate DESC, temp DESC NULLS LAST) = 1
),
r AS (
  SELECT b.stationcode, b.daysahead, b.rls_hr, abs(a.temp - o.temp) AS e0, abs(b.temp - o.temp) AS e1
  FROM l a JOIN l b ON a.stationcode = b.stationcode AND a.daysahead = b.daysahead AND a.ept = b.ept
  JOIN ({TYPED_OBSERVATIONS_SQL}) o ON o.stationcode = a.stationcode AND o.ept - INTERVAL 6 HOUR = a.ept
  WHERE a.rls_hr = 7 AND b.rls_hr > 7
)
SELECT stationcode, daysahead, CAST(rls_hr AS INTEGER) AS rls_hr, count(*) AS n,
       avg(e0) AS mae_regular, avg(e1) AS mae_revised, avg(e0) - avg(e1) AS gain
FROM r WHERE e0 IS NOT NULL AND e1 IS NOT NULL GROUP BY ALL"""

SAME_DAY_GAIN_SQL = f"""WITH {VERIFIED_CTES},
h AS (
  SELECT stationcode, daysahead, ept, avg(abs_err) AS e
  FROM verified WHERE hour > 10 AND abs_err IS NOT NULL GROUP BY ALL
),
p AS (
  SELECT s.stationcode, s.e AS e0, a.e AS e1
  FROM h s JOIN h a ON s.stationcode = a.stationcode AND s.ept = a.ept AND s.daysahead = 0 AND a.daysahead = 1
)
SELECT stationcode, count(*) AS n_hours, avg(e0) AS mae_same_day, avg(e1) AS mae_day_ahead, avg(e1) - avg(e0) AS gain,
       count(*) FILTER (WHERE e0 < e1 - 1e-9) AS n_better, count(*) FILTER (WHERE abs(e0 - e1) <= 1e-9) AS n_equal,
       count(*) FILTER (WHERE e0 > e1 + 1e-9) AS n_worse
FROM p GROUP BY ALL"""


def _trend(k: int, direction: int) -> str:
    x = f"abs_a_dif{k}" if direction == 0 else f"a_dif{k}"
    keep = {0: "true", 1: f"a_dif{k} > 0", -1: f"a_dif{k} < 0"}[direction]
    flat = f"count(*) < 2 OR min({x}) = max({x})"
    return f"""SELECT stationcode, daysahead, {k} AS lag, {direction} AS direction, count(*) AS n,
  CASE WHEN {flat} THEN NULL ELSE regr_slope(abs_err, {x}) END AS slope_abs,
  CASE WHEN {flat} THEN NULL ELSE regr_intercept(abs_err, {x}) END AS intercept_abs,
  CASE WHEN {flat} THEN NULL ELSE regr_slope(err, {x}) END AS slope_err,
  CASE WHEN {flat} THEN NULL ELSE regr_intercept(err, {x}) END AS intercept_err
FROM j WHERE {keep} AND {x} IS NOT NULL AND err IS NOT NULL GROUP BY stationcode, daysahead"""


# Observations of one station, hour and temperature differ in their changes, so
# the forecasts are joined with the changed observations, not with the table.
OBSERVED_CHANGE_TREND_SQL = f"""WITH {VERIFIED_CTES},
oc AS ({OBSERVED_CHANGES_SQL}),
j AS (
  SELECT f.daysahead, f.temp - oc.temp AS err, abs(f.temp - oc.temp) AS abs_err, oc.*
  FROM fc_one f JOIN oc ON f.stationcode = oc.stationcode AND f.ept = oc.ept
  WHERE year(f.ept) IN (2018, 2019)
)
""" + "\nUNION ALL\n".join(_trend(k, d) for k in _LAGS for d in (0, 1, -1))

DISTINCT_DAYS_SQL = f"""WITH {CHANGES_CTES}
SELECT stationcode, daysahead, date,
       CASE WHEN count(temp_fcst) = count(*) THEN max(temp_fcst) - min(temp_fcst) END AS daily_f_range,
       avg(abs_err) AS daily_abs_err, {", ".join(f"avg(abs_f_dif{k}) AS abs_f_dif{k}_avg" for k in _LAGS)}
FROM verified GROUP BY stationcode, daysahead, date"""

OPTIONAL_TERMS_SQL = f"""WITH {FEATURE_CTES}
SELECT stationcode, daysahead, ept, fcst_quality,
       CAST(CASE WHEN month IN (12, 1, 2) OR hour = 0 THEN 0
                 WHEN hour BETWEEN 6 AND 9 OR hour BETWEEN 17 AND 19 THEN hour ELSE 1 END AS INTEGER) AS class_hr_season,
       {", ".join(f"lag(abs_f_dif1, {i}) OVER w AS absf_dif1_lag{i}" for i in range(1, 5))}
FROM features
WINDOW w AS (PARTITION BY stationcode, daysahead ORDER BY ept, fcst_quality)"""
