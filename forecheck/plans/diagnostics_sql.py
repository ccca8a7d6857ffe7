"""Check SQL (DuckDB dialect) stating what the diagnostic jobs return."""

from __future__ import annotations

from forecheck.plans.verification_sql import ALL_HORIZONS_CTES, CHANGES_CTES, VERIFIED_CTES


def box_sql(ctes: str, source: str, groups: list[str], value: str, mean_name: str | None = None) -> str:
    """Box statistics of ``value`` per group over the rows of ``source``."""
    g = ", ".join(groups)
    mean = f", avg(x) AS {mean_name}" if mean_name else ""
    mean_out = f", q.{mean_name}" if mean_name else ""
    on = " AND ".join(f"s.{c} IS NOT DISTINCT FROM q.{c}" for c in groups)
    return f"""WITH {ctes},
src AS (SELECT {g}, {value} AS x FROM {source} WHERE {value} IS NOT NULL),
q AS (
  SELECT {g}, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3{mean}
  FROM src GROUP BY {g}
)
SELECT {", ".join(f"q.{c}" for c in groups)}, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       least(q.q1, min(s.x) FILTER (WHERE s.x >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_lo,
       greatest(q.q3, max(s.x) FILTER (WHERE s.x <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_hi,
       CAST(count(*) FILTER (WHERE s.x < q.q1 - 1.5 * (q.q3 - q.q1) OR s.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT)
         AS n_outliers{mean_out}
FROM q JOIN src s ON {on}
GROUP BY {", ".join(f"q.{c}" for c in groups)}, q.n, q.q1, q.median, q.q3{mean_out}"""


DST_HOUR_RELIABILITY_SQL = box_sql(
    VERIFIED_CTES,
    "(SELECT * FROM verified WHERE daysahead = 1 AND DST = 1) v",
    ["stationcode", "hour"],
    "abs_err",
    mean_name="mean_abs_err",
)

_LAGS = range(1, 10)
_VARS = ("sunshine_pct_possible", "rel_humidity", "cloud_cover", "visibility", "water_equivalent", "precip_probability")


def _r(expr: str, digits: int = 2) -> str:
    """Half-to-even rounding of the binary value."""
    return f"round_even(({expr}) * {10 ** digits}, 0) / {10 ** digits}"


def _line(x: str = "x", y: str = "y") -> str:
    ok = f"regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0"
    return (
        f"CAST(regr_count({y}, {x}) AS BIGINT) AS n, CASE WHEN {ok} THEN regr_slope({y}, {x}) END AS slope, "
        f"CASE WHEN {ok} THEN regr_intercept({y}, {x}) END AS intercept"
    )


def _union(template: str, items) -> str:
    return "\nUNION ALL\n".join(template.format(k=k) for k in items)


_DAILY_WEATHER_SELECT = f"""
  SELECT stationcode, daysahead, date,
         {_r("avg(sunshine_pct_possible_fcst)")} AS sunshine_pct_possible,
         {_r("avg(rel_humidity_fcst)")} AS rel_humidity,
         {_r("avg(cloud_cover_fcst)")} AS cloud_cover,
         {_r("avg(visibility_fcst)")} AS visibility,
         {_r("avg(abs_err)")} AS abs_err,
         {_r("coalesce(sum(water_equivalent_fcst), 0)")} AS water_equivalent,
         {_r("max(wind_speed_fcst)")} AS wind_speed,
         {_r("max(speed_gust_fcst)")} AS speed_gust,
         {_r("max(precip_probability_fcst)")} AS precip_probability
  FROM verified GROUP BY stationcode, daysahead, date"""

DAILY_WEATHER_SQL = f"WITH {VERIFIED_CTES}\n{_DAILY_WEATHER_SELECT}"

DAILY_MAE_SQL = f"""WITH {VERIFIED_CTES}
SELECT stationcode, daysahead, date, avg(abs_err) AS daily_mae
FROM verified GROUP BY stationcode, daysahead, date"""

FORECAST_BIAS_SQL = f"""WITH {VERIFIED_CTES}
SELECT stationcode, daysahead, CAST(count(err) AS BIGINT) AS n, {_r("avg(err)", 3)} AS bias
FROM verified GROUP BY stationcode, daysahead"""


def _mean_change_sql(by: str, lags) -> str:
    rows = _union(f"SELECT stationcode, daysahead, {by}, {{k}} AS lag, abs_f_dif{{k}} AS x FROM verified", lags)
    return f"""WITH {CHANGES_CTES},
u AS ({rows})
SELECT stationcode, daysahead, {by}, CAST(lag AS INTEGER) AS lag, avg(x) AS mean_abs_change
FROM u GROUP BY stationcode, daysahead, {by}, lag"""


CHANGE_BY_HOUR_SQL = _mean_change_sql("DST, hour", range(1, 7))
CHANGE_BY_MONTH_SQL = _mean_change_sql("month", _LAGS)

CHANGE_ERROR_DENSITY_SQL = f"""WITH {CHANGES_CTES},
u AS ({_union("SELECT stationcode, daysahead, {k} AS lag, abs_f_dif{k} AS x, abs_err AS y FROM verified", _LAGS)}),
c AS (
  SELECT stationcode, daysahead, CAST(lag AS INTEGER) AS lag, x, y, count(*) AS n
  FROM u WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
)
SELECT stationcode, daysahead, lag, x, y, CAST(n AS BIGINT) AS n,
       n / nullif(max(n) OVER w - min(n) OVER w, 0) AS density
FROM c WINDOW w AS (PARTITION BY stationcode, daysahead, lag)"""

CHANGE_TREND_SQL = f"""WITH {CHANGES_CTES},
u AS ({_union("SELECT stationcode, daysahead, {k} AS lag, abs_f_dif{k} AS x, abs_err AS y FROM verified", _LAGS)})
SELECT stationcode, daysahead, CAST(lag AS INTEGER) AS lag, {_line()}
FROM u GROUP BY stationcode, daysahead, lag"""

SIGNED_CHANGE_TREND_SQL = f"""WITH {CHANGES_CTES},
u AS ({_union("SELECT stationcode, daysahead, {k} AS lag, CASE WHEN f_dif{k} > 0 THEN 1 WHEN f_dif{k} < 0 THEN -1 END AS direction, f_dif{k} AS x, abs_err AS y FROM verified", _LAGS)})
SELECT stationcode, daysahead, CAST(lag AS INTEGER) AS lag, CAST(direction AS INTEGER) AS direction, {_line()}
FROM u WHERE direction IS NOT NULL
GROUP BY stationcode, daysahead, lag, direction
HAVING regr_count(y, x) > 0"""

RANGE_TREND_SQL = f"""WITH {VERIFIED_CTES},
d AS (
  SELECT stationcode, daysahead, date,
         CASE WHEN count(temp_fcst) = count(*) THEN max(temp_fcst) - min(temp_fcst) END AS daily_f_range
  FROM verified GROUP BY stationcode, daysahead, date
)
SELECT v.stationcode, v.daysahead, {_line("d.daily_f_range", "v.abs_err")}
FROM verified v JOIN d USING (stationcode, daysahead, date)
GROUP BY v.stationcode, v.daysahead"""

DAILY_CHANGE_TREND_SQL = f"""WITH {CHANGES_CTES},
d AS (
  SELECT stationcode, daysahead, date, {", ".join(f"avg(abs_f_dif{k}) AS m{k}" for k in _LAGS)}
  FROM verified GROUP BY stationcode, daysahead, date
),
j AS (SELECT v.stationcode, v.daysahead, v.abs_err, {", ".join(f"d.m{k}" for k in _LAGS)}
      FROM verified v JOIN d USING (stationcode, daysahead, date)),
u AS ({_union("SELECT stationcode, daysahead, {k} AS lag, m{k} AS x, abs_err AS y FROM j", _LAGS)})
SELECT stationcode, daysahead, CAST(lag AS INTEGER) AS lag, {_line()}
FROM u GROUP BY stationcode, daysahead, lag"""

_WEATHER_ROWS = "\nUNION ALL\n".join(
    (
        f"SELECT stationcode, daysahead, '{v}' AS variable, "
        + (f"CASE WHEN sunshine_ind = 1 THEN {v}_fcst END" if v == "sunshine_pct_possible" else f"{v}_fcst")
        + " AS x, abs_err AS y FROM verified"
    )
    for v in _VARS
)

WEATHER_TREND_SQL = f"""WITH {VERIFIED_CTES},
u AS ({_WEATHER_ROWS})
SELECT stationcode, daysahead, variable, {_line()}, max(x) FILTER (WHERE y IS NOT NULL) AS max_x
FROM u GROUP BY stationcode, daysahead, variable"""

DAILY_WEATHER_TREND_SQL = f"""WITH {VERIFIED_CTES},
d AS ({_DAILY_WEATHER_SELECT}),
u AS ({_union("SELECT stationcode, daysahead, '{k}' AS variable, {k} AS x, abs_err AS y FROM d", _VARS)})
SELECT stationcode, daysahead, variable, {_line()}
FROM u GROUP BY stationcode, daysahead, variable"""

ERROR_BY_HOUR_SQL = box_sql(VERIFIED_CTES, "verified", ["stationcode", "daysahead", "DST", "hour"], "abs_err")
ERROR_BY_MONTH_SQL = box_sql(VERIFIED_CTES, "verified", ["stationcode", "daysahead", "month"], "abs_err")
ERROR_BY_HORIZON_SQL = box_sql(ALL_HORIZONS_CTES, "verified", ["stationcode", "daysahead"], "err")
ERROR_BY_LEAD_AND_SEASON_SQL = box_sql(ALL_HORIZONS_CTES, "verified", ["stationcode", "daysahead", "season"], "abs_err")

OBSERVATION_OUTLIERS_SQL = r"""WITH ob AS (
  SELECT rec_id, stationcode,
         CASE WHEN regexp_matches(ept, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(ept AS TIMESTAMP) END AS ept,
         temp
  FROM obs_hourly
),
q AS (
  SELECT stationcode, quantile_cont(temp, 0.25) AS q1, quantile_cont(temp, 0.75) AS q3
  FROM ob WHERE ept IS NOT NULL AND temp IS NOT NULL GROUP BY stationcode
)
SELECT o.rec_id, o.stationcode, o.ept, o.temp, q.q1 - 1.5 * (q.q3 - q.q1) AS lo_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS hi_fence
FROM ob o JOIN q USING (stationcode)
WHERE o.ept IS NOT NULL AND (o.temp < q.q1 - 1.5 * (q.q3 - q.q1) OR o.temp > q.q3 + 1.5 * (q.q3 - q.q1))"""


def _extreme_days_ctes(ctes: str) -> str:
    return f"""{ctes},
dm AS (SELECT stationcode, daysahead, date, avg(abs_err) AS daily_mae FROM verified GROUP BY ALL),
nd AS (SELECT stationcode, count(*) AS n_days FROM dm GROUP BY stationcode),
rk AS (
  SELECT dm.*, nd.n_days // 4 AS m,
         row_number() OVER (PARTITION BY stationcode, daysahead ORDER BY round(daily_mae, 9) ASC, date ASC) AS up,
         row_number() OVER (PARTITION BY stationcode, daysahead ORDER BY round(daily_mae, 9) DESC, date ASC) AS down
  FROM dm JOIN nd USING (stationcode) WHERE daily_mae IS NOT NULL
),
cohorts AS (
  SELECT 'worst' AS cohort, stationcode, daysahead, date, CAST(down AS INTEGER) AS rank, daily_mae FROM rk WHERE down <= 5
  UNION ALL
  SELECT 'middle', stationcode, daysahead, date, CAST(m - up + 1 AS INTEGER), daily_mae FROM rk WHERE up <= m AND up > m - 5
  UNION ALL
  SELECT 'best', stationcode, daysahead, date, CAST(up AS INTEGER), daily_mae FROM rk WHERE up <= 5
),
cdays AS (SELECT DISTINCT cohort, stationcode, daysahead, date FROM cohorts)"""


EXTREME_DAYS_SQL = f"WITH {_extreme_days_ctes(VERIFIED_CTES)}\nSELECT * FROM cohorts"

EXTREME_DAYS_EXPORT_SQL = f"""WITH {_extreme_days_ctes(VERIFIED_CTES)}
SELECT DISTINCT cohort, stationcode, daysahead, date, {_r("daily_mae")} AS day_mae FROM cohorts"""

_EXTREME_HOURS_CTES = f"""{VERIFIED_CTES},
s AS (SELECT stationcode, daysahead, ept, date, abs_err FROM verified WHERE abs_err IS NOT NULL),
ns AS (SELECT stationcode, count(*) AS n_rows FROM s GROUP BY stationcode),
rk AS (
  SELECT s.*, ns.n_rows // 4 AS m,
         row_number() OVER (PARTITION BY stationcode, daysahead ORDER BY abs_err ASC, ept ASC) AS up,
         row_number() OVER (PARTITION BY stationcode, daysahead ORDER BY abs_err DESC, ept DESC) AS down
  FROM s JOIN ns USING (stationcode)
),
hours AS (
  SELECT 'worst' AS cohort, stationcode, daysahead, CAST(down AS INTEGER) AS rank, ept, date, abs_err FROM rk WHERE down <= 5
  UNION ALL
  SELECT 'middle', stationcode, daysahead, CAST(m - up + 1 AS INTEGER), ept, date, abs_err FROM rk WHERE up <= m AND up > m - 5
  UNION ALL
  SELECT 'best', stationcode, daysahead, CAST(up AS INTEGER), ept, date, abs_err FROM rk WHERE up <= 5
)"""

EXTREME_HOURS_SQL = f"WITH {_EXTREME_HOURS_CTES}\nSELECT * FROM hours"

EXTREME_HOURS_EXPORT_SQL = f"""WITH {_EXTREME_HOURS_CTES},
anchors AS (SELECT DISTINCT cohort, stationcode, daysahead, ept AS anchor_ept, date FROM hours),
dm AS (SELECT stationcode, daysahead, date, {_r("avg(abs_err)")} AS day_mae FROM verified GROUP BY ALL)
SELECT a.cohort, a.stationcode, a.daysahead, a.anchor_ept, a.date, dm.day_mae
FROM anchors a JOIN dm USING (stationcode, daysahead, date)"""

_MEAN_COLS = ["temp_fcst", "temp_actual", "err", "abs_err"] + [f"abs_f_dif{k}" for k in _LAGS]

COHORT_MEAN_PROFILE_SQL = f"""WITH {_extreme_days_ctes(CHANGES_CTES)},
prof AS (SELECT stationcode, daysahead, date, {", ".join(f"{_r(f'avg({c})')} AS {c}" for c in _MEAN_COLS)}
         FROM verified GROUP BY ALL)
SELECT c.cohort, p.* FROM cdays c JOIN prof p USING (stationcode, daysahead, date)"""

_MAX_COLS = ["temp_fcst", "temp_actual", "abs_err"] + [f"abs_f_dif{k}" for k in _LAGS]

COHORT_MAX_PROFILE_SQL = f"""WITH {_extreme_days_ctes(CHANGES_CTES)},
prof AS (SELECT stationcode, daysahead, date,
                {", ".join(f"{_r(('avg(' if c == 'abs_err' else 'max(') + c + ')')} AS {c}" for c in _MAX_COLS)}
         FROM verified GROUP BY ALL)
SELECT c.cohort, p.* FROM cdays c JOIN prof p USING (stationcode, daysahead, date)"""

COHORT_WEATHER_SQL = f"""WITH {_extreme_days_ctes(VERIFIED_CTES)},
dw AS ({_DAILY_WEATHER_SELECT})
SELECT c.cohort, dw.* FROM cdays c JOIN dw USING (stationcode, daysahead, date)"""

STATION_ERROR_SUMMARY_SQL = f"""WITH {VERIFIED_CTES},
g AS (
  SELECT stationcode, count(*) AS n_scored, avg(abs_err) AS mae, sqrt(avg(err * err)) AS rmse, avg(err) AS bias,
         avg(CASE WHEN abs_err >= 5 THEN 1.0 ELSE 0.0 END) AS bad_share
  FROM verified WHERE daysahead = 1 AND abs_err IS NOT NULL GROUP BY stationcode
)
SELECT s.stationcode, trim(s.station_name) AS station_name, s.latitude, s.longitude, s.elevation_ft,
       CAST(coalesce(g.n_scored, 0) AS BIGINT) AS n_scored, g.mae, g.rmse, g.bias, g.bad_share
FROM station_ref s LEFT JOIN g USING (stationcode)"""
