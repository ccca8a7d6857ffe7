"""Check SQL (DuckDB dialect) stating what the verification jobs return.

Tests run these statements over the same Parquet tables, registered as views
under their table names, and compare the results with the Spark jobs. They are
written independently of the DataFrame code, as plain SQL over the raw feeds.
"""

from __future__ import annotations

_WEATHER = [
    "rel_humidity", "wind_speed", "speed_gust", "cloud_cover", "cloud_cover_type",
    "visibility", "sunshine_min_total", "sunshine_pct_possible", "precip_probability",
    "water_equivalent",
]
_MEAS = ["temp"] + _WEATHER
_TIME_RE = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$'"


def _parsed(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_TIME_RE}) THEN try_cast({col} AS TIMESTAMP) END"


def _in_dst(date_expr: str) -> str:
    return f"EXISTS (SELECT 1 FROM dst_periods p WHERE {date_expr} BETWEEN p.dst_start AND p.dst_end)"


_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in _MEAS)

_LAGS = range(1, 10)

# Typed forecast rows that pass validation (feed clock, all rows kept).
TYPED_FORECASTS_SQL = f"""
SELECT stationcode, ept, historydate, daysahead, {", ".join(_MEAS)}
FROM (
  SELECT stationcode, {_parsed("ept")} AS ept, {_parsed("historydate")} AS historydate,
         CAST(daysahead AS INTEGER) AS daysahead, {", ".join(_MEAS)}
  FROM fcst_hourly
) t
WHERE stationcode IS NOT NULL AND ept IS NOT NULL AND historydate IS NOT NULL AND daysahead BETWEEN 0 AND 7
"""

# Typed observation rows that pass validation.
TYPED_OBSERVATIONS_SQL = f"""
SELECT stationcode, ept, {", ".join(_MEAS)}
FROM (SELECT stationcode, {_parsed("ept")} AS ept, {", ".join(_MEAS)} FROM obs_hourly) t
WHERE stationcode IS NOT NULL AND ept IS NOT NULL
"""


def _verified_ctes(horizons: str = "0, 1", changes: bool = False) -> str:
    """CTE chain ending in ``verified``: the verification table for years
    2018-2019 and the given horizons, optionally with forecast changes."""
    chg = ""
    chg_cols = ""
    if changes:
        lagcols = ", ".join(f"temp - lag(temp, {k}) OVER w AS f_dif{k}" for k in _LAGS)
        chg = f""",
fc_chg AS (
  SELECT *, {lagcols}
  FROM fc_one WHERE daysahead IN (0, 1)
  WINDOW w AS (PARTITION BY stationcode, daysahead,
               CASE WHEN daysahead = 0 THEN CAST(ept AS DATE) END ORDER BY ept)
)"""
        chg_cols = ", " + ", ".join(f"f.f_dif{k}" for k in _LAGS) + ", " + ", ".join(
            f"abs(f.f_dif{k}) AS abs_f_dif{k}" for k in _LAGS
        )
    src = "fc_chg" if changes else "fc_one"
    fc_weather = ", ".join(
        f"f.{c} * 100 AS {c}_fcst" if c == "water_equivalent" else f"f.{c} AS {c}_fcst" for c in _WEATHER
    )
    ob_weather = ", ".join(
        f"o.{c} * 100 AS {c}_actual" if c == "water_equivalent" else f"o.{c} AS {c}_actual" for c in _WEATHER
    )
    return f"""
fc_typed AS ({TYPED_FORECASTS_SQL}),
fc_sel AS (
  SELECT * REPLACE (ept - to_hours(CASE WHEN {_in_dst("CAST(ept AS DATE)")} THEN 5 ELSE 6 END) AS ept)
  FROM fc_typed
  WHERE year(ept) IN (2018, 2019) AND daysahead IN ({horizons}) AND hour(historydate) = 7
),
fc_one AS (
  SELECT * FROM fc_sel
  QUALIFY row_number() OVER (PARTITION BY stationcode, daysahead, ept
                             ORDER BY historydate DESC, {_TIE_ORDER}) = 1
){chg},
ob AS (
  SELECT * REPLACE (ept - INTERVAL 6 HOUR AS ept) FROM ({TYPED_OBSERVATIONS_SQL}) t
),
joined AS (
  SELECT f.stationcode, f.daysahead, f.ept, f.historydate, CAST(f.ept AS DATE) AS date,
         CAST(hour(f.historydate) AS INTEGER) AS rls_hr, CAST(year(f.ept) AS INTEGER) AS year,
         CAST(month(f.ept) AS INTEGER) AS month, CAST(hour(f.ept) AS INTEGER) AS hour,
         CAST((month(f.ept) % 12) // 3 + 1 AS INTEGER) AS season,
         CAST(CASE WHEN {_in_dst("CAST(f.ept AS DATE)")} THEN 1 ELSE 0 END AS INTEGER) AS DST,
         f.temp AS temp_fcst, o.temp AS temp_actual, f.temp - o.temp AS err,
         abs(f.temp - o.temp) AS abs_err,
         CAST(CASE WHEN f.sunshine_min_total = 0 THEN 0 ELSE 1 END AS INTEGER) AS sunshine_ind,
         {fc_weather}, {ob_weather}{chg_cols}
  FROM {src} f LEFT JOIN ob o ON f.stationcode = o.stationcode AND f.ept = o.ept
),
verified AS (
  SELECT * FROM joined WHERE year IN (2018, 2019) AND daysahead IN ({horizons})
)"""


VERIFIED_CTES = _verified_ctes()
CHANGES_CTES = _verified_ctes(changes=True)
ALL_HORIZONS_CTES = _verified_ctes(horizons="0, 1, 2, 3, 4, 5, 6, 7")

LOAD_FORECASTS_SQL = TYPED_FORECASTS_SQL
LOAD_OBSERVATIONS_SQL = TYPED_OBSERVATIONS_SQL

VERIFICATION_TABLE_SQL = f"WITH {VERIFIED_CTES}\nSELECT * FROM verified"

FORECAST_CHANGES_SQL = f"""WITH {CHANGES_CTES}
SELECT stationcode, daysahead, ept, date, year, month, hour, DST, temp_fcst, temp_actual, err, abs_err,
       {", ".join(f"f_dif{k}" for k in _LAGS)}, {", ".join(f"abs_f_dif{k}" for k in _LAGS)}
FROM verified"""

OBSERVED_CHANGES_SQL = f"""
WITH ob AS (
  SELECT rec_id, stationcode, {_parsed("ept")} - INTERVAL 6 HOUR AS ept, temp FROM obs_hourly
),
d AS (
  SELECT *, {", ".join(f"temp - lag(temp, {k}) OVER w AS a_dif{k}" for k in _LAGS)}
  FROM ob WHERE ept IS NOT NULL
  WINDOW w AS (PARTITION BY stationcode ORDER BY ept, temp ASC NULLS FIRST, rec_id)
)
SELECT rec_id, stationcode, ept, temp, {", ".join(f"a_dif{k}" for k in _LAGS)},
       {", ".join(f"abs(a_dif{k}) AS abs_a_dif{k}" for k in _LAGS)}
FROM d"""

VERIFICATION_COUNTS_SQL = f"""WITH {VERIFIED_CTES},
nv AS (
  SELECT stationcode, count(*) AS n_verified, count(abs_err) AS n_scored,
         count(*) FILTER (WHERE abs_err >= 5) AS n_bad,
         count(DISTINCT (year, month)) AS n_months
  FROM verified GROUP BY stationcode
),
no AS (SELECT stationcode, count(*) AS n_obs FROM obs_hourly GROUP BY stationcode),
nf AS (SELECT stationcode, count(*) AS n_fcst FROM fcst_hourly GROUP BY stationcode)
SELECT s.stationcode,
       CAST(coalesce(no.n_obs, 0) AS BIGINT) AS n_obs, CAST(coalesce(nf.n_fcst, 0) AS BIGINT) AS n_fcst,
       CAST(coalesce(nv.n_verified, 0) AS BIGINT) AS n_verified, CAST(coalesce(nv.n_scored, 0) AS BIGINT) AS n_scored,
       CAST(coalesce(nv.n_bad, 0) AS BIGINT) AS n_bad, CAST(coalesce(nv.n_months, 0) AS BIGINT) AS n_months
FROM station_ref s
LEFT JOIN no ON no.stationcode = s.stationcode
LEFT JOIN nf ON nf.stationcode = s.stationcode
LEFT JOIN nv ON nv.stationcode = s.stationcode"""

SETTLED_OBSERVATIONS_SQL = f"""WITH o AS (
  SELECT rec_id, stationcode, {_parsed("ept")} AS ept, {", ".join(_MEAS)} FROM obs_hourly
  WHERE stationcode IS NOT NULL AND {_parsed("ept")} IS NOT NULL
)
SELECT stationcode, ept, rec_id, {", ".join(_MEAS)},
       first_value(temp) OVER (PARTITION BY stationcode, ept ORDER BY rec_id) AS first_temp
FROM o QUALIFY row_number() OVER (PARTITION BY stationcode, ept ORDER BY rec_id DESC) = 1"""
