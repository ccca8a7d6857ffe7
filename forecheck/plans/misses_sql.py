"""Check SQL (DuckDB dialect) for the jobs on where forecasts miss."""

from __future__ import annotations

from forecheck.plans.verification_sql import ALL_HORIZONS_CTES, CHANGES_CTES, VERIFIED_CTES

BAD_SPELLS_SQL = f"""WITH RECURSIVE {VERIFIED_CTES},
h AS (SELECT stationcode, daysahead, ept, avg(err) AS e FROM verified WHERE err IS NOT NULL GROUP BY ALL HAVING abs(avg(err)) >= 5 - 1e-9),
m AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY stationcode, daysahead ORDER BY ept) AS spell
  FROM (SELECT *, coalesce(lag(ept) OVER (PARTITION BY stationcode, daysahead ORDER BY ept) <> ept - INTERVAL 1 HOUR, true) AS starts FROM h)
)
SELECT stationcode, daysahead, min(ept) AS start_ept, max(ept) AS end_ept, count(*) AS n_hours, max(abs(e)) AS peak_abs_err, avg(e) AS mean_err
FROM m GROUP BY stationcode, daysahead, spell"""

DAILY_ERROR_TREND_SQL = f"""WITH {CHANGES_CTES},
d AS (
  SELECT stationcode, daysahead, count(*) AS rows_, avg(abs_err) AS y, unnest(range(1, 10)) AS lag,
         unnest([{", ".join(f"avg(abs_f_dif{k})" for k in range(1, 10))}]) AS x
  FROM verified GROUP BY stationcode, daysahead, date
),
r AS (SELECT stationcode, daysahead, lag, x, y, unnest(range(rows_)) FROM d)
SELECT stationcode, daysahead, CAST(lag AS INTEGER) AS lag, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
       CASE WHEN min(x) FILTER (WHERE y IS NOT NULL) < max(x) FILTER (WHERE y IS NOT NULL) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) FILTER (WHERE y IS NOT NULL) < max(x) FILTER (WHERE y IS NOT NULL) THEN regr_intercept(y, x) END AS intercept
FROM r GROUP BY ALL"""

CORRECTED_FORECASTS_SQL = f"""WITH {ALL_HORIZONS_CTES},
h AS (SELECT stationcode, daysahead, ept, max(temp_fcst) AS temp_fcst FROM verified GROUP BY ALL),
p AS (
  SELECT h.stationcode, h.daysahead, h.ept, count(v.err) AS n_past, avg(v.err) AS bias
  FROM (SELECT *, unnest(range(daysahead + 1, daysahead + 31)) AS j FROM h) h
  LEFT JOIN verified v ON v.stationcode = h.stationcode AND v.daysahead = h.daysahead AND v.ept = h.ept - to_days(CAST(j AS INTEGER))
  GROUP BY ALL
)
SELECT stationcode, daysahead, ept, temp_fcst, n_past, bias, temp_fcst - coalesce(bias, 0) AS temp_corrected
FROM h JOIN p USING (stationcode, daysahead, ept)"""

SPREAD_WARNING_SQL = f"""WITH {ALL_HORIZONS_CTES},
s AS (
  SELECT stationcode, ept, max(temp_fcst) - min(temp_fcst) AS spread FROM verified WHERE daysahead > 0
  GROUP BY ALL HAVING count(DISTINCT daysahead) FILTER (WHERE temp_fcst IS NOT NULL) > 1
),
r AS (SELECT stationcode, spread, abs_err >= 5 AS bad FROM verified JOIN s USING (stationcode, ept) WHERE daysahead = 1 AND abs_err IS NOT NULL),
a AS (
  SELECT b.stationcode, avg(CASE WHEN b.spread > g.spread THEN 1 WHEN b.spread = g.spread THEN 0.5 ELSE 0 END) AS auroc
  FROM r b JOIN r g ON b.stationcode = g.stationcode AND b.bad AND NOT g.bad GROUP BY ALL
)
SELECT stationcode, count(*) AS n, count(*) FILTER (WHERE bad) AS n_bad, avg(spread) FILTER (WHERE NOT bad) AS spread_good,
       avg(spread) FILTER (WHERE bad) AS spread_bad, any_value(auroc) AS auroc
FROM r LEFT JOIN a USING (stationcode) GROUP BY stationcode"""

_MISSES = "\nUNION ALL\n".join(
    f"SELECT stationcode, daysahead, '{c}' AS variable, {c}_fcst - {c}_actual AS miss, err FROM verified"
    for c in (
        "rel_humidity", "wind_speed", "speed_gust", "cloud_cover", "visibility",
        "sunshine_min_total", "sunshine_pct_possible", "precip_probability", "water_equivalent",
    )
)

WEATHER_MISSES_SQL = f"""WITH {ALL_HORIZONS_CTES},
m AS ({_MISSES})
SELECT stationcode, daysahead, variable, count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae,
       CASE WHEN min(miss) < max(miss) AND min(err) < max(err) THEN corr(miss, err) END AS temp_correlation
FROM m WHERE miss IS NOT NULL AND err IS NOT NULL GROUP BY ALL"""
