"""Check SQL (DuckDB dialect) for the feature table and the designs."""

from __future__ import annotations

from forecheck.plans.verification_sql import CHANGES_CTES

_LAGS = range(1, 10)
_DAILY = [
    ("sunshine_pct_possible", "avg"), ("rel_humidity", "avg"), ("cloud_cover", "avg"), ("visibility", "avg"),
    ("water_equivalent", "sum"), ("wind_speed", "max"), ("speed_gust", "max"), ("precip_probability", "max"),
]
_TREE = [
    "daily_f_range", "class_hr", "rel_humidity_fcst_hrly", "cloud_cover_fcst_hrly", "visibility_fcst_hrly",
    "water_equivalent_fcst_hrly", "precip_probability_fcst_hrly", "sunshine_pct_possible_fcst_hrly",
    "abs_f_dif1", "abs_f_dif2", "abs_f_dif3", "abs_f_dif4", "abs_f_dif1_avg", "abs_f_dif2_avg",
]
_ONEHOT_NUM = [t for t in _TREE if t not in ("class_hr", "cloud_cover_fcst_hrly")]
_LEVELS = (0, 1, 6, 7, 8, 9, 17, 18, 19)


def _r2(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


def _daily_agg(c: str, how: str) -> str:
    if how == "sum":
        return _r2(f"coalesce(sum({c}_fcst), 0)") + f" AS {c}_fcst_daily"
    return _r2(f"{how}({c}_fcst)") + f" AS {c}_fcst_daily"


FEATURE_CTES = f"""{CHANGES_CTES},
sc AS (SELECT * FROM verified WHERE abs_err IS NOT NULL),
dd AS (
  SELECT stationcode, daysahead, date,
         CASE WHEN count(temp_fcst) = count(*) THEN max(temp_fcst) - min(temp_fcst) END AS daily_f_range,
         {", ".join(f"avg(abs_f_dif{k}) AS abs_f_dif{k}_avg" for k in _LAGS)},
         {", ".join(_daily_agg(c, how) for c, how in _DAILY)}
  FROM sc GROUP BY ALL
),
features AS (
  SELECT s.stationcode, s.daysahead, s.ept, s.date, s.hour, s.month, s.DST, s.temp_fcst, s.temp_actual, s.err, s.abs_err,
         CAST(s.abs_err >= 5 AS INTEGER) AS fcst_quality,
         CAST(CASE WHEN s.DST = 0 THEN 0 WHEN s.hour = 0 THEN 0
                   WHEN s.hour BETWEEN 6 AND 9 OR s.hour BETWEEN 17 AND 19 THEN s.hour ELSE 1 END AS INTEGER) AS class_hr,
         d.daily_f_range,
         {", ".join(f"s.abs_f_dif{k}" for k in _LAGS)},
         {", ".join(f"d.abs_f_dif{k}_avg" for k in _LAGS)},
         {", ".join(f"s.{c}_fcst AS {c}_fcst_hrly, d.{c}_fcst_daily" for c, _ in _DAILY)},
         s.cloud_cover_type_fcst
  FROM sc s JOIN dd d USING (stationcode, daysahead, date)
),
model_rows AS (
  SELECT * FROM features
  WHERE daysahead = 1 AND {" AND ".join(f"{t} IS NOT NULL" for t in _TREE)} AND cloud_cover_type_fcst IS NOT NULL
)"""

FEATURE_TABLE_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM features"

CLASS_BALANCE_SQL = f"""WITH {FEATURE_CTES},
g AS (SELECT stationcode, count(*) AS n, count(*) FILTER (WHERE fcst_quality = 1) AS n_bad
      FROM features WHERE daysahead = 1 GROUP BY stationcode)
SELECT stationcode, CAST(n AS BIGINT) AS n, CAST(n_bad AS BIGINT) AS n_bad, n_bad / n::DOUBLE AS bad_share,
       greatest(n_bad, n - n_bad) / n::DOUBLE AS null_acc, (n - n_bad) / nullif(n_bad, 0)::DOUBLE AS neg_pos_ratio
FROM g"""

TREE_DESIGN_SQL = f"""WITH {FEATURE_CTES}
SELECT stationcode, ept, fcst_quality, {", ".join(f"CAST({t} AS DOUBLE) AS {t}" for t in _TREE)}
FROM model_rows"""

ONEHOT_DESIGN_SQL = f"""WITH {FEATURE_CTES}
SELECT stationcode, ept, fcst_quality, abs_err, {", ".join(f"CAST({t} AS DOUBLE) AS {t}" for t in _ONEHOT_NUM)},
       {", ".join(f"CAST(class_hr = {h} AS INTEGER) AS class_hr_{h}" for h in _LEVELS)},
       {", ".join(f"CAST(cloud_cover_type_fcst = '{lvl}' AS INTEGER) AS cloud_cover_type_{lvl}" for lvl in ("CLR", "OVC", "SCT"))}
FROM model_rows"""

_CHANGE_TERMS = ["abs_f_dif1", "abs_f_dif2", "abs_f_dif3", "abs_f_dif4", "abs_f_dif1_avg", "abs_f_dif2_avg"]

HOUR_INTERACTIONS_SQL = f"""WITH {FEATURE_CTES}
SELECT stationcode, ept, fcst_quality,
       {", ".join(f"CAST(CASE WHEN class_hr = {h} THEN {t} ELSE 0 END AS DOUBLE) AS {t}_x_hr{h}" for t in _CHANGE_TERMS for h in _LEVELS)}
FROM model_rows"""

FEATURE_CORRELATION_SQL = f"""WITH {FEATURE_CTES},
numbered AS (SELECT row_number() OVER () AS rid, * FROM model_rows),
long AS (
  UNPIVOT (SELECT rid, stationcode, {", ".join(f"CAST({t} AS DOUBLE) AS {t}" for t in _TREE)} FROM numbered)
  ON {", ".join(_TREE)} INTO NAME term VALUE val
)
SELECT a.stationcode, a.term AS term_a, b.term AS term_b,
       CASE WHEN stddev_samp(a.val) > 0 AND stddev_samp(b.val) > 0
            THEN covar_samp(a.val, b.val) / (stddev_samp(a.val) * stddev_samp(b.val)) END AS r
FROM long a JOIN long b ON a.rid = b.rid
GROUP BY a.stationcode, a.term, b.term"""
