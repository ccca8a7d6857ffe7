"""Check SQL (DuckDB dialect) for the threshold metrics of the humidity score."""

from __future__ import annotations

from forecheck.plans.verification_sql import VERIFIED_CTES

_SCORED = f"""{VERIFIED_CTES},
sc AS (
  SELECT stationcode, CAST(abs_err >= 5 AS INTEGER) AS label, rel_humidity_fcst / 100.0 AS score
  FROM verified WHERE daysahead = 1 AND abs_err IS NOT NULL AND rel_humidity_fcst IS NOT NULL
)"""


def _cm(pred: str) -> str:
    return f"""{_SCORED},
cm AS (
  SELECT stationcode,
         CAST(count(*) FILTER (WHERE label = 0 AND NOT ({pred})) AS BIGINT) AS tn,
         CAST(count(*) FILTER (WHERE label = 0 AND ({pred})) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND NOT ({pred})) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 1 AND ({pred})) AS BIGINT) AS tp
  FROM sc GROUP BY stationcode
)"""


CONFUSION_MATRIX_SQL = f"WITH {_cm('score >= 0.9')}\nSELECT * FROM cm"
CONFUSION_AT_THRESHOLD_SQL = f"WITH {_cm('score > 0.1713')}\nSELECT * FROM cm"

CLASSIFICATION_RATES_SQL = f"""WITH {_cm('score >= 0.9')}
SELECT stationcode,
       (tp + tn) / nullif(tn + fp + fn + tp, 0)::DOUBLE AS accuracy,
       tp / nullif(tp + fn, 0)::DOUBLE AS tpr,
       tn / nullif(tn + fp, 0)::DOUBLE AS tnr,
       fp / nullif(tn + fp, 0)::DOUBLE AS fpr
FROM cm"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_cm('score >= 0.9')},
pc AS (
  SELECT stationcode,
         coalesce(tn / nullif(tn + fn, 0)::DOUBLE, 0) AS p0, coalesce(tn / nullif(tn + fp, 0)::DOUBLE, 0) AS r0, tn + fp AS s0,
         coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS p1, coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS r1, tp + fn AS s1
  FROM cm
),
f AS (
  SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM pc
)
SELECT stationcode, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT stationcode, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT stationcode, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(s0 + s1 AS BIGINT) FROM f
UNION ALL SELECT stationcode, 'weighted avg',
       coalesce((p0 * s0 + p1 * s1) / nullif(s0 + s1, 0), 0), coalesce((r0 * s0 + r1 * s1) / nullif(s0 + s1, 0), 0),
       coalesce((f0 * s0 + f1 * s1) / nullif(s0 + s1, 0), 0), CAST(s0 + s1 AS BIGINT) FROM f"""

# Counts at each distinct score: a brute-force pass over all rows per threshold.
_POINTS = f"""{_SCORED},
th AS (SELECT DISTINCT stationcode, score AS threshold FROM sc),
tot AS (SELECT stationcode, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N
        FROM sc GROUP BY stationcode),
pts AS (
  SELECT th.stationcode, th.threshold,
         count(*) FILTER (WHERE sc.score >= th.threshold AND sc.label = 1) AS tp,
         count(*) FILTER (WHERE sc.score >= th.threshold AND sc.label = 0) AS fp
  FROM th JOIN sc USING (stationcode) GROUP BY th.stationcode, th.threshold
),
pts2 AS (SELECT pts.*, tot.P, tot.N FROM pts JOIN tot USING (stationcode))"""

ROC_CURVE_SQL = f"""WITH {_POINTS}
SELECT stationcode, threshold, fp / nullif(N, 0)::DOUBLE AS fpr, tp / nullif(P, 0)::DOUBLE AS tpr FROM pts2
UNION ALL
SELECT DISTINCT stationcode, NULL::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM sc"""

PR_CURVE_SQL = f"""WITH {_POINTS}
SELECT stationcode, threshold,
       CASE WHEN P > 0 THEN tp / nullif(tp + fp, 0)::DOUBLE END AS precision,
       CASE WHEN P > 0 THEN tp / P::DOUBLE END AS recall
FROM pts2"""

# Area as the share of bad-good pairs ranked right, ties counting half.
AUROC_SQL = f"""WITH {_SCORED},
pairs AS (
  SELECT b.stationcode,
         sum(CASE WHEN b.score > g.score THEN 1.0 WHEN b.score = g.score THEN 0.5 ELSE 0.0 END) AS s, count(*) AS n
  FROM sc b JOIN sc g ON b.stationcode = g.stationcode AND b.label = 1 AND g.label = 0
  GROUP BY b.stationcode
)
SELECT stationcode, s / n AS auroc FROM pairs"""

AVERAGE_PRECISION_SQL = f"""WITH {_POINTS},
ord AS (
  SELECT *, lag(tp, 1, 0) OVER (PARTITION BY stationcode ORDER BY threshold DESC) AS tp_prev FROM pts2 WHERE P > 0
)
SELECT stationcode, sum((tp - tp_prev) / P::DOUBLE * (tp / (tp + fp)::DOUBLE)) AS ap FROM ord GROUP BY stationcode"""

_BEST = f"""{_POINTS},
best AS (
  SELECT * FROM pts2 WHERE P > 0 AND N > 0
  QUALIFY row_number() OVER (PARTITION BY stationcode
                             ORDER BY CAST(tp AS HUGEINT) * N - CAST(fp AS HUGEINT) * P DESC, threshold DESC) = 1
)"""

BEST_THRESHOLD_SQL = f"""WITH {_BEST}
SELECT stationcode, threshold AS best_thres, tp / P::DOUBLE AS tpr_best, fp / N::DOUBLE AS fpr_best,
       1 - fp / N::DOUBLE AS tnr_best
FROM best"""

PR_OPERATING_POINT_SQL = f"""WITH {_BEST}
SELECT stationcode, threshold, tp / nullif(tp + fp, 0)::DOUBLE AS precision, tp / P::DOUBLE AS recall FROM best"""
