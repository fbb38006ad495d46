"""DuckDB SQL equivalents of the queries on the saved logistic model."""

from lapsewatch.queries.common_sql import IS_WELL_FORMED_WINDOW, expand_template
from lapsewatch.schema import MEASURE_COLUMNS

LINEAR_MODEL = "(SELECT flatten(kernel) AS w, bias[1] AS intercept FROM network_weights WHERE layer = 'logistic.out')"

_FLATTENED_WINDOWS = f"(SELECT window_id, flatten(x) AS cells FROM window_samples WHERE {IS_WELL_FORMED_WINDOW})"

SCORE_LOGISTIC_MODEL = f"""
WITH well_formed AS MATERIALIZED {_FLATTENED_WINDOWS}
SELECT window_id, score FROM window_samples
LEFT JOIN (SELECT window_id, 1 / (1 + exp(-list_dot_product(cells, w) - intercept)) AS score
           FROM well_formed, {LINEAR_MODEL})
USING (window_id)"""

LOGISTIC_ATTRIBUTION = f"""
WITH well_formed AS MATERIALIZED {_FLATTENED_WINDOWS},
baseline AS (SELECT [{expand_template("coalesce(avg(cells[@]), 0)", range(1, 49))}] AS b FROM well_formed),
scored AS (
  SELECT *, list_dot_product(cells, w) + intercept AS z, list_dot_product(b, w) + intercept AS baseline_z,
         1 / (1 + exp(-z)) AS score, 1 / (1 + exp(-baseline_z)) AS baseline_score,
         CASE WHEN z = baseline_z THEN score * (1 - score) ELSE (score - baseline_score) / (z - baseline_z) END AS slope
  FROM well_formed, baseline, {LINEAR_MODEL})
SELECT window_id, score, baseline_score,
       list_transform(range(0, 48, 8), lambda start:
         list_transform(range(start + 1, start + 9), lambda i: w[i] * (cells[i] - b[i]) * slope)) AS attribution
FROM scored"""

ATTRIBUTION_IMPORTANCE = f"""
WITH cells AS (
  SELECT [{expand_template("'@'", MEASURE_COLUMNS)}][cell % 8 + 1] AS feature, 'T-' || (6 - cell // 8) AS step,
         count(*) AS windows, avg(abs(value)) AS importance
  FROM (SELECT unnest(range(48)) AS cell, unnest(flatten(attribution)) AS value FROM ({LOGISTIC_ATTRIBUTION}))
  GROUP BY cell)
SELECT * FROM cells UNION ALL SELECT feature, 'all', max(windows), avg(importance) FROM cells GROUP BY feature"""
