"""DuckDB SQL equivalents of the sequence queries."""

from lapsewatch.queries.common_sql import (
    POLICY_HISTORIES,
    HISTORY_WINDOW_SPEC,
    expand_template,
)
from lapsewatch.queries.features_sql import (
    BEHAVIOUR_COUNTERS,
    FEATURE_TABLE,
    unpivot_inputs_sql,
)
from lapsewatch.schema import AMOUNT_COLUMNS, MEASURE_COLUMNS


def _sliding_windows_sql(horizon: int) -> str:
    return f"""
SELECT record_id AS end_record_id, pol_num, year_month_trans AS end_month,
       lead(year_month_trans, {horizon}) OVER history AS label_month,
       list([{expand_template("@", AMOUNT_COLUMNS)}]) OVER (history ROWS 5 PRECEDING) AS x,
       lead(churn, {horizon}) OVER history AS label
FROM {POLICY_HISTORIES} WINDOW history AS ({HISTORY_WINDOW_SPEC})
QUALIFY row_number() OVER history BETWEEN 6 AND count(*) OVER (PARTITION BY pol_num) - {horizon}"""


FIXED_WINDOW_SEQUENCES = _sliding_windows_sql(1)

EARLY_WARNING_SEQUENCES = _sliding_windows_sql(3)

_LAST_NON_NULL = (
    "last(@ ORDER BY year_month_trans NULLS LAST, record_id) FILTER (@ IS NOT NULL)"
)
_SUMMARY_STATS = f"""coalesce(avg(@), 0) AS @_mean, coalesce(stddev_samp(@), 0) AS @_std,
  coalesce(min(@), 0) AS @_min, coalesce(max(@), 0) AS @_max, coalesce({_LAST_NON_NULL}, 0) AS @_last"""

POLICY_SUMMARY = f"""
SELECT pol_num, count(*) AS records, {expand_template(_SUMMARY_STATS, MEASURE_COLUMNS)}, {expand_template(_LAST_NON_NULL, ["churn"])} AS label
FROM (SELECT * REPLACE ({expand_template("CASE WHEN isfinite(@::DOUBLE) THEN @::DOUBLE END AS @", MEASURE_COLUMNS)}) FROM {POLICY_HISTORIES})
GROUP BY pol_num"""

SEQUENCE_STATS = " UNION ALL ".join(f"""
SELECT {horizon} AS horizon, count(DISTINCT pol_num) AS policies,
       (SELECT count(DISTINCT pol_num) FROM policy_months) - policies AS short_policies, count(*) AS windows,
       count(*) FILTER (label IN (0, 1)) AS labelled, count(*) FILTER (label = 1) AS churners,
       churners / nullif(labelled, 0) AS churn_rate
FROM ({_sliding_windows_sql(horizon)})""" for horizon in (1, 3))

CHURN_BY_PAYMENT_BEHAVIOUR = f"""
SELECT zero_prem_3m, prem_decline_streak, count(*) AS windows, count(*) FILTER (label = 1) AS churners,
       avg(label) AS churn_rate
FROM ({BEHAVIOUR_COUNTERS})
JOIN (SELECT record_id, lead(churn) OVER ({HISTORY_WINDOW_SPEC}) AS label FROM {POLICY_HISTORIES}) USING (record_id)
WHERE policy_age_month >= 6 AND label IN (0, 1) GROUP BY ALL"""

MEAN_SEQUENCE_BY_LABEL = f"""
WITH features AS MATERIALIZED ({FEATURE_TABLE}),
labelled AS (
  SELECT list(record_id) OVER (history ROWS 5 PRECEDING) AS members, lead(churn) OVER history AS label
  FROM features WINDOW history AS ({HISTORY_WINDOW_SPEC}) QUALIFY len(members) = 6 AND label IN (0, 1)),
steps AS (
  SELECT label, unnest(members) AS record_id, unnest([{expand_template("'T-@'", range(6, 0, -1))}]) AS step FROM labelled)
SELECT step, feature, count(*) AS windows, avg(value) AS mean_all,
       avg(value) FILTER (label = 0) AS mean_stayed, avg(value) FILTER (label = 1) AS mean_churned
FROM steps JOIN {unpivot_inputs_sql("features")} USING (record_id) GROUP BY ALL"""
