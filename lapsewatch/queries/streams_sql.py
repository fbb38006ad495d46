"""DuckDB SQL batch queries that reproduce the final results of the streaming jobs."""

from lapsewatch.queries.common_sql import (
    LATEST_MESSAGES,
    PARSED_MESSAGES,
    VALID_SCORES,
    expand_template,
    policy_histories_sql,
    monthly_churn,
    outcome_counts_sql,
    is_valid_month,
)
from lapsewatch.queries.features_sql import history_features
from lapsewatch.queries.loading_sql import CSV_EXTRACT_INGEST, PANEL_UPSERT
from lapsewatch.queries.scoring_sql import LINEAR_MODEL
from lapsewatch.schema import AMOUNT_COLUMNS, ATTRIBUTE_COLUMNS, RECORD_TYPES

STREAM_EXTRACT_INGEST = f"""
SELECT file_id, count(*) FILTER (status = 'ok') AS accepted,
       {expand_template("count(*) FILTER (status = '@') AS @", ("bad_header", "bad_quoting", "too_many_fields"))},
       count(*) FILTER (churn = 1) AS churners, count(DISTINCT pol_num) AS policies
FROM (SELECT DISTINCT file_id FROM extract_lines) LEFT JOIN ({CSV_EXTRACT_INGEST}) USING (file_id) GROUP BY file_id"""

STREAM_FEED_UPSERT = f"SELECT record_id, feed_id, versions, {expand_template('@', RECORD_TYPES)} FROM {LATEST_MESSAGES}"

STREAM_CHURN_RATE_BY_MONTH = monthly_churn(LATEST_MESSAGES)

STREAM_HISTORY_FEATURES = f"""
SELECT record_id, pol_num, prem_amt_lag1, prem_amt_delta1, prem_amt_roll3,
       zero_prem_3m, policy_age_month, prem_decline_streak, months_since_claim
FROM {history_features(policy_histories_sql(LATEST_MESSAGES))}"""

_OR_MEDIAN = "CASE WHEN isfinite(r.@::DOUBLE) THEN r.@ ELSE m.@ END"

STREAM_LATEST_RISK = f"""
WITH medians AS (SELECT {expand_template("median(@::DOUBLE) FILTER (isfinite(@::DOUBLE)) AS @", ATTRIBUTE_COLUMNS)} FROM policy_months),
steps AS (
  SELECT pol_num, year_month_trans, record_id, change,
         [{expand_template("CASE WHEN isfinite(@) THEN @ ELSE 0 END", AMOUNT_COLUMNS)}, {expand_template(_OR_MEDIAN, ATTRIBUTE_COLUMNS)}] AS step
  FROM ({PANEL_UPSERT}) r, medians m WHERE pol_num IS NOT NULL AND {is_valid_month("year_month_trans")}),
latest AS MATERIALIZED (
  SELECT pol_num, last(record_id ORDER BY year_month_trans, record_id) AS end_record_id,
         flatten(list(step ORDER BY year_month_trans, record_id)[-6:]) AS cells
  FROM steps GROUP BY pol_num HAVING count(*) >= 6 AND bool_or(change <> 'kept'))
SELECT pol_num, end_record_id, 1 / (1 + exp(-({expand_template("cells[@] * w[@]", range(1, 49), " + ")}) - intercept)) AS score
FROM latest, {LINEAR_MODEL}"""

STREAM_FEED_QUALITY = f"""
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       count(*) FILTER (record_id IS NULL OR pol_num IS NULL) AS missing_keys,
       count(*) FILTER (period_date IS NULL) AS bad_periods,
       count(*) FILTER ({expand_template("@ IS NULL", AMOUNT_COLUMNS, " OR ")}) AS bad_amounts,
       count(*) FILTER (churn IS NULL) AS missing_labels
FROM {PARSED_MESSAGES} JOIN (SELECT feed_id, count(*) AS copies FROM policy_feed GROUP BY feed_id) USING (feed_id)
GROUP BY sent_day"""

STREAM_SCORE_MONITOR = f"""
SELECT model, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start, {outcome_counts_sql("0.5")},
       5 * tp - 10 * fn - fp AS utility, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       avg(score) AS mean_score
FROM {VALID_SCORES} GROUP BY model, month_start"""
