"""The evaluation queries in DuckDB SQL."""

from lapsewatch.queries.common_sql import (
    VALID_SCORES,
    expand_template,
    outcome_counts_sql,
)

_CLASSIFICATION_METRICS = """(tp + tn) / (tn + fp + fn + tp) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
  coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def _threshold_sweep_sql(start: float, stop: float, num_intervals: int) -> str:
    threshold_expr = (
        f"i * (({stop}::DOUBLE - {start}::DOUBLE) / {num_intervals}) + {start}::DOUBLE"
    )
    return f"""(
  SELECT model, grid_index, threshold, {outcome_counts_sql("threshold")}
  FROM {VALID_SCORES},
       (SELECT i::INT AS grid_index, CASE WHEN i = {num_intervals} THEN {stop}::DOUBLE ELSE {threshold_expr} END AS threshold
        FROM generate_series(0, {num_intervals}) AS grid(i))
  GROUP BY ALL)"""


def _score_curve_sql(scores: str, group_by: str) -> str:
    return f"""(
  SELECT *, sum(ones) OVER falling AS tp, sum(zeros) OVER falling AS fp,
         nullif(sum(ones) OVER (PARTITION BY {group_by}), 0) AS all_ones,
         nullif(sum(zeros) OVER (PARTITION BY {group_by}), 0) AS all_zeros
  FROM (SELECT {group_by}, score, count(*) FILTER (label = 1) AS ones, count(*) FILTER (label = 0) AS zeros
        FROM {scores} GROUP BY ALL)
  WINDOW falling AS (PARTITION BY {group_by} ORDER BY score DESC))"""


def _ranking_metrics_sql(scores: str, group_by: str) -> str:
    return f"""
SELECT {group_by}, sum(ones + zeros)::BIGINT AS samples, sum(ones)::BIGINT AS churners,
       sum(ones * (all_zeros - fp + zeros / 2)) / max(all_ones * all_zeros) AS auc_roc,
       sum(ones / all_ones * tp / (tp + fp)) AS auc_pr, max(abs(tp / all_ones - fp / all_zeros)) AS ks
FROM {_score_curve_sql(scores, group_by)} GROUP BY ALL"""


CONFUSION_METRICS = f"SELECT *, {_CLASSIFICATION_METRICS} FROM (SELECT model, {outcome_counts_sql('0.5')} FROM {VALID_SCORES} GROUP BY model)"

PROFIT_CURVE = f"""
SELECT model, grid_index, threshold, 5 * tp - 10 * fn - fp AS utility, tn, fp, fn, tp, {_CLASSIFICATION_METRICS}
FROM {_threshold_sweep_sql(0.05, 0.95, 90)}"""

COST_THRESHOLD = f"{PROFIT_CURVE} QUALIFY row_number() OVER (PARTITION BY model ORDER BY utility DESC, grid_index) = 1"

F1_THRESHOLD = f"""
SELECT model, CASE WHEN f1 > 0 THEN grid_index END AS grid_index,
       CASE WHEN f1 > 0 THEN threshold ELSE 0.5 END AS threshold, f1
FROM (SELECT *, {_CLASSIFICATION_METRICS} FROM {_threshold_sweep_sql(0.1, 0.9, 80)}
      QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, grid_index) = 1)"""

RANKING_METRICS = _ranking_metrics_sql(VALID_SCORES, "model")

METRICS_BY_PRODUCT = _ranking_metrics_sql(
    f"{VALID_SCORES} LEFT JOIN policy_months ON sample_id = record_id",
    "model, insur_type",
)

_RANKED_SCORES = f"""(
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY score DESC, sample_id, label) - 1 AS r,
         count(*) OVER (PARTITION BY model) AS n
  FROM {VALID_SCORES})"""

_RECALL_AT_K = "count(*) FILTER (label = 1 AND r < n * @ // 100) / nullif(sum(label), 0) AS recall_at_@"
_RECALL_BY_MODEL = f"(SELECT model, {expand_template(_RECALL_AT_K, (5, 10, 20))} FROM {_RANKED_SCORES} GROUP BY model)"

LIFT_TABLE = f"""
SELECT *, churners / samples AS churn_rate,
       churn_rate / nullif(sum(churners) OVER whole / sum(samples) OVER whole, 0) AS lift
FROM (SELECT model, CASE WHEN r = 0 THEN 0 ELSE (10 * r + n - 2) // (n - 1) - 1 END::INT AS bin,
             count(*) AS samples, count(*) FILTER (label = 1) AS churners
      FROM {_RANKED_SCORES} GROUP BY ALL)
WINDOW whole AS (PARTITION BY model)"""

ROC_CURVE = f"""
WITH curve AS {_score_curve_sql(VALID_SCORES, "model")}
SELECT model, score AS threshold, fp / all_zeros AS fpr, tp / all_ones AS tpr
FROM curve WINDOW falling AS (PARTITION BY model ORDER BY score DESC)
QUALIFY row_number() OVER falling = 1
     OR ones IS DISTINCT FROM lead(ones) OVER falling OR zeros IS DISTINCT FROM lead(zeros) OVER falling
UNION ALL
SELECT DISTINCT model, 'inf'::DOUBLE, 0 / all_zeros, 0 / all_ones FROM curve"""

PR_CURVE = f"""
WITH curve AS {_score_curve_sql(VALID_SCORES, "model")}
SELECT model, score AS threshold, tp / (tp + fp) AS "precision", tp / all_ones AS recall FROM curve
UNION ALL
SELECT DISTINCT model, 'inf'::DOUBLE, 1, 0 / all_ones FROM curve"""

FOCAL_LOSS = f"""
SELECT model, count(*) AS samples, avg(-(0.25 + 0.5 * label) * (1 - p) * (1 - p) * ln(p)) AS focal_loss,
       avg(-ln(p)) AS cross_entropy
FROM (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS clipped,
             CASE label WHEN 1 THEN clipped ELSE 1 - clipped END AS p
      FROM {VALID_SCORES})
GROUP BY model"""

TARGETING_REPORT = f"""
SELECT model, samples, churners, threshold AS cost_threshold, ks, recall_at_5, recall_at_10, recall_at_20
FROM ({RANKING_METRICS}) JOIN ({COST_THRESHOLD}) USING (model) JOIN {_RECALL_BY_MODEL} USING (model)"""

MODEL_LEADERBOARD = f"""
WITH calls AS (
  SELECT model, threshold, {outcome_counts_sql("threshold")}
  FROM {VALID_SCORES} JOIN ({F1_THRESHOLD}) USING (model) GROUP BY ALL),
board AS (
  SELECT model, CAST(row_number() OVER (ORDER BY round(auc_pr, 9) DESC NULLS LAST, model) AS INT) AS model_rank,
         samples, threshold AS f1_threshold, {_CLASSIFICATION_METRICS}, auc_roc, auc_pr, ks, recall_at_10
  FROM ({RANKING_METRICS}) JOIN calls USING (model) JOIN {_RECALL_BY_MODEL} USING (model))
SELECT *, auc_roc IS NOT NULL
          AND row_number() OVER (ORDER BY round(auc_roc, 9) DESC NULLS LAST, model_rank) = 1 AS is_best
FROM board"""
