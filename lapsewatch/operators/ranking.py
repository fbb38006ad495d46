"""Threshold-independent metrics for how well scores rank churners above non-churners.

Tied scores are aggregated before sorting, and each model's scores are sorted in slices, so
neither a constant model nor one that dominates the score log ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lapsewatch.functions import sql
from lapsewatch.operators.histogram import adaptive_histogram
from lapsewatch.operators.ordered import ordered_window

# Limits on a bucket with multiple distinct scores, which bound the errors of the estimated metrics.
MAX_CLASS_SHARE = 0.002
MAX_PRECISION_DRIFT = 0.01
BUCKET_FAN_OUT = 256

# SQL expressions over the rows of a score curve.
ROC_AUC = "try_divide(sum(stayed * (churned_so_far - churned / 2)), double(sum(churned)) * sum(stayed))"
_PRECISION = "churned_so_far / (churned_so_far + stayed_so_far)"
_IS_TOP_SCORE = "churned_so_far + stayed_so_far = churned + stayed"


def build_score_curve(
    scores: DataFrame,
    group_cols: Sequence[str] = ("model",),
    with_next: bool = False,
    max_rows: int | None = None,
) -> DataFrame:
    """Return one row per distinct score, with cumulative ``churned`` and ``stayed`` counts by descending score.

    ``with_next`` adds the two counts of the next lower score.
    """
    # Ascending ``safety`` is descending score. Subtracting from 0, unlike negating, never gives -0.0.
    rows = scores.selectExpr(
        *group_cols, "0 - score AS safety", "label AS churned", "1 - label AS stayed"
    )
    leads = (
        {"next_churned": ("churned", 1), "next_stayed": ("stayed", 1)}
        if with_next
        else {}
    )
    curve = ordered_window(
        rows,
        group_cols,
        ["safety"],
        shifted=leads,
        running=["churned", "stayed"],
        merge_ties=True,
        max_rows=max_rows,
    )
    return curve.withColumn("score", 0.0 - col("safety")).drop("safety")


def _aggregate_curve_metrics(
    curve: DataFrame, group_cols: Sequence[str], precision_expr: str
) -> DataFrame:
    tpr_minus_fpr = "try_divide(churned_so_far, churned_total) - try_divide(stayed_so_far, stayed_total)"
    metric_exprs = [
        "sum(churned + stayed) AS samples",
        "sum(churned) AS churners",
        f"{ROC_AUC} AS auc_roc",
        f"try_divide(sum(churned * ({precision_expr})), sum(churned)) AS auc_pr",
        f"max(abs({tpr_minus_fpr})) AS ks",
    ]
    return curve.groupBy(*group_cols).agg(*map(expr, metric_exprs))


def compute_ranking_metrics(
    scores: DataFrame,
    group_cols: Sequence[str] = ("model",),
    max_rows: int | None = None,
) -> DataFrame:
    """Compute exact ROC AUC (ties count half), average precision and KS; null if a required class is absent."""
    return _aggregate_curve_metrics(
        build_score_curve(scores, group_cols, max_rows=max_rows), group_cols, _PRECISION
    )


def estimate_ranking_metrics(scores: DataFrame) -> DataFrame:
    """Approximate ``compute_ranking_metrics`` from a histogram, without sorting or shuffling the scores.

    Only the order within a bucket is unknown. Buckets are split until each holds a small fraction of
    one class and is small relative to the higher-scoring rows. ROC AUC and KS are then within
    ``MAX_CLASS_SHARE``, and average precision within ``MAX_PRECISION_DRIFT``, for any scores.
    """
    exceeds_class_share = f"churned > {MAX_CLASS_SHARE}D * churned_total AND stayed > {MAX_CLASS_SHARE}D * stayed_total"
    exceeds_precision_drift = (
        f"churned > 0 AND n > {MAX_PRECISION_DRIFT}D * (n_before + n)"
    )
    cells = scores.selectExpr(
        "model", "0 - score AS value", "label AS churned", "1 - label AS stayed"
    )
    buckets = adaptive_histogram(
        cells,
        ["model"],
        f"({exceeds_class_share}) OR ({exceeds_precision_drift})",
        ["churned", "stayed"],
        BUCKET_FAN_OUT,
    )
    curve = buckets.selectExpr(
        "*",
        *(f"{name}_before + {name} AS {name}_so_far" for name in ("churned", "stayed")),
    )
    midpoint_precision = (
        "(churned_before + (churned + 1) / 2) / (n_before + (n + 1) / 2)"
    )
    return _aggregate_curve_metrics(
        curve, ["model"], f"if(low = high, {_PRECISION}, {midpoint_precision})"
    )


def _with_end_point(
    curve: DataFrame, point_exprs: dict[str, str], end_point_exprs: dict[str, str]
) -> DataFrame:
    """Return the curve's points, plus an infinite-threshold end point emitted from each model's top-score row."""
    point = sql.struct(threshold="score", **point_exprs)
    end_point = sql.struct(threshold=sql.INFINITY, **end_point_exprs)
    return curve.selectExpr(
        "model",
        f"inline(if({_IS_TOP_SCORE}, array({end_point}, {point}), array({point})))",
    )


def roc_points(scores: DataFrame) -> DataFrame:
    """Return each model's ROC curve from the origin, dropping evenly spaced collinear intermediate points."""
    corners = build_score_curve(scores, with_next=True).filter(
        f"{_IS_TOP_SCORE} OR NOT (churned <=> next_churned AND stayed <=> next_stayed)"
    )
    return _with_end_point(
        corners,
        {
            "fpr": "try_divide(stayed_so_far, stayed_total)",
            "tpr": "try_divide(churned_so_far, churned_total)",
        },
        {"fpr": "try_divide(0, stayed_total)", "tpr": "try_divide(0, churned_total)"},
    )


def precision_recall_points(scores: DataFrame) -> DataFrame:
    """Return each model's precision and recall at every distinct score, ending at precision 1, recall 0."""
    return _with_end_point(
        build_score_curve(scores),
        {
            "precision": _PRECISION,
            "recall": "try_divide(churned_so_far, churned_total)",
        },
        {"precision": "1D", "recall": "try_divide(0, churned_total)"},
    )
