"""Classification metrics and decision threshold tuning.

Scores are rows of ``model``, ``label`` and ``score``; a score at or above the threshold predicts churn.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit, posexplode, rint

from lapsewatch.functions import sql

DEFAULT_THRESHOLD = 0.5
OUTCOMES = ("tn", "fp", "fn", "tp")


class ThresholdGrid(NamedTuple):
    """Evenly spaced candidate thresholds, including both endpoints."""

    first: float
    last: float
    points: int


class PayoffMatrix(NamedTuple):
    """The gain per true positive and the costs per false negative and false positive."""

    caught: int = 5
    missed: int = 10
    false_alarm: int = 1

    @property
    def utility(self) -> str:
        return f"{self.caught} * tp - {self.missed} * fn - {self.false_alarm} * fp"


COST_GRID = ThresholdGrid(0.05, 0.95, 91)
F1_GRID = ThresholdGrid(0.1, 0.9, 81)

# Metrics from the confusion matrix, with label 1 as the positive class. A zero denominator yields 0.
CLASSIFICATION_METRICS = {
    "accuracy": "coalesce(try_divide(tp + tn, tn + fp + fn + tp), 0D)",
    "precision": "coalesce(try_divide(tp, tp + fp), 0D)",
    "recall": "coalesce(try_divide(tp, tp + fn), 0D)",
    "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)",
}


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a score in [0, 1]."""
    return scores.filter("label IN (0, 1) AND score >= 0 AND score <= 1")


def _outcome_conditions(predicts_churn: str) -> dict[str, str]:
    return {
        "tn": f"label = 0 AND NOT {predicts_churn}",
        "fp": f"label = 0 AND {predicts_churn}",
        "fn": f"label = 1 AND NOT {predicts_churn}",
        "tp": f"label = 1 AND {predicts_churn}",
    }


def outcome_counts(threshold: float = DEFAULT_THRESHOLD) -> list[Column]:
    """Return aggregate expressions for the four confusion matrix counts."""
    conditions = _outcome_conditions(f"score >= {sql.double_literal(threshold)}")
    return [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to the confusion matrix counts."""
    return counts_df.selectExpr("*", *sql.alias_expressions(CLASSIFICATION_METRICS))


def compute_confusion_metrics(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1 at one threshold."""
    return with_classification_metrics(
        scores.groupBy("model").agg(*outcome_counts(threshold))
    )


def sweep_thresholds(scores: DataFrame, grid: ThresholdGrid) -> DataFrame:
    """Compute the metrics of ``compute_confusion_metrics`` at every grid threshold in a single scan.

    Rows are pre-aggregated by the number of thresholds their score meets, leaving at most
    ``grid.points + 1`` counts per model and label.
    """
    thresholds = expr(sql.array(map(sql.double_literal, np.linspace(*grid))))
    counts_df = scores.groupBy(
        "model", "label", _count_thresholds_reached(grid, thresholds).alias("reached")
    ).count()
    exploded_df = counts_df.select(
        "*", posexplode(thresholds).alias("grid_index", "threshold")
    )
    agg_exprs = [
        expr(f"sum(if({condition}, count, 0)) AS {name}")
        for name, condition in _outcome_conditions("reached > grid_index").items()
    ]
    return with_classification_metrics(
        exploded_df.groupBy("model", "grid_index", "threshold").agg(*agg_exprs)
    )


def _count_thresholds_reached(grid: ThresholdGrid, thresholds: Column) -> Column:
    """Count the thresholds at or below the score.

    The nearest threshold is derived from the grid spacing, so only one exact comparison is needed.
    """
    score = col("score")
    spacing = (grid.last - grid.first) / (grid.points - 1)
    raw_index = rint((score - grid.first) / spacing).cast("int")
    nearest_index = least(greatest(raw_index, lit(0)), lit(grid.points - 1))
    return nearest_index + (score >= thresholds[nearest_index]).cast("int")


def _select_best_threshold(sweep_df: DataFrame, objective: str) -> DataFrame:
    rank = expr(
        f"row_number() OVER (PARTITION BY model ORDER BY {objective} DESC, grid_index)"
    )
    return sweep_df.withColumn("place", rank).filter("place = 1").drop("place")


def profit_by_threshold(
    scores: DataFrame,
    payoff: PayoffMatrix = PayoffMatrix(),
    grid: ThresholdGrid = COST_GRID,
) -> DataFrame:
    """Run ``sweep_thresholds`` and add each threshold's ``utility`` under the payoff matrix."""
    utility = expr(payoff.utility).alias("utility")
    return sweep_thresholds(scores, grid).select(
        "model", "grid_index", "threshold", utility, *OUTCOMES, *CLASSIFICATION_METRICS
    )


def most_profitable_threshold(
    scores: DataFrame,
    payoff: PayoffMatrix = PayoffMatrix(),
    grid: ThresholdGrid = COST_GRID,
) -> DataFrame:
    """Return each model's threshold with the highest utility, even if negative. Ties go to the lowest threshold."""
    return _select_best_threshold(profit_by_threshold(scores, payoff, grid), "utility")


def best_f1_threshold(scores: DataFrame) -> DataFrame:
    """Return each model's threshold with the highest F1. Ties go to the lowest threshold.

    If F1 is always 0, fall back to the default threshold (itself a grid point) with a null ``grid_index``.
    """
    objective = (
        f"struct(f1, f1 = 0 AND threshold = {sql.double_literal(DEFAULT_THRESHOLD)})"
    )
    best_df = _select_best_threshold(sweep_thresholds(scores, F1_GRID), objective)
    return best_df.selectExpr(
        "model",
        "if(f1 > 0, grid_index, NULL) AS grid_index",
        "threshold",
        *CLASSIFICATION_METRICS,
    )
