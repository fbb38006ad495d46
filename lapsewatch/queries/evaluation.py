"""Model evaluation metrics from logged scores. Rows without a valid label or score are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from lapsewatch.models.loss import FocalLoss, cross_entropy
from lapsewatch.operators import comparison, ranking, targeting, thresholds
from lapsewatch.runtime import checkpoint_table, new_temp_path
from lapsewatch.sources.csv_tables import write_report
from lapsewatch.sources.tables import read_table


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.filter_valid_scores(read_table(spark, data_dir, "model_scores"))


def model_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return all metrics per model, ranked by average precision, with the best model flagged."""
    leaderboard = comparison.leaderboard(_read_valid_scores(spark, data_dir))
    return write_report(
        leaderboard,
        output or new_temp_path(spark, "reports"),
        "leaderboard",
        "model_rank",
    )


def targeting_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each model's most profitable threshold, KS, and recall in its top 5, 10 and 20%."""
    report = comparison.campaign_report(_read_valid_scores(spark, data_dir))
    return write_report(
        report, output or new_temp_path(spark, "reports"), "targeting_report", "model"
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix and classification metrics at the default threshold."""
    return thresholds.compute_confusion_metrics(_read_valid_scores(spark, data_dir))


def cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximises each model's profit, defined as 5 * TP - 10 * FN - FP."""
    return thresholds.most_profitable_threshold(_read_valid_scores(spark, data_dir))


def profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's profit at every candidate threshold, to show its sensitivity to the threshold."""
    return thresholds.profit_by_threshold(_read_valid_scores(spark, data_dir))


def f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximises each model's F1 score."""
    return thresholds.best_f1_threshold(_read_valid_scores(spark, data_dir)).select(
        "model", "grid_index", "threshold", "f1"
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC AUC, average precision and KS statistic."""
    return ranking.compute_ranking_metrics(_read_valid_scores(spark, data_dir))


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's lift over the overall churn rate, by risk decile."""
    return targeting.lift_by_bin(_read_valid_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each model's ROC curve."""
    return ranking.roc_points(_read_valid_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each model's precision-recall curve."""
    return ranking.precision_recall_points(_read_valid_scores(spark, data_dir))


def focal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's mean focal loss (the training objective) and mean cross-entropy."""
    label, score = col("label"), col("score")
    return (
        _read_valid_scores(spark, data_dir)
        .groupBy("model")
        .agg(
            count("*").alias("samples"),
            avg(FocalLoss().of_scores(label, score)).alias("focal_loss"),
            avg(cross_entropy(label, score)).alias("cross_entropy"),
        )
    )


def metrics_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranking metrics by model and product. Unknown products are grouped under null."""
    products = read_table(spark, data_dir, "policy_months").selectExpr(
        "record_id AS sample_id", "insur_type"
    )
    scores = (
        _read_valid_scores(spark, data_dir)
        .join(products, "sample_id", "left")
        .drop("sample_id", "scored_at")
    )
    return ranking.compute_ranking_metrics(
        checkpoint_table(scores), ["model", "insur_type"]
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ranking metrics with guaranteed error bounds, without sorting its scores."""
    return ranking.estimate_ranking_metrics(_read_valid_scores(spark, data_dir))


def approx_risk_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate score cutoffs for the top 5, 10 and 20% by risk, with exact metrics at each cutoff."""
    return targeting.estimated_cutoffs(_read_valid_scores(spark, data_dir))
