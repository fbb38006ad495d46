"""Queries that train and save churn models."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions import sql
from lapsewatch.models.linear import fit_focal_logistic
from lapsewatch.models.store import model_folder
from lapsewatch.operators.rebalancing import RebalancingConfig
from lapsewatch.operators.splits import count_labels, filter_valid_windows
from lapsewatch.plans.backtest import backtest
from lapsewatch.plans.classifiers import (
    classify_policy_summaries,
    classify_windows,
    rank_features,
    warn_early,
)
from lapsewatch.plans.horizons import compare_horizons
from lapsewatch.plans.model_selection import Selection, select_model
from lapsewatch.plans.resumable import train_with_history
from lapsewatch.plans.risk import RISK_MODEL, score_policies, train_risk_model
from lapsewatch.plans.settings import TrainingJobConfig
from lapsewatch.runtime import create_local_dataframe, new_temp_path
from lapsewatch.schema import MEASURE_COLUMNS, WINDOW_STEPS
from lapsewatch.sources.replay import restore_extracts, with_archive_ids
from lapsewatch.sources.tables import read_table


def _run_training_job(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output: str | None,
    settings: TrainingJobConfig,
) -> Selection:
    archive = read_table(spark, data_dir, table_name)
    output = output or new_temp_path(spark, "models")
    extracts = restore_extracts(archive, new_temp_path(spark, "extracts"))
    return select_model(
        spark,
        extracts,
        output,
        settings,
        lambda records: with_archive_ids(records, archive),
    )


def train_and_compare(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the training job on the archived extracts: train, rank, explain and save six models."""
    return _run_training_job(
        spark, data_dir, "extract_lines", output, TrainingJobConfig()
    ).ranking


def training_history_by_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the training job and return each model's per-epoch loss, accuracy and ROC AUC on the train and test sets."""
    return _run_training_job(
        spark, data_dir, "extract_lines", output, TrainingJobConfig()
    ).history


def train_on_inferred_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the training job with schema inference and return the ranking, inferred features and their medians."""
    ranking, _, preparation = _run_training_job(
        spark,
        data_dir,
        "wide_extract_lines",
        output,
        TrainingJobConfig(infer_columns=True),
    )
    feature_names, medians = zip(*sorted(preparation.input_medians().items()))
    feature_exprs = {
        "features": sql.array(map(sql.text, feature_names)),
        "medians": sql.array(map(sql.double_literal, medians)),
    }
    leading_columns = ["model", "train_windows", "test_windows", "test_churners"]
    return ranking.selectExpr(
        *leading_columns,
        *sql.alias_expressions(feature_exprs),
        *ranking.drop(*leading_columns).columns
    )


def _train_and_score(
    spark: SparkSession, data_dir: str, output: str | None, kind: str
) -> DataFrame:
    samples = read_table(spark, data_dir, "window_samples")
    return classify_windows(
        samples,
        output or new_temp_path(spark, "models"),
        TrainingJobConfig(kinds=(kind,)),
    )


def train_dense_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a dense network on flattened windows and score the train and test sets."""
    return _train_and_score(spark, data_dir, output, "dense")


def train_pooled_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a network with average pooling over time and score the train and test sets."""
    return _train_and_score(spark, data_dir, output, "pooled")


def train_mixer_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a mixer network (time and feature mixing) and score the train and test sets."""
    return _train_and_score(spark, data_dir, output, "mixer")


def train_conv_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a convolutional network with three-month kernels and score the train and test sets."""
    return _train_and_score(spark, data_dir, output, "conv")


def train_lstm_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an LSTM and score the train and test sets."""
    return _train_and_score(spark, data_dir, output, "lstm")


def train_gru_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a GRU and score the train and test sets."""
    return _train_and_score(spark, data_dir, output, "gru")


def focal_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a focal-loss logistic model on standardised cells and return its coefficients. Term 0 is the intercept."""
    windows = filter_valid_windows(
        read_table(spark, data_dir, "window_samples")
    ).select("window_id", "label", "x")
    counts = count_labels(windows)
    fit = fit_focal_logistic(
        RebalancingConfig().weighted(windows, counts),
        counts.total,
        (WINDOW_STEPS, len(MEASURE_COLUMNS)),
    )
    term_values = zip(fit.centre, fit.spread, fit.coefficients)
    rows = [(term, *values, fit.objective) for term, values in enumerate(term_values)]
    return create_local_dataframe(
        spark,
        rows,
        "term int, centre double, spread double, coefficient double, objective double",
    )


def resumable_training_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return per-epoch loss, accuracy and ROC AUC. Rerunning with the same ``output`` resumes training."""
    samples = read_table(spark, data_dir, "window_samples")
    return train_with_history(
        samples,
        output or new_temp_path(spark, "models"),
        TrainingJobConfig(kinds=("pooled",)),
    )


def early_warning_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model to predict churn three records ahead and score the train and test sets."""
    return warn_early(
        read_table(spark, data_dir, "policy_months"),
        output or new_temp_path(spark, "models"),
    )


def early_warning_by_horizon(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare held-out ranking metrics for predictions one to six records ahead, to help choose a horizon."""
    return compare_horizons(
        read_table(spark, data_dir, "policy_months"),
        output or new_temp_path(spark, "horizons"),
    )


def policy_summary_classifiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a linear and a tree model on one summary row per policy and score every policy with both."""
    records = read_table(spark, data_dir, "policy_months")
    return classify_policy_summaries(records, output or new_temp_path(spark, "models"))


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a tree ensemble's top 15 features by importance, along with its held-out ROC AUC."""
    return rank_features(read_table(spark, data_dir, "policy_months"))


def out_of_time_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest on each of the last four quarters with a model trained only on earlier data."""
    return backtest(
        read_table(spark, data_dir, "policy_months"),
        output or new_temp_path(spark, "backtest"),
    )


def save_reload_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each policy's latest risk score from the reloaded model, alongside the score computed before saving."""
    records = read_table(spark, data_dir, "policy_months")
    output = output or new_temp_path(spark, "models")
    original_scores = train_risk_model(records, output).selectExpr(
        "pol_num", "score AS score_before_saving"
    )
    return score_policies(records, model_folder(output, RISK_MODEL), output).join(
        original_scores, "pol_num"
    )
