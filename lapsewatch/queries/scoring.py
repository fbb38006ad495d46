"""Queries on saved models: window scoring, model comparison and feature attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array

from lapsewatch.functions import sql
from lapsewatch.functions.windows import is_well_formed
from lapsewatch.models import attribution
from lapsewatch.models.network import MODEL_KINDS, NETWORK_KINDS, Network
from lapsewatch.models.scoring import churn_score, build_score_log
from lapsewatch.models.store import read_networks, read_network
from lapsewatch.operators.comparison import leaderboard
from lapsewatch.operators.history import policy_records
from lapsewatch.operators.imputation import impute_medians
from lapsewatch.operators.splits import sample_rows, filter_valid_windows
from lapsewatch.operators.thresholds import filter_valid_scores
from lapsewatch.plans.explain import explain_networks
from lapsewatch.plans.risk import write_call_list
from lapsewatch.plans.settings import EXPLANATION_SAMPLE_SIZE
from lapsewatch.runtime import checkpoint_table, new_temp_path, spread
from lapsewatch.schema import MEASURE_COLUMNS, WINDOW_STEPS
from lapsewatch.sources.csv_tables import write_report
from lapsewatch.sources.tables import read_table


def _read_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "window_samples")


def _score_with_saved_model(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    score = churn_score(read_network(spark, data_dir, kind))
    return spread(_read_windows(spark, data_dir)).select(
        "window_id", score.alias("score")
    )


def score_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window with the saved logistic model. Malformed windows get a null score."""
    score = churn_score(read_network(spark, data_dir, "logistic"))
    return _read_windows(spark, data_dir).select("window_id", score.alias("score"))


def score_dense_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window with the saved dense network. Malformed windows get a null score."""
    return _score_with_saved_model(spark, data_dir, "dense")


def score_pooled_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window with the saved average-pooling network. Malformed windows get a null score."""
    return _score_with_saved_model(spark, data_dir, "pooled")


def score_mixer_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window with the saved mixer network. Malformed windows get a null score."""
    return _score_with_saved_model(spark, data_dir, "mixer")


def score_conv_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window with the saved convolutional network. Malformed windows get a null score."""
    return _score_with_saved_model(spark, data_dir, "conv")


def score_lstm_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window with the saved LSTM. Malformed windows get a null score."""
    return _score_with_saved_model(spark, data_dir, "lstm")


def score_gru_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window with the saved GRU. Malformed windows get a null score."""
    return _score_with_saved_model(spark, data_dir, "gru")


def compare_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the labelled windows with all seven saved models, then write and return their leaderboard."""
    networks = read_networks(
        read_table(spark, data_dir, "network_weights"), MODEL_KINDS
    )
    scores = build_score_log(
        filter_valid_windows(spread(_read_windows(spark, data_dir))), networks
    )
    ranking = leaderboard(
        filter_valid_scores(
            checkpoint_table(scores.withColumn("score", F.round("score", 9)))
        )
    )
    return write_report(
        ranking, output or new_temp_path(spark, "reports"), "leaderboard", "model_rank"
    )


def retention_call_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the top 10% of active policies by churn risk, as scored by the saved GRU."""
    records = impute_medians(
        policy_records(read_table(spark, data_dir, "policy_months")), MEASURE_COLUMNS
    )
    return write_call_list(
        records,
        read_network(spark, data_dir, "gru"),
        output or new_temp_path(spark, "reports"),
    )


def _compute_linear_attributions(windows: DataFrame, network: Network) -> DataFrame:
    windows = windows.filter(is_well_formed())
    return attribution.attribute_linear(
        windows, network, attribution.mean_window(windows, network.shape)
    )


def logistic_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cell attributions of each window's logistic score, using the mean window as the baseline."""
    return _compute_linear_attributions(
        _read_windows(spark, data_dir), read_network(spark, data_dir, "logistic")
    )


def attribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's mean absolute attribution per feature and time step, and per feature overall."""
    network = read_network(spark, data_dir, "logistic")
    attributions = _compute_linear_attributions(_read_windows(spark, data_dir), network)
    return attribution.with_feature_totals(
        attribution.cell_importance(attributions, network)
    )


def network_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cell attributions of each window's score from the saved LSTM."""
    network = read_network(spark, data_dir, "lstm")
    windows = _read_windows(spark, data_dir).filter(is_well_formed())
    return attribution.attribute_network(
        spread(windows), network, attribution.mean_window(windows, network.shape)
    )


def baseline_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the sampled windows, which ``explain_models`` uses as its attribution baseline."""
    sample = sample_rows(
        _read_windows(spark, data_dir).filter(is_well_formed()), EXPLANATION_SAMPLE_SIZE
    )
    return attribution.mean_cells(sample, MEASURE_COLUMNS, WINDOW_STEPS)


def explain_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute cell and feature importance for each saved network on a sample of windows."""
    networks = read_networks(
        read_table(spark, data_dir, "network_weights"), NETWORK_KINDS
    )
    output = output or new_temp_path(spark, "reports")
    sample, importance, _ = explain_networks(
        _read_windows(spark, data_dir), networks, output
    )
    steps = range(WINDOW_STEPS)
    num_features = len(MEASURE_COLUMNS)
    cells_by_step = sql.array(
        f"slice(cells, {step * num_features + 1}, {num_features})" for step in steps
    )
    feature_totals = (
        " + ".join(f"cells[{step * num_features + i}]" for step in steps)
        for i in range(num_features)
    )
    return (
        importance.groupBy("model")
        .agg(
            expr(
                "sort_array(collect_list(struct(cell, importance))).importance AS cells"
            )
        )
        .withColumn(
            "window_ids", sample.agg(sort_array(collect_list("window_id"))).scalar()
        )
        .selectExpr(
            *(
                "model",
                "size(window_ids) AS sampled",
                "window_ids",
                f"{cells_by_step} AS cell_importance",
            ),
            f"{sql.array(f'({total}) / {WINDOW_STEPS}' for total in feature_totals)} AS feature_importance",
        )
    )
