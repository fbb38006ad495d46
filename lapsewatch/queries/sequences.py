"""Sliding windows, summary statistics and churn analysis over policy histories."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.history import policy_records
from lapsewatch.operators.preparation import prepare_features
from lapsewatch.operators.sequences import (
    sliding_windows,
    summarise_policies,
    window_yield,
)
from lapsewatch.operators.signals import (
    churn_by_recent_payments,
    mean_feature_sequences,
)
from lapsewatch.schema import AMOUNT_COLUMNS, MEASURE_COLUMNS, WINDOW_STEPS
from lapsewatch.sources.tables import read_table


def _read_policy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy_records(read_table(spark, data_dir, "policy_months"))


def fixed_window_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build six-record sliding windows over the amount columns, labelled by churn in the next record."""
    return sliding_windows(_read_policy_records(spark, data_dir), AMOUNT_COLUMNS)


def early_warning_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build six-record sliding windows labelled by churn three records ahead, leaving time to intervene."""
    return sliding_windows(
        _read_policy_records(spark, data_dir), AMOUNT_COLUMNS, horizon=3
    )


def policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per policy with summary statistics and the latest label, for tabular models."""
    return summarise_policies(_read_policy_records(spark, data_dir), MEASURE_COLUMNS)


def sequence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count windows, churners and policies with too little history at horizons 1 and 3, as a check before training."""
    return window_yield(_read_policy_records(spark, data_dir))


def churn_by_payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-record churn rate, grouped by recent missed payments and premium decline streak."""
    return churn_by_recent_payments(read_table(spark, data_dir, "policy_months"))


def mean_sequence_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each input feature at each time step, overall and per label."""
    records = read_table(spark, data_dir, "policy_months")
    features, preparation = prepare_features(
        records, labels_ahead=range(1, WINDOW_STEPS + 1)
    )
    return mean_feature_sequences(features, preparation.model_inputs)
