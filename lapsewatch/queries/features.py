"""Feature queries over the monthly policy records: individual feature groups and the full feature table."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions import sql
from lapsewatch.operators import history
from lapsewatch.operators.encoding import product_shares, with_product_share
from lapsewatch.operators.imputation import (
    finite_fill,
    flagged_names,
    impute_medians,
    with_missing_flags,
)
from lapsewatch.operators.preparation import (
    SHARE_FEATURE,
    DerivedFeatures,
    FittedPreprocessor,
    derive_features,
    prepare_features,
)
from lapsewatch.operators.quantiles import approx_quartiles
from lapsewatch.operators.record_features import RECORD_FEATURES, with_record_features
from lapsewatch.operators.signals import label_correlations
from lapsewatch.plans.features import build_feature_table, list_model_inputs
from lapsewatch.runtime import new_temp_path
from lapsewatch.schema import ATTRIBUTE_COLUMNS, KEY_COLUMNS
from lapsewatch.sources.files import resolve_output_path
from lapsewatch.sources.tables import read_table


def _read_policy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.policy_records(read_table(spark, data_dir, "policy_months"))


def _compute_history_features(
    spark: SparkSession, data_dir: str, feature_names: list[str]
) -> DataFrame:
    return history.with_history_features(
        _read_policy_records(spark, data_dir), feature_names
    ).select("record_id", "pol_num", *feature_names)


def record_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's claim ratio, log amounts, payments per year and activity flags."""
    return with_record_features(_read_policy_records(spark, data_dir)).select(
        "record_id", *RECORD_FEATURES
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lags 1 to 3 of the payment, service and claim amounts, and each amount's change from lag 1."""
    return _compute_history_features(spark, data_dir, list(history.LAG_FEATURES))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling means and standard deviations over the three preceding records."""
    return _compute_history_features(spark, data_dir, list(history.ROLLING_FEATURES))


def behaviour_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of recent missed and decreased payments, policy age in records, and cumulative claim events."""
    return _compute_history_features(spark, data_dir, list(history.COUNTER_FEATURES))


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record's product as its relative frequency across the policy records."""
    records = _read_policy_records(spark, data_dir).select("record_id", "insur_type")
    return with_product_share(records, product_shares(records))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing payment frequency, age and sum assured, then impute missing and infinite values with medians."""
    records = _read_policy_records(spark, data_dir).select(
        "record_id", *ATTRIBUTE_COLUMNS
    )
    return impute_medians(
        with_missing_flags(records, ATTRIBUTE_COLUMNS), ATTRIBUTE_COLUMNS
    )


def feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the feature table. ``missing`` lists each row's missing columns before imputation."""
    records = read_table(spark, data_dir, "policy_months", as_stored=True)
    features_df, preprocessor = build_feature_table(
        records, output or new_temp_path(spark, "features")
    )
    key_columns = [name for name in KEY_COLUMNS if name in features_df.columns]
    missing = flagged_names(sorted(preprocessor.flagged)).alias("missing")
    return features_df.select(
        *key_columns, *map(sql.quote_identifier, preprocessor.features), missing
    )


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model inputs in order, with their origin, missing and infinite value counts, and median."""
    return list_model_inputs(read_table(spark, data_dir, "policy_months"))


def fitted_transform_apply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit product frequencies and medians on historical records, then save, reload and apply them to the feed."""
    preprocessor_path = resolve_output_path(
        output or new_temp_path(spark, "features"), "preparation"
    )
    feature_names = [*ATTRIBUTE_COLUMNS, SHARE_FEATURE]
    training_features = DerivedFeatures(
        _read_policy_records(spark, data_dir), feature_names, may_lack=feature_names
    )
    FittedPreprocessor.fit(training_features, finite_fill, flag_all=True).save(
        spark, preprocessor_path
    )
    preprocessor = FittedPreprocessor.load(spark, preprocessor_path)
    messages = (
        read_table(spark, data_dir, "policy_feed")
        .select("feed_id", "insur_type", *ATTRIBUTE_COLUMNS)
        .distinct()
    )
    return preprocessor.apply(messages).select("feed_id", *preprocessor.model_inputs)


def feature_churn_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each imputed feature and the next record's churn label."""
    features_df, preprocessor = prepare_features(
        read_table(spark, data_dir, "policy_months"), labels_ahead=[1]
    )
    labelled_df = features_df.withColumnRenamed("churn_ahead1", "label").filter(
        "label IN (0, 1)"
    )
    return label_correlations(labelled_df, preprocessor.features)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's approximate median for imputation, without materialising the feature table."""
    records = read_table(spark, data_dir, "policy_months")
    derived = derive_features(records)
    features_df = with_product_share(
        derived.rows, product_shares(history.policy_records(records))
    )
    return approx_quartiles(features_df, derived.features).selectExpr(
        "column_name AS feature",
        "value_count",
        "num_rows - value_count AS to_fill",
        "q50 AS fill_value",
    )
