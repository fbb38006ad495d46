"""Preprocessing job that builds the model feature table from raw monthly records."""

from pyspark.sql import DataFrame

from lapsewatch.functions.sql import quote_identifier
from lapsewatch.operators.preparation import (
    FittedPreprocessor,
    derive_features,
    prepare_features,
    raw_features,
)
from lapsewatch.runtime import run_in_parallel, create_local_dataframe
from lapsewatch.schema import KEY_COLUMNS
from lapsewatch.sources.files import resolve_output_path
from lapsewatch.sources.tables import write_table

_MANIFEST_SCHEMA = "feature string, feature_position int, origin string, missing_count bigint, infinite_count bigint, median double"


def build_feature_table(
    records: DataFrame, output_dir: str
) -> tuple[DataFrame, FittedPreprocessor]:
    """Write the ``features`` table and save the fitted preprocessor.

    Each column with missing values gets a 0/1 indicator. The returned preprocessor's
    ``model_inputs`` is the ordered list of feature names.
    """
    spark = records.sparkSession
    features_df, preprocessor = prepare_features(records)
    key_cols = [name for name in KEY_COLUMNS if name in features_df.columns]
    stored_df, _ = run_in_parallel(
        spark,
        [
            lambda: write_table(
                features_df.selectExpr(
                    *key_cols, *map(quote_identifier, preprocessor.model_inputs)
                ),
                output_dir,
                "features",
            ),
            lambda: preprocessor.save(
                spark, resolve_output_path(output_dir, "preparation")
            ),
        ],
    )
    return stored_df, preprocessor


def list_model_inputs(records: DataFrame) -> DataFrame:
    """Return one row per model input, in order, with its missing count, infinite count and median before imputation."""
    preprocessor = FittedPreprocessor.fit(
        derive_features(records).staged().fully_measured()
    )
    raw_cols = raw_features(records)

    entries = []
    for name in preprocessor.features:
        stats = preprocessor.medians[name]
        entries.append(
            (
                name,
                "raw" if name in raw_cols else "derived",
                stats.missing,
                stats.infinite,
                stats.of_known,
            )
        )
    entries += [
        (name, "flag", 0, 0, median)
        for name, median in preprocessor.input_medians().items()
        if name in preprocessor.flags
    ]
    manifest_rows = [
        (name, position, *fields) for position, (name, *fields) in enumerate(entries, 1)
    ]
    return create_local_dataframe(records.sparkSession, manifest_rows, _MANIFEST_SCHEMA)
