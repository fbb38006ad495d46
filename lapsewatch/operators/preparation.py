"""Build model features from raw monthly records, keeping the fitted preprocessing state for reuse."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType

from lapsewatch.functions import sql
from lapsewatch.functions.numbers import to_number
from lapsewatch.operators.encoding import (
    SHARES_SCHEMA,
    product_shares,
    with_product_share,
)
from lapsewatch.operators.history import (
    AMOUNT_FEATURES,
    policy_records,
    with_history_features,
)
from lapsewatch.operators.imputation import (
    ColumnMedians,
    FillValues,
    column_medians,
    apply_fills,
    two_step_fill,
    with_missing_flags,
)
from lapsewatch.operators.record_features import (
    LOG_AMOUNT_COLUMNS,
    with_record_features,
)
from lapsewatch.runtime import broadcast_if_small, run_in_parallel, staged
from lapsewatch.schema import (
    AMOUNT_COLUMNS,
    KEY_COLUMNS,
    REQUIRED_COLUMNS,
    require_columns,
)
from lapsewatch.sources import files
from lapsewatch.sources.tables import write_table

# The derived features in model input order. They follow the raw features.
DERIVED_FEATURES = (
    "claim_ratio",
    *(f"{amount}_log" for amount in LOG_AMOUNT_COLUMNS),
    *("has_claim", "has_pos_amt", "pay_freq_num", "is_single_pay"),
    *AMOUNT_FEATURES,
    *(
        "zero_prem_flag",
        "zero_prem_3m",
        "policy_age_month",
        "is_first_month",
        "prem_decline_streak",
    ),
    *("claim_event", "months_since_claim"),
)
SHARE_FEATURE = "insur_type_freq"


class DerivedFeatures(NamedTuple):
    """Records with the features that need no fitting.

    Attributes:
        features: The model inputs in order, including the product share that fitting adds.
        may_lack: The columns that can contain missing or infinite values, in missing-flag order.
    """

    rows: DataFrame
    features: list[str]
    may_lack: list[str]

    def staged(self) -> Self:
        """Return a copy with the rows materialized, because fitting reads them several times."""
        return self._replace(rows=staged(self.rows))

    def fully_measured(self) -> Self:
        """Return a copy for which fitting also computes medians of features that are never missing."""
        return self._replace(
            may_lack=list(dict.fromkeys([*self.may_lack, *self.features]))
        )


def raw_features(records: DataFrame) -> list[str]:
    """Return the numeric input column names, excluding the keys, the month and the label."""
    numeric_cols = [
        field.name
        for field in records.schema
        if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in KEY_COLUMNS]


def derive_features(
    records: DataFrame, labels_ahead: Sequence[int] = (), count_later: bool = False
) -> DerivedFeatures:
    """Clean the amounts and add the record and history features, without imputing missing values.

    A derived feature replaces an input column of the same name. No other column is dropped.
    """
    require_columns(records, ("record_id", *REQUIRED_COLUMNS))
    share_cols = [SHARE_FEATURE] if "insur_type" in records.columns else []
    records = records.drop(*DERIVED_FEATURES, *share_cols)
    dtypes = dict(records.dtypes)
    records = records.withColumns(
        {
            name: to_number(col(name))
            for name in AMOUNT_COLUMNS
            if dtypes[name] == "string"
        }
    )
    raw_cols = raw_features(records)

    # The other columns only feed missing flags, so use null markers to avoid shuffling long text.
    flag_only_cols = [
        name for name in dtypes if name not in (*raw_cols, *KEY_COLUMNS, "insur_type")
    ]
    compact_records = policy_records(records).withColumns(
        {name: expr(_null_marker_sql(name)) for name in flag_only_cols}
    )
    df = with_record_features(
        with_history_features(
            compact_records, labels_ahead=labels_ahead, count_later=count_later
        )
    )

    double_cols = {name for name, dtype in df.dtypes if dtype == "double"}
    nullable_features = [
        name
        for name in DERIVED_FEATURES
        if name in double_cols or name == "zero_prem_3m"
    ]
    input_cols = [
        name for name in dtypes if name not in ("record_id", "pol_num", "churn")
    ]
    return DerivedFeatures(
        df,
        [*raw_cols, *DERIVED_FEATURES, *share_cols],
        [*input_cols, *nullable_features, *share_cols],
    )


@dataclass(frozen=True)
class FittedPreprocessor:
    """Product shares, fill values and missing flags, frozen to keep training and scoring consistent."""

    features: list[str]
    flagged: list[str]
    medians: dict[str, ColumnMedians]
    fills: dict[str, FillValues]
    shares: DataFrame | None

    @property
    def flags(self) -> list[str]:
        return [f"{name}_miss" for name in self.flagged]

    @property
    def model_inputs(self) -> list[str]:
        """The ordered names of all model input columns."""
        return [*self.features, *self.flags]

    def input_medians(self) -> dict[str, float | None]:
        """Return the pre-imputation median of each model input with fitted statistics, including flags."""
        medians = {
            name: self.medians[name].of_known
            for name in self.features
            if name in self.medians
        }
        for name, flag in zip(self.flagged, self.flags):
            missing_count = self.medians[name].missing
            known_count = self.medians[name].known
            medians[flag] = (
                0.5
                if missing_count == known_count
                else float(missing_count > known_count)
            )
        return medians

    @classmethod
    def fit(
        cls,
        derived: DerivedFeatures,
        fill_strategy: Callable[[ColumnMedians], FillValues] = two_step_fill,
        flag_all: bool = False,
    ) -> Self:
        """Fit on ``derived.rows``. Only columns with missing values get a flag, unless ``flag_all`` is set.

        A flag replaces an input column of the same name.
        """
        df = derived.rows

        def compute_feature_stats() -> (
            tuple[DataFrame | None, dict[str, ColumnMedians]]
        ):
            shares = product_shares(df) if "insur_type" in df.columns else None
            numeric_cols = [
                name for name in derived.may_lack if name in derived.features
            ]
            return shares, column_medians(
                df if shares is None else with_product_share(df, shares), numeric_cols
            )

        non_feature_cols = [
            name for name in derived.may_lack if name not in derived.features
        ]
        (shares, medians), missing_counts = run_in_parallel(
            df.sparkSession,
            [compute_feature_stats, lambda: _count_missing(df, non_feature_cols)],
        )
        medians, flags = medians | missing_counts, set()
        for name in sorted(derived.may_lack, key=len):
            if name not in flags and (flag_all or medians[name].missing):
                flags.add(f"{name}_miss")
        features = [name for name in derived.features if name not in flags]
        fills = {
            name: fill_strategy(medians[name]) for name in features if name in medians
        }
        return cls(
            features,
            [name for name in derived.may_lack if f"{name}_miss" in flags],
            medians,
            fills,
            shares,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the product share and missing flags to derived rows, and impute their features."""
        df = df.drop(*self.flags)
        if self.shares is not None:
            df = with_product_share(df, self.shares)
        flagged_features = [name for name in self.flagged if name in self.fills]
        non_feature_flags = {
            f"{name}_miss": f"int({sql.quote_identifier(name)} IS NULL)"
            for name in self.flagged
            if name not in flagged_features
        }
        return apply_fills(
            with_missing_flags(df, flagged_features).selectExpr(
                "*", *sql.alias_expressions(non_feature_flags)
            ),
            self.fills,
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the fitted state to ``directory``, overwriting any previous version."""
        if self.shares is not None:
            write_table(self.shares, directory, "product_shares")
        state = {
            "features": self.features,
            "flagged": self.flagged,
            "medians": self.medians,
            "fills": self.fills,
        }
        state["has_shares"] = self.shares is not None
        files.write_bytes(
            spark,
            files.resolve_output_path(directory, "preparation.json"),
            json.dumps(state, indent=1).encode(),
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        state = json.loads(
            files.read_bytes(
                spark, files.resolve_output_path(directory, "preparation.json")
            )
        )
        shares = None
        if state["has_shares"]:
            stored_shares = spark.read.schema(SHARES_SCHEMA).parquet(
                files.resolve_output_path(directory, "product_shares")
            )
            shares = broadcast_if_small(stored_shares)
        medians = {
            name: ColumnMedians(*values) for name, values in state["medians"].items()
        }
        fills = {name: FillValues(*values) for name, values in state["fills"].items()}
        return cls(state["features"], state["flagged"], medians, fills, shares)


def prepare_features(
    records: DataFrame,
    labels_ahead: Sequence[int] = (),
    compute_all_medians: bool = False,
    count_later: bool = False,
) -> tuple[DataFrame, FittedPreprocessor]:
    """Fit on ``records`` and return the imputed, flagged features and the fitted preprocessor."""
    derived = derive_features(records, labels_ahead, count_later).staged()
    preprocessor = FittedPreprocessor.fit(
        derived.fully_measured() if compute_all_medians else derived
    )
    return preprocessor.apply(derived.rows), preprocessor


def _count_missing(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnMedians]:
    total, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({sql.quote_identifier(name)})" for name in columns)
    ).first()
    return {
        name: ColumnMedians(count, total - count)
        for name, count in zip(columns, non_null_counts)
    }


def _null_marker_sql(name: str) -> str:
    """Return SQL for a one-byte placeholder that is null exactly where the column is null."""
    return f"if({sql.quote_identifier(name)} IS NULL, NULL, 0Y)"
