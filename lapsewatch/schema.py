"""Column names and table schemas shared across the library."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

AMOUNT_COLUMNS = ("prem", "prem_amt", "pos_amt", "claim_amt", "claim_count")
ATTRIBUTE_COLUMNS = ("pay_freq_type", "insured_age", "sum_assured")
MEASURE_COLUMNS = AMOUNT_COLUMNS + ATTRIBUTE_COLUMNS
REQUIRED_COLUMNS = ("pol_num", "year_month_trans", *AMOUNT_COLUMNS, "pay_freq_type")

# Identifier, ordering and label columns, which are never used as model features.
KEY_COLUMNS = ("record_id", "pol_num", "year_month_trans", "churn")

WINDOW_STEPS = 6

# Column types of a monthly policy record, in schema order.
RECORD_TYPES = {
    "pol_num": "bigint",
    "year_month_trans": "int",
    **dict.fromkeys(AMOUNT_COLUMNS, "double"),
    "pay_freq_type": "int",
    "insur_type": "string",
    "churn": "int",
    "insured_age": "int",
    "sum_assured": "double",
    "agent_code": "string",
    "remark": "string",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


POLICY_MONTHS = "record_id bigint, " + to_ddl(RECORD_TYPES)
POLICY_FEED = "feed_id bigint, sent_at timestamp_ltz, record_id bigint, " + to_ddl(
    RECORD_TYPES | dict.fromkeys(("year_month_trans", *AMOUNT_COLUMNS), "string")
)
EXTRACT_LINES = "line_id bigint, file_id bigint, line_no bigint, raw_line string"
WINDOW_SAMPLES = (
    "window_id bigint, pol_num bigint, end_month int, x array<array<double>>, label int"
)
MODEL_SCORES = (
    "sample_id bigint, model string, label int, score double, scored_at timestamp_ltz"
)
NETWORK_WEIGHTS = (
    "layer string, model string, kernel array<array<double>>, bias array<double>"
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` listing any required columns that are missing from ``df``."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"Required columns are missing: {', '.join(missing_columns)}")
