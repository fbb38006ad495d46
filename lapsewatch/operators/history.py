"""Lag, rolling and cumulative features over each policy's history.

A history is the records of one policy, ordered by month (nulls last) and then by ``record_id``.
Offsets count rows, not calendar months: duplicate months count separately and missing ones are not filled.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, row_number

from lapsewatch.functions import sql
from lapsewatch.operators.ordered import ordered_window
from lapsewatch.schema import AMOUNT_COLUMNS

TRACKED_AMOUNTS = ("prem_amt", "pos_amt", "claim_amt")
LAGS = (1, 2, 3)
LATER_RECORDS_COLUMN = "_later_records"

# SQL for a numeric sort key that gives history order. Unlike a struct, it allows hash aggregation.
HISTORY_ORDER = f"cast(coalesce(year_month_trans, {2**31}) AS decimal(10, 0)) * {2**64}BD + record_id"


def policy_records(records: DataFrame) -> DataFrame:
    """Drop records without a policy number and replace null or NaN amounts with 0."""
    amounts = {
        name: F.expr(f"coalesce({sql.known(name)}, 0D)")
        for name in AMOUNT_COLUMNS
        if name in records.columns
    }
    return records.filter("pol_num IS NOT NULL").withColumns(amounts)


def apply_history_window(
    records: DataFrame,
    shifted: Mapping[str, tuple[str, int]] | None = None,
    running: Sequence[str] = (),
    size: int = 0,
) -> DataFrame:
    """Apply ``ordered_window`` to each policy's history, regardless of its length."""
    flagged = records.withColumn("_undated", col("year_month_trans").isNull())
    order_by = ["_undated", "year_month_trans", "record_id"]
    return ordered_window(
        flagged, ["pol_num"], order_by, shifted=shifted, running=running, size=size
    ).drop("_undated")


def get_latest_records(records: DataFrame, limit: int) -> DataFrame:
    """Return each policy's last ``limit`` records, ranked by ``_recency`` (1 is the latest).

    Spark applies the limit within each task before the shuffle, so long histories are not shuffled in full.
    """
    recency_window = Window.partitionBy("pol_num").orderBy(
        desc_nulls_first("year_month_trans"), desc("record_id")
    )
    return records.withColumn("_recency", row_number().over(recency_window)).filter(
        col("_recency") <= limit
    )


def _lag_column_names(amount: str) -> list[str]:
    """Return the names of an amount's temporary lag columns, most recent first."""
    return [f"_{amount}_back{lag}" for lag in LAGS]


def _lag_features(amount: str) -> dict[str, str]:
    return {
        f"{amount}_lag{lag}": column
        for lag, column in zip(LAGS, _lag_column_names(amount))
    }


def _rolling_features(amount: str) -> dict[str, str]:
    """Build SQL for the mean and sample standard deviation of the finite lagged values.

    The standard deviation uses pairwise differences, which makes it exactly 0 for equal values.
    """
    values = [sql.finite_or_null(column) for column in _lag_column_names(amount)]
    count = (
        "("
        + " + ".join(
            sql.flag(sql.is_finite(column)) for column in _lag_column_names(amount)
        )
        + ")"
    )
    total = " + ".join(f"coalesce({value}, 0D)" for value in reversed(values))
    squared_diffs = " + ".join(
        f"coalesce(({a} - {b}) * ({a} - {b}), 0D)" for a, b in combinations(values, 2)
    )
    return {
        f"{amount}_roll3": f"try_divide({total}, {count})",
        f"{amount}_std3": f"sqrt(try_divide({squared_diffs}, {count} * ({count} - 1)))",
    }


def _change_features(amount: str) -> dict[str, str]:
    previous = _lag_column_names(amount)[0]
    return {
        f"{amount}_delta1": sql.known(f"{amount} - {previous}"),
        f"{amount}_decline_flag": sql.flag(f"{amount} < {previous}"),
    }


def _build_amount_features(*builders) -> dict[str, str]:
    return {
        name: expr
        for amount in TRACKED_AMOUNTS
        for builder in builders
        for name, expr in builder(amount).items()
    }


_PREMIUM_LAG_COLUMNS = _lag_column_names("prem_amt")
_MISSED_PAYMENTS_SQL = " + ".join(
    sql.flag(f"{premium} = 0") for premium in _PREMIUM_LAG_COLUMNS
)
_PREMIUM_DECLINES_SQL = " + ".join(
    sql.flag(f"{premium} < {previous}")
    for premium, previous in pairwise(["prem_amt", *_PREMIUM_LAG_COLUMNS])
)

# SQL expression for each feature, over the current record, its three lags and the running counts.
LAG_FEATURES = _build_amount_features(_lag_features, _change_features)
ROLLING_FEATURES = _build_amount_features(_rolling_features)
AMOUNT_FEATURES = _build_amount_features(
    _lag_features, _rolling_features, _change_features
)
COUNTER_FEATURES = {
    "zero_prem_3m": f"if({_PREMIUM_LAG_COLUMNS[0]} IS NULL, NULL, {_MISSED_PAYMENTS_SQL})",
    "policy_age_month": "_record_so_far",
    "is_first_month": sql.flag(f"{_PREMIUM_LAG_COLUMNS[0]} IS NULL"),
    "prem_decline_streak": _PREMIUM_DECLINES_SQL,
    "months_since_claim": "_claim_so_far",
}
HISTORY_FEATURES = AMOUNT_FEATURES | COUNTER_FEATURES

# Features that need a running count, mapped to the counter column and the SQL for its per-record increment.
_RUNNING_COUNTS = {
    "policy_age_month": ("_record", "1"),
    "months_since_claim": ("_claim", sql.flag("claim_count > 0")),
}


def history_feature_type(name: str) -> str:
    """Return the Spark type of a feature in ``HISTORY_FEATURES``."""
    if name in _RUNNING_COUNTS:
        return "bigint"
    return "int" if name in COUNTER_FEATURES or name.endswith("_flag") else "double"


def with_history_features(
    records: DataFrame,
    feature_names: Sequence[str] = tuple(HISTORY_FEATURES),
    labels_ahead: Sequence[int] = (),
    count_later: bool = False,
) -> DataFrame:
    """Add the named history features to the output of ``policy_records``, in one shuffle and one sort.

    Two names are misleading: ``prem_decline_streak`` counts the declines among the last three records,
    consecutive or not, and ``months_since_claim`` is the running count of records with a claim.
    Each k in ``labels_ahead`` also adds ``churn_ahead<k>``, the label k records later, and
    ``count_later`` adds ``LATER_RECORDS_COLUMN``, the number of records that follow in the history.
    """
    lags = {
        name: (amount, -lag)
        for amount in TRACKED_AMOUNTS
        for lag, name in zip(LAGS, _lag_column_names(amount))
    }
    label_leads = {f"churn_ahead{offset}": ("churn", offset) for offset in labels_ahead}
    counters = dict(
        _RUNNING_COUNTS[name] for name in feature_names if name in _RUNNING_COUNTS
    )
    later_count_exprs = (
        {LATER_RECORDS_COLUMN: "_record_total - _record_so_far"} if count_later else {}
    )
    counters |= {"_record": "1"} if count_later else {}
    windowed = apply_history_window(
        records.selectExpr("*", *sql.alias_expressions(counters)),
        lags | label_leads,
        running=list(counters),
    )
    feature_exprs = sql.alias_expressions(
        {name: HISTORY_FEATURES[name] for name in feature_names} | later_count_exprs
    )
    return windowed.selectExpr(
        *map(sql.quote_identifier, records.columns), *feature_exprs, *label_leads
    )
