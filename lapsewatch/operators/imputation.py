"""Imputation of missing and infinite values with exact whole-table medians."""

import math
from collections.abc import Mapping, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from lapsewatch.functions import sql
from lapsewatch.operators.columns import unpivot_to_cells
from lapsewatch.operators.histogram import values_at_ranks


class ColumnMedians(NamedTuple):
    """Imputation statistics for one column. An undefined median is None.

    Attributes:
        known: The number of values that are neither null nor NaN; ``missing`` counts the others.
        of_known: The median of the non-missing values, including infinities.
        of_filled: The median of the finite values after imputing missing values with ``of_known``.
        of_finite: The median of the finite values before imputation.
    """

    known: int = 0
    missing: int = 0
    infinite: int = 0
    of_known: float | None = None
    of_filled: float | None = None
    of_finite: float | None = None


class FillValues(NamedTuple):
    """The replacements for a column's null or NaN values and for its infinities."""

    missing: float | None
    infinite: float | None


def two_step_fill(medians: ColumnMedians) -> FillValues:
    """Return the fill values for two-step median imputation.

    Missing values get the median including infinities; remaining non-finite values get the recomputed median.
    """
    has_finite_median = medians.of_known is not None and math.isfinite(medians.of_known)
    return FillValues(
        medians.of_known if has_finite_median else medians.of_filled, medians.of_filled
    )


def finite_fill(medians: ColumnMedians) -> FillValues:
    """Return fill values that replace both missing and infinite values with the median of the finite ones."""
    return FillValues(medians.of_finite, medians.of_finite)


def _middle_ranks(count: str, skipped: str = "0") -> list[str]:
    """Build SQL for the two middle ranks of ``count`` values, offset by ``skipped`` smaller ones."""
    return [f"({skipped} + ({count} - 1) div 2)", f"({skipped} + ({count}) div 2)"]


def _median_ranks() -> list[str]:
    """Build SQL for four pairs of ranks among the non-missing values, so one search finds all three medians.

    The first pair's midpoint is the median of the non-missing values, and the last pair's that of the
    finite ones. The two pairs between them give the two middle values of the imputed column.

    That column is never materialised. Imputation inserts one copy of the first median per missing
    value, just before the upper middle rank: 1, 2, 4, inf and two nulls become 1, 2, 3, 3, 4, inf.
    A rank in it thus lies before the copies, among them, or after them and offset by their count.
    """
    lower, upper = _middle_ranks("n_total")
    finite_count = "n_total - minus_infinite - plus_infinite"
    finite_fill_count = f"if({lower} >= minus_infinite AND {upper} < n_total - plus_infinite, missing, 0)"

    def to_original_ranks(rank: str) -> list[str]:
        return [
            f"CASE WHEN {rank} < {upper} THEN {rank}"
            f" WHEN {rank} < {upper} + {finite_fill_count} THEN {middle}"
            f" ELSE {rank} - {finite_fill_count} END"
            for middle in (lower, upper)
        ]

    filled_lower, filled_upper = _middle_ranks(
        f"{finite_count} + {finite_fill_count}", skipped="minus_infinite"
    )
    finite_ranks = _middle_ranks(finite_count, skipped="minus_infinite")
    return [
        lower,
        upper,
        *to_original_ranks(filled_lower),
        *to_original_ranks(filled_upper),
        *finite_ranks,
    ]


def _midpoint(low: float | None, high: float | None) -> float | None:
    if low is None or high is None:
        return None
    middle = low if low == high else low / 2 + high / 2
    return None if math.isnan(middle) else middle


def _parse_medians(row: Row) -> ColumnMedians:
    known_median, filled_lower, filled_upper, finite_median = (
        _midpoint(*pair) for pair in batched(row.picked, 2)
    )
    medians = ColumnMedians(
        row.n_total, row.missing, row.minus_infinite + row.plus_infinite, known_median
    )
    if medians.known == medians.infinite:
        return medians
    return medians._replace(
        of_filled=_midpoint(filled_lower, filled_upper), of_finite=finite_median
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnMedians]:
    """Compute missing-value counts and exact medians for all ``columns`` together."""
    cells = unpivot_to_cells(
        df, (sql.known(sql.quote_identifier(name)) for name in columns)
    )
    rows = values_at_ranks(
        cells, ["column_index"], sql.array(_median_ranks())
    ).collect()
    return dict.fromkeys(columns, ColumnMedians()) | {
        columns[row.column_index]: _parse_medians(row) for row in rows
    }


def with_missing_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<name>_miss``: 1 where the numeric column is null or NaN, else 0."""
    flags = (
        f"int({sql.is_missing(sql.quote_identifier(name))}) AS {sql.quote_identifier(name + '_miss')}"
        for name in columns
    )
    return df.selectExpr("*", *flags)


def flagged_names(columns: Sequence[str]) -> Column:
    """Return an array of the names in ``columns`` whose ``<name>_miss`` flag is set."""
    array_exprs = (
        f"if({sql.quote_identifier(name + '_miss')} = 1, array({sql.text(name)}), array())"
        for name in columns
    )
    return expr(
        f"concat({', '.join(['cast(array() AS array<string>)', *array_exprs])})"
    )


def apply_fills(df: DataFrame, fills: Mapping[str, FillValues]) -> DataFrame:
    """Replace missing and infinite values with ``fills``. The filled columns are cast to double."""
    columns = {}
    for name, fill in fills.items():
        value = f"double({sql.quote_identifier(name)})"
        replacement = sql.double_literal(fill.missing)
        if fill.infinite != fill.missing:
            replacement = f"if(abs({value}) = {sql.INFINITY}, {sql.double_literal(fill.infinite)}, {replacement})"
        columns[name] = expr(f"if({sql.is_finite(value)}, {value}, {replacement})")
    return df.withColumns(columns)


def impute_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute ``columns`` using ``two_step_fill`` with medians computed from ``df``."""
    return apply_fills(
        df,
        {
            name: two_step_fill(medians)
            for name, medians in column_medians(df, columns).items()
        },
    )
