"""Strict numeric parsing for raw string columns.

Spark's built-in casts are too permissive for source data: they parse ``1d`` as 1 and accept
``NaN``. Strings are therefore validated against a strict regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:infinity|inf))\s*+\z"
)
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number or infinity, ignoring surrounding whitespace."""
    return text.rlike(_NUMBER_PATTERN)


def to_number(text: Column) -> Column:
    """Parse text such as ``12.5``, ``1e3`` or ``-inf`` as a double, or return null if invalid."""
    return when(is_number(text), text.try_cast("double"))


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a bigint, or return null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_whole_number(text: Column, kind: str = "bigint") -> Column:
    """Parse a whole number in any notation, such as ``1.0`` or ``1e3``, as type ``kind``.

    Invalid or out-of-range values become null. The value is cast via decimal because a double
    would lose precision on long identifiers.
    """
    decimal_value = text.try_cast("decimal(38, 18)")
    is_whole = (to_number(text) % 1).eqNullSafe(0) & (decimal_value % 1 == 0)
    return coalesce(
        to_integer(text), when(is_whole, decimal_value.try_cast("bigint"))
    ).try_cast(kind)
