"""Parsing and conversion of calendar months, independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    overlay,
    unix_seconds,
    when,
    year,
)

from lapsewatch.functions.numbers import to_whole_number

FIRST_YEAR, LAST_YEAR = 1900, 2200
SECONDS_PER_DAY = 86_400

_WHITE_SPACE = " \t\n\v\f\r"
_PERIOD_PATTERN = r"\A\d{4}(?:\d{2}|-\d{2}|-\d{2}-\d{2})\z"


def to_period_date(text: Column) -> Column:
    """Parse ``yyyyMM``, ``yyyy-MM`` or ``yyyy-MM-dd`` as a date, or return null if invalid."""
    period = btrim(text, lit(_WHITE_SPACE))
    is_plausible = period.rlike(_PERIOD_PATTERN) & period.substr(1, 4).between(
        str(FIRST_YEAR), str(LAST_YEAR)
    )
    iso_period = when(period.contains("-"), period).otherwise(
        overlay(period, lit("-"), 5, 0)
    )
    return when(is_plausible, iso_period.try_cast("date"))


def month_number(date: Column) -> Column:
    """Convert a date to a yyyymm integer."""
    return year(date) * 100 + F.month(date)


def with_month_numbers(df: DataFrame) -> DataFrame:
    """Convert ``year_month_trans`` to yyyymm if it is a date column, for jobs at monthly grain."""
    if dict(df.dtypes).get("year_month_trans") != "date":
        return df
    return df.withColumn("year_month_trans", month_number(col("year_month_trans")))


def to_month(text: Column) -> Column:
    """Parse text as an integer, falling back to ``to_period_date`` converted to yyyymm."""
    return coalesce(to_whole_number(text, "int"), month_number(to_period_date(text)))


def is_valid_month(month: Column) -> Column:
    """Check whether an integer is a yyyymm in the supported range. Return false for null."""
    in_range = month.between(FIRST_YEAR * 100, LAST_YEAR * 100 + 12)
    return coalesce(in_range & (month % 100).between(1, 12), lit(False))


def month_start(month: Column) -> Column:
    """Return the first day of a yyyymm month, or null if the month is invalid."""
    return when(
        is_valid_month(month), make_date(floor(month / 100), month % 100, lit(1))
    )


def month_index(month: Column) -> Column:
    """Convert yyyymm to a sequential index in which consecutive months differ by one."""
    return floor(month / 100) * 12 + month % 100


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
