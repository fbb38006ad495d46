"""Tests for malformed text and user-supplied CSV formats. All test data is synthetic."""

import csv
import gzip
import io
import math
from datetime import date

import pytest
from hypothesis import settings
from pyspark.sql.functions import col
from lapsewatch.functions.numbers import to_number, to_whole_number
from lapsewatch.functions.periods import to_period_date
from lapsewatch.queries.loading import csv_table_export
from lapsewatch.runtime import create_local_dataframe
from lapsewatch.sources.files import resolve_output_path
from tests.brute_force import read_rows


def evaluate(spark, parser, texts) -> dict:
    df = create_local_dataframe(spark, [[text] for text in texts], "text string")
    return dict(df.select("text", parser(col("text"))).collect())


def test_parses_numbers(spark):
    expected = {
        "12.5": 12.5,
        " .5\t": 0.5,
        "40.": 40,
        "007": 7,
        "1e3": 1_000,
        "\v-INF\f": -math.inf,
        "1e999": math.inf,
    }
    expected |= dict.fromkeys(
        [
            "abc",
            "1,000",
            "1_000",
            "1d",
            "1f",
            "0x1F",
            "NaN",
            "",
            ".",
            "1e",
            "- 1",
            "１",
            "\0001",
            None,
        ]
    )
    assert evaluate(spark, to_number, expected) == expected


def test_parses_integers_without_precision_loss(spark):
    expected = {
        "1.0": 1,
        "1e3": 1_000,
        " -7 ": -7,
        "9007199254740993.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
    }
    expected |= dict.fromkeys(
        [
            "1.5",
            "1e-30",
            "inf",
            "1e400",
            "1e99999999999",
            str(2**63),
            "9007199254740993.5",
            "x",
        ]
    )
    assert evaluate(spark, to_whole_number, expected) == expected


def test_parses_periods(spark):
    expected = {
        "202503": date(2025, 3, 1),
        " 2025-03\n": date(2025, 3, 1),
        "2024-02-29": date(2024, 2, 29),
    }
    expected |= dict.fromkeys(
        [
            "2025-13",
            "2025-02-29",
            "2025-3",
            "03/2025",
            "189912",
            "220101",
            "2025",
            "2025-03-01T",
            None,
        ]
    )
    assert evaluate(spark, to_period_date, expected) == expected


def test_export_writes_standard_csv_and_overwrites_only_its_output(
    spark, odd_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    for _ in range(2):
        csv_table_export(spark, odd_dir, str(tmp_path))
    parts = (
        io.StringIO(part.read_bytes().decode(), newline="")
        for part in (tmp_path / "policy_months").glob("*.csv")
    )
    actual = [
        (int(row["record_id"]), row["remark"])
        for part in parts
        for row in csv.DictReader(part)
    ]
    expected = [
        (row["record_id"], row["remark"] or "")
        for row in read_rows(odd_dir, "policy_months")
    ]
    assert sorted(actual) == sorted(expected)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "a/b"])
def test_output_name_rejects_path_traversal(name):
    with pytest.raises(ValueError, match="plain output name"):
        resolve_output_path("reports", name)
