"""Sliced window functions must match native Spark windows and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from lapsewatch.operators.ordered import ordered_window, with_position
from lapsewatch.operators.slices import SLICE_ROWS_SETTING
from tests.compare import assert_same_rows

SHIFTS = {"back9": ("id", -9), "back1": ("id", -1), "ahead3": ("id", 3)}


def create_skewed_df(spark, num_rows: int, sort_expr: str):
    key = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 5 = 0 THEN NULL ELSE string(id % 200) END AS grp"
    return spark.range(num_rows).selectExpr(
        "id", key, f"if(id % 11 = 0, NULL, {sort_expr}) AS place", "id % 4 AS amount"
    )


@pytest.mark.parametrize(
    ("slice_rows", "place"),
    [
        (2, "hash(id) % 7"),
        (
            40,
            "array(double('-inf'), -0.0D, 0.0D, 0.1D + 0.2D, double('inf'), double('nan'))[pmod(hash(id), 6)]",
        ),
        (100, "timestamp_micros(hash(id) % 500)"),
        (100, "concat('\"', chr(pmod(hash(id), 200)))"),
        (1_000_000, "id"),
    ],
    ids=["tiny slices", "special doubles", "timestamps", "text", "no slices"],
)
def test_matches_native_window(spark, configure, slice_rows, place):
    configure(SLICE_ROWS_SETTING, slice_rows)
    df = create_skewed_df(spark, 3_000, place)
    over = "OVER (PARTITION BY grp ORDER BY place, id)"
    expected_df = df.selectExpr(
        *(
            "*",
            f"lag(id, 9) {over} AS back9",
            f"lag(id) {over} AS back1",
            f"lead(id, 3) {over} AS ahead3",
        ),
        *(
            f"sum(amount) {over} AS amount_so_far",
            "sum(amount) OVER (PARTITION BY grp) AS amount_total",
        ),
    )
    assert_same_rows(
        ordered_window(
            df, ["grp"], ["place", "id"], shifted=SHIFTS, running=["amount"]
        ),
        expected_df,
    )


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure(SLICE_ROWS_SETTING, 1_000)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = ordered_window(
        create_skewed_df(spark, 150_000, "0"), ["grp"], ["place", "id"], shifted=SHIFTS
    )
    counts_df = (
        df.withColumn("task", spark_partition_id())
        .filter("grp = 'hot'")
        .groupBy("task")
        .agg(F.count("back1"))
    )
    assert max(count for _, count in counts_df.collect()) < 50_000 / 4


def test_with_position_assigns_global_row_numbers(spark, as_if_large):
    df = spark.range(500).selectExpr("id", "-id AS place")
    assert (
        with_position(df, ["place"], "position").filter("position = 500 - id").count()
        == 500
    )
