"""Compare order statistics, medians and correlations with NumPy and hand-computed results."""

import math

import numpy as np
import pytest

from lapsewatch.functions import sql
from lapsewatch.operators.correlation import pairwise_correlations
from lapsewatch.operators.histogram import values_at_ranks
from lapsewatch.operators.imputation import column_medians, apply_fills, two_step_fill
from lapsewatch.runtime import create_local_dataframe

INF = math.inf


def create_wide_df(spark, columns: dict[str, list]):
    return create_local_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )


def test_order_statistics_are_exact_after_multiple_refinements(spark, as_if_large):
    rng = np.random.default_rng(0)
    samples = [
        5e9 + rng.integers(0, 1_000, 2_000),
        rng.choice([-1, 1], 2_000) * 10.0 ** rng.uniform(-320, 308, 2_000),
        1 + rng.integers(0, 50, 2_000) * np.finfo(float).eps,
        rng.choice([-INF, -0.0, 0.0, INF], 2_000),
    ]
    rows = [(key, value) for key, values in enumerate(samples) for value in values]
    df = create_local_dataframe(spark, rows, "key int, value double")
    ranks = [0, 499, 1_000, 1_999]
    actual = values_at_ranks(
        df, ["key"], sql.array(map(str, [*ranks, 2_000])), fan_out=8
    ).collect()
    assert {row.key: row.picked for row in actual} == {
        key: [*np.sort(v)[ranks], None] for key, v in enumerate(samples)
    }


def test_infinities_are_replaced_with_median_after_null_imputation(spark):
    df = create_wide_df(spark, {"v": [1.0, 2.0, 4.0, INF, None]})
    fill = two_step_fill(column_medians(df, ["v"])["v"])
    assert [row.v for row in apply_fills(df, {"v": fill}).collect()] == [
        1,
        2,
        4,
        2.5,
        3,
    ]


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_imputation_matches_two_pass_reference(spark):
    rng = np.random.default_rng(1)
    pool = [np.nan, INF, -INF, 1.0, 2.0, 4.0, 8.0]
    columns = {
        f"c{i}": rng.choice(pool, 8, p=rng.dirichlet([0.5] * 7)) for i in range(150)
    }
    columns |= {
        "blank": np.full(8, np.nan),
        "opposed": np.array([INF, -INF] + [np.nan] * 6),
    }
    df = create_wide_df(spark, columns)
    fills = {
        name: two_step_fill(medians)
        for name, medians in column_medians(df, list(columns)).items()
    }
    actual = apply_fills(df, fills).toArrow()
    for name, values in columns.items():
        nan_imputed = np.where(np.isnan(values), np.nanmedian(values), values)
        expected = np.where(
            np.isfinite(nan_imputed),
            nan_imputed,
            np.median(nan_imputed[np.isfinite(nan_imputed)]),
        )
        np.testing.assert_array_equal(actual[name].to_numpy(), expected, str(values))


def test_correlation_handles_large_offsets_nulls_and_constants(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(2)
    base, noise = rng.integers(0, 10, (2, 300)).astype(float)
    with_nulls = [None] * 200 + list(noise[200:])
    columns = {
        "far": base + 1e15,
        "other": base + noise,
        "late": with_nulls,
        "flat_late": [5.0] * 200 + [0.1] * 100,
    }
    rows = pairwise_correlations(
        create_wide_df(spark, columns), list(columns)
    ).collect()
    actual = {
        (row.column_a, row.column_b): (row.pairs, row.correlation) for row in rows
    }
    assert actual["far", "other"] == (
        300,
        pytest.approx(np.corrcoef(base, base + noise)[0, 1], abs=1e-12),
    )
    assert actual["far", "late"] == (
        100,
        pytest.approx(np.corrcoef(base[200:], noise[200:])[0, 1], abs=1e-12),
    )
    assert actual["flat_late", "late"] == (100, None)
    assert actual["flat_late", "flat_late"] == (300, 1.0)
    assert all(actual[a, b] == actual[b, a] for a, b in actual)
