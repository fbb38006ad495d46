"""Tests for stratified splits, nearest-neighbour search and synthetic oversampling."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapsewatch.operators.neighbours import (
    APPROXIMATE_RECALL,
    CellSizes,
    NeighbourSearch,
)
from lapsewatch.operators.rebalancing import RebalancingConfig
from lapsewatch.operators.splits import LabelCounts, stratified_holdout
from lapsewatch.runtime import create_local_dataframe
from lapsewatch.sources.tables import read_table
from tests import brute_force


def search(spark, points: dict, **options) -> dict[int, list[tuple[int, float]]]:
    vectors = [(key, point.ravel()) for key, point in points.items()]
    df = create_local_dataframe(spark, vectors, "id bigint, vector array<double>")
    neighbours = {}
    for row in (
        NeighbourSearch(**options)
        .among_points(df, len(points))
        .orderBy("neighbour_rank")
        .collect()
    ):
        neighbours.setdefault(row.id, []).append((row.neighbour_id, row.distance))
    return neighbours


@pytest.mark.parametrize(
    ("rows", "expected"),
    [(0, (0, 0)), (1, (0, 1)), (2, (0, 1)), (30, (3, 3)), (40_001, (4_000, 4_001))],
)
def test_split_is_stratified_and_independent_of_partitioning(spark, rows, expected):
    samples_df = spark.range(rows).selectExpr(
        "id AS window_id", "int(1 - id % 2) AS label"
    )
    first, second = (
        stratified_holdout(df).side(df, "test").collect()
        for df in (samples_df, samples_df.repartition(5))
    )
    assert sorted(first) == sorted(second)
    assert (
        tuple(Counter(row.label for row in first)[label] for label in (0, 1))
        == expected
    )
    if rows > 1_000:
        assert np.histogram([row.window_id for row in first], 10)[0] == pytest.approx(
            [800] * 10, rel=0.15
        )


def test_neighbours_are_exact_across_cells_with_ties_and_duplicates(spark, as_if_large):
    rng = np.random.default_rng(0)
    vectors = [
        *rng.normal(size=(1_200, 4)),
        *rng.integers(0, 4, (500, 4)).astype(float),
        *np.full((800, 4), 2.0),
        *(1e6 + rng.normal(0, 1e-7, (30, 4))),
        np.array([1e12, 0, -0.0, 0]),
    ]
    points = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))
    actual = search(spark, points, sizes=CellSizes(6, 24, 24))
    expected = brute_force.find_nearest_neighbors(points)
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), rtol=1e-12
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3])
def test_small_class_returns_all_other_points_as_neighbours(spark, count):
    points = {key: np.array([key**2.0]) for key in range(count)}
    assert search(spark, points) == {
        key: knn
        for key, knn in brute_force.find_nearest_neighbors(points).items()
        if knn
    }


def test_approximate_search_meets_recall_target(spark, medium_dir):
    points = brute_force.windows(medium_dir)
    actual = search(
        spark, points, recall=APPROXIMATE_RECALL, sizes=CellSizes(32, 128, 128)
    )
    expected = brute_force.find_nearest_neighbors(points)
    assert all(
        len({neighbour_id for neighbour_id, _ in actual[key]} - {key}) == 3
        for key in points
    )
    hits = [
        distance <= expected[key][-1][1] + 1e-9
        for key in points
        for _, distance in actual[key]
    ]
    assert np.mean(hits) >= 0.9


def test_approximate_search_is_independent_of_row_order(spark):
    points = dict(enumerate(np.random.default_rng(0).integers(0, 3, (600, 12)) / 10))
    options = {"recall": APPROXIMATE_RECALL, "sizes": CellSizes(10, 200, 200)}
    assert search(spark, points, **options) == search(
        spark, dict(reversed(points.items())), **options
    )


@pytest.mark.parametrize(
    ("counts", "added"),
    [
        ((100, 10), (0, 30)),
        ((10, 100), (30, 0)),
        ((100, 3), (0, 0)),
        ((100, 41), (0, 0)),
        ((5, 0), (0, 0)),
    ],
)
def test_synthetic_window_counts(counts, added):
    assert RebalancingConfig().synthetic_counts(LabelCounts(*counts)) == added
    assert RebalancingConfig(minority_ratio=Fraction(0)).synthetic_counts(
        LabelCounts(*counts)
    ) == (0, 0)


def test_class_weights_after_oversampling():
    config = RebalancingConfig()
    assert config.class_weights(config.balanced_counts(LabelCounts(100, 10))) == {
        0: 0.7,
        1: 10.5,
    }
