"""A k-nearest-neighbour self-join that compares each point with nearby cells only.

The exact search follows the Voronoi partitioning of Lu et al. (2012), applied level by level:

1. Points are recursively assigned to their nearest random pivot until every cell is small.
2. Each point's neighbours within its home cell determine its search radius.
3. Only the other cells within that radius are probed, and the top k candidates are kept.

On unclustered data a radius overlaps most cells. The approximate search therefore skips the
probing, and repeats the first two steps with a fixed number of independent partitionings instead.
It measures recall on a sample, and adds partitionings only if recall is below the target.

The pivots stay in DataFrames, and a task processes one cell and a bounded shard of its query
points, so only the number of tasks grows with the input.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    rint,
    row_number,
    sequence,
)

from lapsewatch.functions import sql
from lapsewatch.functions.distances import (
    find_nearest_members,
    pack_vectors,
    find_reachable_pivots,
)
from lapsewatch.functions.draws import random_index, random_long, random_fraction
from lapsewatch.runtime import (
    broadcast_if_small,
    checkpoint_table,
    create_local_dataframe,
    get_shuffle_partitions,
)

logger = logging.getLogger(__name__)

NEIGHBOURS = 3

# Measured on ``RECALL_SAMPLE`` points, this leaves room for sampling error above a true recall of 90%.
APPROXIMATE_RECALL = 0.92
RECALL_SAMPLE = 1_000

# Partitionings added per round. If recall is still too low after the last round, fall back to exact search.
PARTITIONS_PER_ROUND = (2, 10, 16, 32, 64)

# A cell id encodes its path from the root, one byte per pivot. Each partitioning has its own root.
MAX_PIVOTS = 255
MAX_LEVELS = 7

_POINTS_SCHEMA = (
    "id bigint, vector binary, copy int, home bigint, radius double, cell bigint"
)
_MATCHES_SCHEMA = (
    "id bigint, found array<struct<neighbour_id: bigint, distance: double>>"
)
_POINTS_WITH_MATCHES_SCHEMA = _MATCHES_SCHEMA + _POINTS_SCHEMA.removeprefix("id bigint")


class CellSizes(NamedTuple):
    """Target cell size (``typical``), split threshold (``largest``) and query points per shard (``visitors``)."""

    typical: int = 1_000
    largest: int = 10_000
    visitors: int = 2_000


class _SplitLevel(NamedTuple):
    """The cells split at one level and the pivots used to split them."""

    cells: DataFrame
    pivots: DataFrame


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds each point's ``k`` nearest neighbours by Euclidean distance at ``decimals`` places, breaking ties by id.

    Attributes:
        recall: 1 for exact search, or the minimum fraction of returned neighbours that must be true
            neighbours. Inputs of up to ``sizes.largest`` points fit in one cell, so their result is always exact.
    """

    k: int = NEIGHBOURS
    recall: float = 1.0
    decimals: int = 6
    sizes: CellSizes = CellSizes()

    @property
    def unit(self) -> float:
        return 10.0**-self.decimals

    def among_windows(self, windows: DataFrame, num_windows: int) -> DataFrame:
        """Run ``among_points`` on each window's flattened, unscaled values, keyed by ``window_id``."""
        points = windows.select(
            col("window_id").alias("id"), flatten("x").alias("vector")
        )
        return self.among_points(points, num_windows).withColumnRenamed(
            "id", "window_id"
        )

    def among_points(self, points: DataFrame, num_points: int) -> DataFrame:
        """Return rows of ``id``, 1-based ``neighbour_rank``, ``neighbour_id`` and ``distance``.

        Args:
            points: A unique bigint ``id`` and a ``vector`` of finite doubles, all of the same length.
            num_points: The number of points.
        """
        packed = checkpoint_table(
            points.select(
                "id", arrow_udf(pack_vectors, "binary")("vector").alias("vector")
            )
        )

        # Ties are broken by lowest id, so only the first k + 1 copies of a vector can be returned as neighbours.
        copy_number = row_number().over(Window.partitionBy("vector").orderBy("id"))
        first_copies = packed.withColumn("copy", copy_number).filter(
            col("copy") <= self.k + 1
        )
        members = checkpoint_table(
            first_copies.selectExpr(
                "*", "0L AS home", f"{sql.INFINITY} AS radius", "0L AS cell"
            )
        )
        search = (
            self._approximate
            if self.recall < 1 and num_points > self.sizes.largest
            else self._exact
        )
        return _expand_duplicate_vectors(
            search(members, num_points),
            packed,
            members.filter(col("copy") == self.k + 1),
        )

    def _exact(
        self, members: DataFrame, num_points: int, sample_fraction: float = 1.0
    ) -> DataFrame:
        """Find the exact neighbours of a random ``sample_fraction`` of the members."""
        root = _build_root_cells(members, [0], num_points)
        members, cell_counts, levels = self._partition(
            members, root, self.sizes.typical
        )
        queries = members.filter(random_fraction("recall", "id") < sample_fraction)
        home_matches = self._meet(
            queries,
            members,
            cell_counts,
            self._search_at_home,
            _POINTS_WITH_MATCHES_SCHEMA,
        )
        if not levels:
            return self._nearest(home_matches)
        home_matches = checkpoint_table(home_matches)
        probes, cell_counts = self._visits(home_matches, root, levels)
        probe_matches = self._meet(
            probes, members, cell_counts, self._search, _MATCHES_SCHEMA
        )
        return self._nearest(home_matches.select("id", "found").union(probe_matches))

    def _approximate(self, members: DataFrame, num_points: int) -> DataFrame:
        """Search home cells only, adding random partitionings until the target recall is reached."""
        ground_truth = (
            self._exact(members, num_points, RECALL_SAMPLE / num_points)
            .groupBy("id")
            .agg(F.max("distance").alias("bound"))
        )
        ground_truth = broadcast_if_small(ground_truth)
        expected_count = self.k * members.count()
        candidates = create_local_dataframe(members.sparkSession, [], _MATCHES_SCHEMA)
        first_root = 1
        for num_partitionings in PARTITIONS_PER_ROUND:
            roots = range(first_root, first_root + num_partitionings)
            first_root = first_root + num_partitionings
            replicas = members.withColumn(
                "cell", explode(lit(list(roots)).cast("array<bigint>"))
            )
            replicas, _, _ = self._partition(
                replicas,
                _build_root_cells(members, roots, num_points),
                self.sizes.largest // 3,
            )
            cells = replicas.repartition(
                get_shuffle_partitions(members.sparkSession), "cell"
            ).groupBy("cell")
            candidates = candidates.union(
                checkpoint_table(
                    cells.applyInArrow(
                        lambda cell: self._search(cell, cell), _MATCHES_SCHEMA
                    )
                )
            )
            neighbours = checkpoint_table(self._nearest(candidates))
            is_hit = (col("distance") <= col("bound") + self.unit).cast("int")
            match_count, recall = (
                neighbours.join(ground_truth, "id", "left")
                .select(count("*"), avg(is_hit))
                .first()
            )
            logger.info("%d partitions give a recall of %s", first_root - 1, recall)
            if recall is None or expected_count <= self.k * self.k:
                break
            if match_count == expected_count and recall >= self.recall:
                return neighbours
        return self._exact(members, num_points)

    def _nearest(self, candidates: DataFrame) -> DataFrame:
        """Return the ``k`` nearest distinct candidates for each point."""
        distance_window = Window.partitionBy("id").orderBy(
            rint(col("distance") / self.unit), "neighbour_id"
        )
        return (
            candidates.select("id", inline("found"))
            .select(
                "id",
                dense_rank().over(distance_window).alias("neighbour_rank"),
                "neighbour_id",
                "distance",
            )
            .filter(col("neighbour_rank") <= self.k)
            .distinct()
        )

    def _partition(
        self, points: DataFrame, cell_counts: DataFrame, target_size: int
    ) -> tuple[DataFrame, DataFrame, list[_SplitLevel]]:
        """Recursively split oversized cells. Return the points, the cell counts and the split levels."""
        levels = []
        for depth in range(MAX_LEVELS):
            oversized = cell_counts.filter(col("count") > self.sizes.largest)
            if oversized.isEmpty():
                break
            random_order = Window.partitionBy("cell").orderBy(
                random_long(f"pivots {depth}", "cell", "id")
            )
            num_pivots = greatest(ceil(col("count") / target_size), lit(self.k + 1))
            pivots = checkpoint_table(
                points.join(oversized, "cell")
                .withColumn("pivot", row_number().over(random_order))
                .filter((col("pivot") <= MAX_PIVOTS) & (col("pivot") <= num_pivots))
                .select("cell", "id", "vector", "pivot")
            )
            routed = checkpoint_table(
                self._meet(
                    points, pivots, oversized, _route_to_child_cells, _POINTS_SCHEMA
                )
            )
            points = (
                routed.unionByName(points.join(oversized, "cell", "left_anti"))
                if levels
                else routed
            )
            cell_counts = _count_points_per_cell(points)
            levels.append(_SplitLevel(oversized.select("cell"), pivots))
        return points, cell_counts, levels

    def _visits(
        self, home_matches: DataFrame, cell_counts: DataFrame, levels: list[_SplitLevel]
    ) -> tuple[DataFrame, DataFrame]:
        """Return a probe per point and non-home cell that could hold a closer neighbour, plus counts per cell."""
        kth_distance = f"get(found, {self.k - 1}).distance"
        # ``home`` still holds the root id, so swapping it with ``cell`` starts the traversal at the root.
        probes = home_matches.selectExpr(
            "id",
            "vector",
            "copy",
            "cell AS home",
            f"coalesce({kth_distance} + {sql.double_literal(self.unit)}, radius) AS radius",
            "home AS cell",
        )
        for cells, pivots in levels:
            routed = self._meet(
                probes.join(cells, "cell", "left_semi"),
                pivots,
                cell_counts,
                self._explore,
                _POINTS_SCHEMA,
            )
            leaf_probes = probes.join(cells, "cell", "left_anti")
            probes = checkpoint_table(routed.filter("cell <> home")).unionByName(
                leaf_probes
            )
            cell_counts = _count_points_per_cell(probes)
        return probes, cell_counts

    def _meet(
        self,
        queries: DataFrame,
        references: DataFrame,
        cell_counts: DataFrame,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        """Cogroup query and reference points for each cell in ``cell_counts`` and apply ``func``, salting hot cells."""

        def process_cogroup(
            query_batch: pa.Table, reference_batch: pa.Table
        ) -> pa.Table:
            if not len(query_batch) or not len(reference_batch):
                return pa.table({})
            # Sort by id so that floating-point rounding breaks ties between pivots deterministically.
            return func(
                query_batch.drop_columns("shard").sort_by("id"), reference_batch
            )

        num_shards = ceil(col("count") / self.sizes.visitors)
        sides = [
            queries.join(cell_counts, "cell").withColumn(
                "shard", random_index("shard", num_shards, "id")
            ),
            references.join(cell_counts, "cell").withColumn(
                "shard", explode(sequence(lit(0), num_shards - 1))
            ),
        ]
        # These partitions are small but CPU-heavy, so adaptive query execution must not coalesce them.
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        left, right = (
            side.toDF(*side.columns)
            .drop("count")
            .repartition(num_partitions, "cell", "shard")
            .groupBy("cell", "shard")
            for side in sides
        )
        return left.cogroup(right).applyInArrow(process_cogroup, schema)

    def _search(self, points: pa.Table, members: pa.Table) -> pa.Table:
        matches = find_nearest_members(points, members, self.k, self.unit)
        entries = pa.StructArray.from_arrays(
            [matches.neighbour_ids, matches.distances], ["neighbour_id", "distance"]
        )
        offsets = np.searchsorted(matches.rows, np.arange(len(points) + 1)).astype(
            np.int32
        )
        return pa.table(
            {"id": points["id"], "found": pa.ListArray.from_arrays(offsets, entries)}
        )

    def _search_at_home(self, points: pa.Table, members: pa.Table) -> pa.Table:
        return points.append_column("found", self._search(points, members)["found"])

    def _explore(self, points: pa.Table, pivots: pa.Table) -> pa.Table:
        """Route points to child cells. Pivots are data points too, so the k-th nearest tightens the radius."""
        matches = find_nearest_members(points, pivots, self.k, self.unit)
        radii = points["radius"].to_numpy().copy()
        is_kth = matches.ranks == self.k
        np.fmin.at(radii, matches.rows[is_kth], matches.distances[is_kth] + self.unit)
        points = points.drop_columns("radius").append_column("radius", pa.array(radii))
        return _route_to_child_cells(points, pivots, radii)


def _build_root_cells(
    points: DataFrame, cells: Iterable[int], num_points: int
) -> DataFrame:
    return broadcast(
        create_local_dataframe(
            points.sparkSession,
            [(cell, num_points) for cell in cells],
            "cell bigint, count bigint",
        )
    )


def _count_points_per_cell(points: DataFrame) -> DataFrame:
    return broadcast_if_small(points.groupBy("cell").count())


def _route_to_child_cells(
    points: pa.Table, pivots: pa.Table, radii: np.ndarray | None = None
) -> pa.Table:
    """Assign each point to its nearest pivot's cell and to every other cell within its search radius."""
    pivots = pivots.sort_by("pivot")
    row_indices, pivot_indices = find_reachable_pivots(points, pivots, radii)
    child_cells = (
        pivots["cell"].to_numpy() * (MAX_PIVOTS + 1) + pivots["pivot"].to_numpy()
    )
    return (
        points.drop_columns("cell")
        .take(row_indices)
        .append_column("cell", pa.array(child_cells[pivot_indices]))
    )


def _expand_duplicate_vectors(
    neighbours: DataFrame, points: DataFrame, last_copies: DataFrame
) -> DataFrame:
    """Add rows for duplicate vectors excluded from the search, reusing the last searched copy's neighbours."""
    if last_copies.isEmpty():
        return neighbours
    neighbours = checkpoint_table(neighbours)
    last_copy_neighbours = (
        last_copies.select("id", "vector")
        .join(neighbours, "id")
        .withColumnRenamed("id", "last_id")
    )
    duplicate_neighbours = points.join(
        broadcast_if_small(last_copy_neighbours), "vector"
    ).filter("id > last_id")
    return neighbours.union(duplicate_neighbours.select(neighbours.columns))
