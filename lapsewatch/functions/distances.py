"""NumPy helpers for distances between bounded sets of vectors within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 128
DISTANCE_BATCH_SIZE = 1_024
GROUPS_PER_NEIGHBOUR = 16

# Conservative bound on the relative error of a squared distance computed from dot products.
_DOT_PRODUCT_ERROR = 1e-11


class NeighbourMatches(NamedTuple):
    """Nearest-neighbour results, one entry per match, sorted by query row and then by distance."""

    rows: np.ndarray
    neighbour_ids: np.ndarray
    distances: np.ndarray

    @property
    def ranks(self) -> np.ndarray:
        """The 1-based rank of each match for its query point."""
        return np.arange(1, len(self.rows) + 1) - np.searchsorted(self.rows, self.rows)


def pack_vectors(vectors: pa.Array) -> pa.Array:
    """Serialise vectors to bytes for fast shuffles and comparisons. Adding 0 normalises -0.0 to 0.0."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1) + 0.0
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def find_reachable_pivots(
    points: pa.Table, pivots: pa.Table, radii: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point, pivot) row indices for each point's nearest pivot and any others in range.

    A pivot is in range if its Voronoi cell may intersect the point's search radius. The cell lies
    beyond the hyperplane midway between that pivot and the point's nearest pivot, so the distance
    to the hyperplane is a lower bound on the distance to anything in the cell.
    """
    pivot_vectors = _unpack_vectors(pivots)
    pivot_sq_distances = [
        sq_distances + _distance_error_bound(sq_norms, sq_distances)
        for _, sq_norms, sq_distances in _squared_distances(
            pivot_vectors, pivot_vectors
        )
    ]
    pivot_distances = np.sqrt(np.vstack(pivot_sq_distances))
    is_reachable = np.zeros((len(points), len(pivots)), bool)
    for block, sq_norms, sq_distances in _squared_distances(
        _unpack_vectors(points), pivot_vectors
    ):
        nearest = np.nan_to_num(sq_distances, nan=np.inf).argmin(1)
        nearest_indices = np.arange(len(nearest)), nearest
        if radii is not None:
            margin = (
                sq_distances
                - sq_distances[nearest_indices][:, None]
                - 2 * _distance_error_bound(sq_norms, sq_distances)
            )
            is_reachable[block] = ~(
                margin > 2 * radii[block, None] * pivot_distances[nearest]
            )
        is_reachable[block][nearest_indices] = True
    return is_reachable.nonzero()


def find_nearest_members(
    points: pa.Table, members: pa.Table, k: int, resolution: float
) -> NeighbourMatches:
    """Find each point's ``k`` nearest members within its ``radius``, excluding the point itself.

    Candidates are selected by approximate distance, then sorted by exact distance rounded to a
    multiple of ``resolution``, with ties broken by id.
    """
    vectors = _unpack_vectors(points)
    member_vectors = _unpack_vectors(members)
    radii = points["radius"].to_numpy()
    candidates = []
    group_starts = np.arange(
        0, len(members), max(1, len(members) // (GROUPS_PER_NEIGHBOUR * (k + 1)))
    )
    for block, sq_norms, sq_distances in _squared_distances(vectors, member_vectors):
        search_radii = radii[block, None]
        if len(members) > k:
            # The minima of k + 1 groups cover at least k neighbours, even if one is the point itself.
            sq_upper_bound = np.partition(
                np.minimum.reduceat(sq_distances, group_starts, axis=1), k, axis=1
            )[:, [k]]
            search_radii = np.fmin(
                search_radii,
                np.sqrt(
                    sq_upper_bound + _distance_error_bound(sq_norms, sq_upper_bound)
                )
                + resolution,
            )
        out_of_range = sq_distances > search_radii**2 + _distance_error_bound(
            sq_norms, search_radii**2
        )
        candidates.append(np.flatnonzero(~out_of_range) + block.start * len(members))
    rows, columns = np.divmod(np.concatenate(candidates), len(members))

    batches = np.array_split(np.arange(len(rows)), len(rows) // DISTANCE_BATCH_SIZE + 1)
    distances = np.concatenate(
        [
            np.linalg.norm(
                vectors[rows[batch]] - member_vectors[columns[batch]], axis=1
            )
            for batch in batches
        ]
    )
    ids = members["id"].to_numpy()[columns]
    order = np.lexsort((ids, np.rint(distances / resolution), rows))
    order = order[ids[order] != points["id"].to_numpy()[rows[order]]]
    matches = NeighbourMatches(rows[order], ids[order], distances[order])
    return NeighbourMatches(*(column[matches.ranks <= k] for column in matches))


def _unpack_vectors(points: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(points["vector"].to_pylist()), np.float64).reshape(
        len(points), -1
    )


def _squared_distances(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice, centred squared norms and approximate squared distances for each query block."""
    centre = np.median(targets[:15], axis=0)
    targets = targets - centre
    target_sq_norms = np.einsum("ij,ij->i", targets, targets)
    for start in range(0, len(queries), BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        centred = queries[block] - centre
        sq_norms = np.einsum("ij,ij->i", centred, centred)[:, None]
        sq_distances = (-2 * centred) @ targets.T
        sq_distances += target_sq_norms
        sq_distances += sq_norms
        yield block, sq_norms, sq_distances


def _distance_error_bound(sq_norms: np.ndarray, sq_distances: np.ndarray) -> np.ndarray:
    """Return the error bound on approximate squared distances, given the points' squared norms."""
    return _DOT_PRODUCT_ERROR * (sq_norms + np.abs(sq_distances))
