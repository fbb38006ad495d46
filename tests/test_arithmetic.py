import numpy as np
import pyarrow as pa

from lapsewatch.functions.distances import find_nearest_members
from lapsewatch.models.network import Network, init_layers


def test_nearest_neighbours_are_exact_without_sorting_all_distances(monkeypatch):
    vectors = np.random.default_rng(1).integers(0, 4, (700, 5)).astype(float)
    widths = []
    partition = np.partition
    points = pa.table(
        {
            "id": range(700),
            "vector": [row.tobytes() for row in vectors],
            "radius": [np.inf] * 700,
        }
    )
    monkeypatch.setattr(
        np,
        "partition",
        lambda rows, k, axis: widths.append(rows.shape[1]) or partition(rows, k, axis),
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2) + np.diag(
        [np.inf] * 700
    )
    expected_ids = distances.argsort(1, kind="stable")[:, :3]
    np.testing.assert_array_equal(
        find_nearest_members(points, points, 3, 1e-6).neighbour_ids,
        expected_ids.ravel(),
    )
    assert max(widths) <= 70


def score_single_step(model_type: str, state_kernel: float) -> float:
    layers = init_layers(model_type, 1, 2, seed=1)
    layers["state"][0].fill(state_kernel)
    layers["state"][1].fill(0.3)
    return Network(model_type, layers, ("first", "second"), 1).scores(
        np.ones((1, 1, 2))
    )[0]


def test_gru_skips_matmul_for_zero_initial_state():
    assert score_single_step("gru", np.nan) == score_single_step("gru", 0)


def test_lstm_skips_matmul_for_zero_initial_state():
    assert score_single_step("lstm", np.nan) == score_single_step("lstm", 0)
