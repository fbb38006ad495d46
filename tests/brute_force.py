"""Brute-force reference implementations for computations that cannot be verified with SQL."""

import csv
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_report(report_dir: Path) -> list[dict]:
    """Read the rows of all CSV files in ``report_dir``, keeping values as strings."""
    return [
        row
        for part_file in sorted(report_dir.glob("*.csv"))
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def is_valid_window(x) -> bool:
    has_valid_shape = (
        x is not None
        and len(x) == 6
        and all(step is not None and len(step) == 8 for step in x)
    )
    return has_valid_shape and bool(np.isfinite(np.array(x, float)).all())


def windows(data_dir: str, labels=None) -> dict[int, np.ndarray]:
    """Return valid windows keyed by ID, optionally filtered to the given ``labels``."""
    rows = [
        row
        for row in read_rows(data_dir, "window_samples")
        if labels is None or row["label"] in labels
    ]
    return {
        row["window_id"]: np.array(row["x"])
        for row in rows
        if is_valid_window(row["x"])
    }


def compute_roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def find_nearest_neighbors(
    points: dict[int, np.ndarray], k: int = 3
) -> dict[int, list[tuple[int, float]]]:
    """Return each point's ``k`` nearest neighbors as (ID, distance), sorted by distance to six decimals, then ID."""
    ids = np.array(list(points))
    matrix = np.array([point.ravel() for point in points.values()])
    neighbors = {}
    for point_id, point in zip(points, matrix):
        distances = np.sqrt(((matrix - point) ** 2).sum(1))
        nearest_indices = [
            idx
            for idx in np.lexsort((ids, distances.round(6)))[: k + 1]
            if ids[idx] != point_id
        ]
        neighbors[point_id] = [
            (int(ids[idx]), float(distances[idx])) for idx in nearest_indices[:k]
        ]
    return neighbors


def load_reference_scorer(data_dir: str, architecture: str):
    """Return a function that scores an array of windows with a plain NumPy forward pass."""
    rows = [
        row
        for row in read_rows(data_dir, "network_weights")
        if row["model"] == architecture
    ]
    layers = {
        row["layer"].split(".")[1]: (np.array(row["kernel"]), np.array(row["bias"]))
        for row in rows
    }

    def apply_layer(name, value):
        return value @ layers[name][0] + layers[name][1]

    def relu(value):
        return np.where(value > 0, value, 0)

    def sigmoid(value):
        return 1 / (1 + np.exp(-value.clip(-700, 700)))

    def encode(x):
        steps = [x[:, step] for step in range(6)]
        h = c = np.zeros((len(x), 64))
        if architecture == "dense":
            h = np.hstack(steps)
            for depth in range(1, 9):
                h = relu(apply_layer(f"h{depth}", h))
        elif architecture == "pooled":
            h = apply_layer("linear", sum(steps) / 6)
        elif architecture == "mixer":
            a = np.stack(
                [
                    relu(apply_layer("time", x[:, :, feature_idx]))
                    for feature_idx in range(8)
                ],
                axis=2,
            )
            u = a + apply_layer("down", relu(apply_layer("up", a)))
            h = apply_layer(
                "norm",
                (u - u.mean(2, keepdims=True))
                / np.sqrt(u.var(2, keepdims=True) + 0.001),
            ).mean(1)
        elif architecture == "conv":
            padded = [0 * steps[0], *steps, 0 * steps[0]]
            h = (
                sum(
                    relu(apply_layer("filters", np.hstack(padded[start : start + 3])))
                    for start in range(6)
                )
                / 6
            )
        elif architecture == "lstm":
            for step in steps:
                i, f, g, o = np.hsplit(
                    apply_layer("input", step) + apply_layer("state", h), 4
                )
                c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
                h = sigmoid(o) * np.tanh(c)
        else:
            for step in steps:
                (a1, a2, a3), (b1, b2, b3) = np.hsplit(
                    apply_layer("input", step), 3
                ), np.hsplit(apply_layer("state", h), 3)
                z = sigmoid(a1 + b1)
                h = z * h + (1 - z) * np.tanh(a3 + sigmoid(a2 + b2) * b3)
        return relu(apply_layer("head", h))

    return lambda x: sigmoid(
        apply_layer(
            "out", x.reshape(len(x), 48) if architecture == "logistic" else encode(x)
        )
    )[:, 0]
