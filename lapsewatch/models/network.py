"""The seven window classifier architectures, and ``Network``, which pairs an architecture with its weights."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from lapsewatch.models.layers import (
    Layers,
    Weights,
    chain,
    flatten,
    gru,
    linear,
    lstm,
    layer_norm,
    relu,
    rescale,
    residual,
    sigmoid,
    time_mean,
    transpose,
    with_adjacent_steps,
)

NETWORK_KINDS = ("mixer", "lstm", "gru", "conv", "dense", "pooled")
MODEL_KINDS = ("logistic", *NETWORK_KINDS)

# Layer widths.
HIDDEN_UNITS = 64
DENSE_UNITS = 128
HEAD_UNITS = 32
DENSE_LAYERS = tuple(f"h{depth}" for depth in range(1, 9))

# An optional layer that shifts and scales each feature, before the first trainable layer.
SCALE_LAYER = "scale"

# Feature values of this magnitude saturate any score but are far from overflowing in the forward pass.
SATURATION_LIMIT = 1e100

_HEAD = chain(linear("head"), relu, linear("out"))
LOGITS = {
    "logistic": chain(flatten, linear("out", first=True)),
    "dense": chain(
        flatten,
        *(chain(linear(name, first=name == "h1"), relu) for name in DENSE_LAYERS),
        _HEAD,
    ),
    "pooled": chain(time_mean, linear("linear", first=True), _HEAD),
    "mixer": chain(
        chain(transpose, linear("time", first=True), relu, transpose),
        residual(linear("up"), relu, linear("down")),
        chain(layer_norm, time_mean, rescale("norm")),
        _HEAD,
    ),
    "conv": chain(
        with_adjacent_steps, linear("filters", first=True), relu, time_mean, _HEAD
    ),
    "lstm": chain(lstm, _HEAD),
    "gru": chain(gru, _HEAD),
}


def kernel_shapes(kind: str, steps: int, width: int) -> dict[str, tuple[int, int]]:
    """Return each trainable layer's (inputs, outputs) shape for windows of ``steps`` by ``width``."""
    if kind == "logistic":
        return {"out": (steps * width, 1)}
    hidden = HIDDEN_UNITS
    dense = dict.fromkeys(DENSE_LAYERS, (DENSE_UNITS, DENSE_UNITS)) | {
        "h1": (steps * width, DENSE_UNITS)
    }
    mixer = {
        "time": (steps, steps),
        "up": (width, hidden),
        "down": (hidden, width),
        "norm": (width, width),
    }
    backbone, backbone_outputs = {
        "dense": (dense, DENSE_UNITS),
        "pooled": ({"linear": (width, width)}, width),
        "mixer": (mixer, width),
        "conv": ({"filters": (3 * width, hidden)}, hidden),
        "lstm": ({"input": (width, 4 * hidden), "state": (hidden, 4 * hidden)}, hidden),
        "gru": ({"input": (width, 3 * hidden), "state": (hidden, 3 * hidden)}, hidden),
    }[kind]
    return backbone | {"head": (backbone_outputs, HEAD_UNITS), "out": (HEAD_UNITS, 1)}


def init_layers(kind: str, steps: int, width: int, seed: int) -> Layers:
    """Initialise Glorot-uniform kernels and zero biases. The normalisation layer starts as the identity."""
    rng = np.random.default_rng(seed)
    layers = {}
    for name, shape in kernel_shapes(kind, steps, width).items():
        limit = np.sqrt(6 / sum(shape))
        kernel = np.eye(width) if name == "norm" else rng.uniform(-limit, limit, shape)
        layers[name] = (kernel, np.zeros(shape[1]))
    return layers


@dataclass(frozen=True)
class Network:
    """A classifier for windows containing ``steps`` records of the named ``features``."""

    kind: str
    layers: Layers
    features: tuple[str, ...]
    steps: int

    @property
    def shape(self) -> tuple[int, int]:
        return self.steps, len(self.features)

    def in_single_precision(self) -> Self:
        """Return a float32 copy, which runs twice as fast on float32 windows."""
        return replace(
            self,
            layers={
                name: tuple(map(np.float32, layer))
                for name, layer in self.layers.items()
            },
        )

    def logits(self, windows: np.ndarray) -> tuple[np.ndarray, Callable]:
        """Return a column vector with one logit per window, and the backward function for input gradients."""
        scaling = [rescale(SCALE_LAYER)] if SCALE_LAYER in self.layers else []
        return chain(*scaling, LOGITS[self.kind])(Weights(self.layers), windows)

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's churn probability. Windows that could overflow are first scaled down uniformly."""
        if np.abs(windows).max(initial=0) > np.float64(SATURATION_LIMIT):
            windows = windows / np.maximum(
                np.abs(windows).max((1, 2), keepdims=True) / SATURATION_LIMIT, 1
            )
        return sigmoid(self.logits(windows)[0][:, 0])
