"""NumPy forward and backward passes for the layers that a task applies to a batch of windows.

A ``Step`` maps ``(weights, value)`` to its output and a backward function that propagates the gradient
from the output to the input. Both training and attribution rely on the backward function.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

NORM_EPSILON = 1e-3

Layers = dict[str, tuple[np.ndarray, np.ndarray]]


class Weights(NamedTuple):
    """Each layer's (kernel, bias) and, during training, their gradient accumulators."""

    layers: Layers
    gradients: Layers | None = None


Step = Callable[
    [Weights, np.ndarray], tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]
]


def sigmoid(value: np.ndarray) -> np.ndarray:
    """Compute a numerically stable sigmoid that stays accurate for probabilities very close to 0."""
    return np.exp(-np.logaddexp(0, -value))


def _fast_sigmoid(value: np.ndarray) -> np.ndarray:
    """Compute the sigmoid using tanh and in-place operations for speed."""
    gate = 0.5 * value
    np.tanh(gate, out=gate)
    gate *= 0.5
    gate += 0.5
    return gate


def chain(*steps: Step) -> Step:
    """Compose the steps sequentially."""

    def forward(weights, value):
        backward_fns = []
        for step in steps:
            value, backward_fn = step(weights, value)
            backward_fns.append(backward_fn)

        def backward(grad):
            for backward_fn in reversed(backward_fns):
                grad = None if grad is None else backward_fn(grad)
            return grad

        return value, backward

    return forward


def residual(*steps: Step) -> Step:
    """Wrap the steps in a residual connection, adding their output to their input."""
    branch = chain(*steps)

    def forward(weights, value):
        branch_output, backward = branch(weights, value)
        return value + branch_output, lambda grad: grad + backward(grad)

    return forward


def linear(name: str, first: bool = False, order: str = "C") -> Step:
    """Apply linear layer ``name`` to the last axis, producing output in the given memory ``order``.

    During training, backpropagation stops at the ``first`` layer. With stacked kernels and biases,
    the batch is split evenly and each pair is applied to its own slice.
    """

    def forward(weights, value):
        kernel, bias = weights.layers[name]
        inputs = value.reshape(*kernel.shape[:-2], -1, value.shape[-1])

        def backward(grad):
            grad = grad.reshape(*inputs.shape[:-1], -1)
            if weights.gradients is not None:
                kernel_grad, bias_grad = weights.gradients[name]
                kernel_grad += inputs.mT @ grad
                bias_grad += np.ones(inputs.shape[-2], grad.dtype) @ grad
                if first:
                    return None
            return np.matmul(grad, kernel.mT, order=order).reshape(value.shape)

        output = np.matmul(inputs, kernel, order=order)
        output += bias[..., None, :]
        return output.reshape(*value.shape[:-1], bias.shape[-1]), backward

    return forward


def rescale(name: str) -> Step:
    """Scale and shift each feature, like ``linear`` with a kernel that stays diagonal during training."""

    def forward(weights, value):
        kernel, bias = weights.layers[name]
        scale = kernel.diagonal().copy()

        def backward(grad):
            if weights.gradients is not None:
                kernel_grad, bias_grad = weights.gradients[name]
                kernel_grad += np.diag((value * grad).reshape(-1, len(bias)).sum(0))
                bias_grad += grad.reshape(-1, len(bias)).sum(0)
            return grad * scale

        return value * scale + bias, backward

    return forward


def relu(weights, value):
    """Clamp negative values to 0."""
    return np.maximum(value, 0), lambda grad: grad * (value > 0)


def flatten(weights, windows):
    """Flatten each window's time steps into a single vector."""
    return windows.reshape(len(windows), -1), lambda grad: grad.reshape(windows.shape)


def transpose(weights, windows):
    """Swap the time and feature axes of each window."""
    return windows.swapaxes(1, 2).copy(), lambda grad: grad.swapaxes(1, 2).copy()


def time_mean(weights, windows):
    """Average each feature over the time steps."""
    steps = windows.shape[1]
    return np.einsum("wsf->wf", windows) / steps, lambda grad: np.repeat(
        grad[:, None] / steps, steps, axis=1
    )


def layer_norm(weights, value):
    """Normalise the last axis to zero mean and unit variance."""

    def mean(x):
        return np.einsum("...f->...", x)[..., None] / x.shape[-1]

    centred = value - mean(value)
    inv_std = 1 / np.sqrt(mean(centred * centred) + NORM_EPSILON)
    normalised = centred * inv_std
    return (
        normalised,
        lambda grad: (grad - mean(grad) - normalised * mean(grad * normalised))
        * inv_std,
    )


def with_adjacent_steps(weights, windows):
    """Concatenate each time step with the previous and next one, zero-padding both ends."""
    batch_size, steps, num_features = windows.shape
    patches = np.zeros((batch_size, steps, 3, num_features), windows.dtype)
    patches[:, 1:, 0], patches[:, :, 1], patches[:, :-1, 2] = (
        windows[:, :-1],
        windows,
        windows[:, 1:],
    )

    def backward(grad):
        grad = grad.reshape(patches.shape)
        input_grad = grad[:, :, 1].copy()
        input_grad[:, :-1] += grad[:, 1:, 0]
        input_grad[:, 1:] += grad[:, :-1, 2]
        return input_grad

    return patches.reshape(batch_size, steps, -1), backward


# Column-major order keeps each gate's units contiguous, which speeds up the per-gate operations.
_from_input = linear("input", first=True, order="F")
_from_state = linear("state", order="F")


def _from_initial_state(weights, state):
    """Shortcut ``_from_state`` for the zero initial state, where only the bias applies and backpropagation ends."""
    _, bias = weights.layers["state"]

    def backward(grad):
        if weights.gradients is not None:
            _, bias_grad = weights.gradients["state"]
            bias_grad += np.ones(len(grad), grad.dtype) @ grad
        return state

    return (
        np.full((len(state), len(bias)), bias, np.result_type(state, bias), order="F"),
        backward,
    )


def _split_gates(units: np.ndarray, num_gates: int) -> list[np.ndarray]:
    """Split like ``np.hsplit`` but without its validation, which costs more than computing a small batch."""
    width = units.shape[1] // num_gates
    return [
        units[:, start : start + width] for start in range(0, num_gates * width, width)
    ]


def _zero_state(weights: Weights, windows: np.ndarray) -> np.ndarray:
    kernel, _ = weights.layers["state"]
    return np.zeros((len(windows), len(kernel)), windows.dtype, order="F")


def _stack_step_gradients(grads: list) -> np.ndarray | None:
    return None if grads[0] is None else np.stack(grads[::-1], axis=1)


def lstm(weights, windows):
    """Run an LSTM over the time steps and output the final hidden state (Hochreiter and Schmidhuber, 1997).

    ``i``, ``f`` and ``o`` are the input, forget and output gates, and ``g`` is the candidate cell state.
    """
    state = cell = _zero_state(weights, windows)
    cache = []
    for step in windows.swapaxes(0, 1):
        from_state = _from_state if cache else _from_initial_state
        (x_proj, input_backward), (h_proj, state_backward) = _from_input(
            weights, step
        ), from_state(weights, state)
        i, f, g, o = _split_gates(x_proj + h_proj, 4)
        i, f, g, o = _fast_sigmoid(i), _fast_sigmoid(f), np.tanh(g), _fast_sigmoid(o)
        gated_cell, gated_input = f * cell, i * g
        cell = gated_cell + gated_input
        cell_tanh = np.tanh(cell)
        state = o * cell_tanh
        cache.append(
            (
                input_backward,
                state_backward,
                i,
                f,
                g,
                o,
                gated_cell,
                gated_input,
                cell_tanh,
                state,
            )
        )

    def backward(grad):
        cell_grad, step_grads = 0, []
        for (
            input_backward,
            state_backward,
            i,
            f,
            g,
            o,
            gated_cell,
            gated_input,
            cell_tanh,
            state,
        ) in reversed(cache):
            cell_grad = cell_grad + grad * (o - state * cell_tanh)
            gate_grads = np.hstack(
                [
                    cell_grad * gated_input * (1 - i),
                    cell_grad * gated_cell * (1 - f),
                    cell_grad * (i - gated_input * g),
                    grad * state * (1 - o),
                ]
            )
            step_grads.append(input_backward(gate_grads))
            grad = state_backward(gate_grads)
            cell_grad = cell_grad * f
        return _stack_step_gradients(step_grads)

    return state, backward


def gru(weights, windows):
    """Run a GRU over the time steps and output the final hidden state (Cho et al., 2014)."""
    state = _zero_state(weights, windows)
    cache = []
    for step in windows.swapaxes(0, 1):
        from_state = _from_state if cache else _from_initial_state
        (x_proj, input_backward), (h_proj, state_backward) = _from_input(
            weights, step
        ), from_state(weights, state)
        x_proj = _split_gates(x_proj, 3)
        h_proj = _split_gates(h_proj, 3)
        update_gate, reset_gate = _fast_sigmoid(x_proj[0] + h_proj[0]), _fast_sigmoid(
            x_proj[1] + h_proj[1]
        )
        gated_h = reset_gate * h_proj[2]
        candidate = np.tanh(x_proj[2] + gated_h)
        gated_delta = update_gate * (state - candidate)
        state = candidate + gated_delta
        cache.append(
            (
                input_backward,
                state_backward,
                update_gate,
                reset_gate,
                gated_h,
                candidate,
                gated_delta,
            )
        )

    def backward(grad):
        step_grads = []
        for (
            input_backward,
            state_backward,
            update_gate,
            reset_gate,
            gated_h,
            candidate,
            gated_delta,
        ) in reversed(cache):
            candidate_grad = grad * (1 - update_gate)
            pre_tanh_grad = candidate_grad * (1 - candidate * candidate)
            gate_grads = [
                candidate_grad * gated_delta,
                pre_tanh_grad * gated_h * (1 - reset_gate),
            ]
            step_grads.append(input_backward(np.hstack([*gate_grads, pre_tanh_grad])))
            grad = grad * update_gate + state_backward(
                np.hstack([*gate_grads, pre_tanh_grad * reset_gate])
            )
        return _stack_step_gradients(step_grads)

    return state, backward
