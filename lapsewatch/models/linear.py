"""An interpretable linear model, fitted to convergence by Newton's method with derivatives aggregated in Spark."""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lapsewatch.models.loss import SCORE_EPSILON, FocalLoss
from lapsewatch.models.scaling import cell_moments
from lapsewatch.models.shards import Block, ShardedDataset

GRADIENT_TOLERANCE = 1e-6
MAX_PASSES = 200


class LinearFit(NamedTuple):
    """A fitted linear model. Index 0 of each array is the intercept, followed by the features of each time step."""

    centre: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray
    objective: float


class _Derivatives(NamedTuple):
    objective: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_focal_logistic(
    windows_df: DataFrame,
    num_rows: int,
    shape: tuple[int, int],
    ridge: float = 1e-3,
    loss: FocalLoss = FocalLoss(),
) -> LinearFit:
    """Minimise the mean weighted focal loss plus ``ridge`` times the squared non-intercept coefficients.

    One pass over the data yields the objective, its gradient and its Hessian. Newton's method
    needs about ten such passes where gradient methods need hundreds.
    """
    num_terms = math.prod(shape) + 1
    penalty = np.insert(np.full(num_terms - 1, ridge), 0, 0)
    shards = ShardedDataset(windows_df, num_rows, shape, np.float64)
    centre, spread = cell_moments(shards)

    def evaluate(coefficients: np.ndarray) -> _Derivatives:
        block_fn = partial(
            _loss_sums,
            centre=centre,
            spread=spread,
            coefficients=coefficients,
            loss=loss,
        )
        means = shards.sum_over_blocks(
            block_fn, np.zeros(1 + num_terms + num_terms**2)
        ) / max(num_rows, 1)
        (mean_loss,), gradient, hessian = np.split(means, [1, 1 + num_terms])
        return _Derivatives(
            mean_loss + penalty @ coefficients**2,
            gradient + 2 * penalty * coefficients,
            hessian.reshape(num_terms, num_terms) + np.diag(2 * penalty),
        )

    coefficients, objective = _minimise(evaluate, np.zeros(num_terms))
    return LinearFit(
        np.insert(centre, 0, 0), np.insert(spread, 0, 1), coefficients, objective
    )


def _loss_sums(
    block: Block,
    centre: np.ndarray,
    spread: np.ndarray,
    coefficients: np.ndarray,
    loss: FocalLoss,
) -> np.ndarray:
    """Return a block's summed loss, gradient and Hessian as one vector. Negative curvature is clipped to 0."""
    features = ((block.windows - centre) / spread).reshape(len(block.windows), -1)
    inputs = np.insert(features, 0, 1, axis=1)
    logits = inputs @ coefficients
    # The loss is constant where the score is clipped, so its derivatives are zero there.
    weights = block.weights * (np.abs(logits) < math.log(1 / SCORE_EPSILON - 1))
    logit_grads = weights * loss.slopes(block.labels, logits)
    curvatures = weights * np.maximum(loss.curvatures(block.labels, logits), 0)
    total_loss = block.weights @ loss.of_logits(block.labels, logits)
    return np.concatenate(
        [[total_loss], logit_grads @ inputs, ((inputs.T * curvatures) @ inputs).ravel()]
    )


def _minimise(
    evaluate: Callable[[np.ndarray], _Derivatives], initial_params: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run Newton's method with backtracking, halving any step that would increase the objective."""
    best_params = initial_params
    best_objective = np.inf
    step = np.zeros_like(initial_params)
    for _ in range(MAX_PASSES):
        objective, gradient, hessian = evaluate(best_params - step)
        if objective > best_objective:
            step /= 2
            continue
        best_params = best_params - step
        best_objective = objective
        if np.abs(gradient).max() <= GRADIENT_TOLERANCE:
            return best_params, best_objective
        step = np.linalg.lstsq(hessian, gradient)[0]
    raise RuntimeError(f"The linear model did not converge in {MAX_PASSES} passes.")
