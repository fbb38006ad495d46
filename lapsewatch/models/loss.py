"""Focal loss (Lin et al., 2017), which down-weights well-classified windows."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, log, when

from lapsewatch.models.layers import sigmoid

# Scores are clipped to at least this distance from 0 and 1 to keep the loss finite.
SCORE_EPSILON = 1e-7


def _label_probability(label: Column, score: Column) -> Column:
    clipped = least(greatest(score, lit(SCORE_EPSILON)), lit(1 - SCORE_EPSILON))
    return when(label == 1, clipped).otherwise(1 - clipped)


def cross_entropy(label: Column, score: Column) -> Column:
    """Return the negative log of the predicted probability of the true label."""
    return -log(_label_probability(label, score))


class FocalLoss(NamedTuple):
    """Focal loss ``-a * (1 - p) ** gamma * ln(p)``, where p is the predicted probability of the true label.

    ``a`` is ``alpha`` for churners and ``1 - alpha`` for non-churners.
    """

    gamma: float = 2.0
    alpha: float = 0.75

    def of_scores(self, label: Column, score: Column) -> Column:
        p = _label_probability(label, score)
        return (
            -when(label == 1, self.alpha).otherwise(1 - self.alpha)
            * F.pow(1 - p, self.gamma)
            * log(p)
        )

    def of_score_array(self, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Compute the same loss as ``of_scores`` on NumPy arrays within a task."""
        clipped = scores.clip(SCORE_EPSILON, 1 - SCORE_EPSILON)
        p = np.where(labels == 1, clipped, 1 - clipped)
        return (
            -np.where(labels == 1, self.alpha, 1 - self.alpha)
            * (1 - p) ** self.gamma
            * np.log(p)
        )

    def of_logits(self, labels: np.ndarray, logits: np.ndarray) -> np.ndarray:
        p, focal_weight = self._terms(labels, logits)
        return -focal_weight * np.log(p)

    def slopes(self, labels: np.ndarray, logits: np.ndarray) -> np.ndarray:
        """Return the first derivatives with respect to the logits.

        Where the score is clipped, they keep their boundary value so that training can recover.
        """
        p, focal_weight = self._terms(labels, logits)
        return (2 * labels - 1) * focal_weight * (self.gamma * p * np.log(p) + p - 1)

    def curvatures(self, labels: np.ndarray, logits: np.ndarray) -> np.ndarray:
        """Return the second derivatives with respect to the logits."""
        p, focal_weight = self._terms(labels, logits)
        gamma = self.gamma
        return (
            focal_weight
            * p
            * (gamma * np.log(p) * (1 - p - gamma * p) + (2 * gamma + 1) * (1 - p))
        )

    def _terms(
        self, labels: np.ndarray, logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid((2 * labels - 1) * logits).clip(SCORE_EPSILON, 1 - SCORE_EPSILON)
        return (
            p,
            (1 - self.alpha + (2 * self.alpha - 1) * labels) * (1 - p) ** self.gamma,
        )
