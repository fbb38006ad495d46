"""Data-parallel training by iterative parameter mixing (McDonald et al., 2010).

An epoch is one Spark job. Every shard starts from the current weights and runs mini-batch Adam
over its own windows; the shards' weights and optimiser states are then averaged. Several kinds
of model share each pass over the data.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lapsewatch.functions.draws import DEFAULT_SEED
from lapsewatch.models.layers import Layers, Weights
from lapsewatch.models.loss import FocalLoss
from lapsewatch.models.network import LOGITS, Network, init_layers, kernel_shapes
from lapsewatch.models.scaling import Scaling, fit_scaling
from lapsewatch.models.shards import SHARD_ROWS, Block, ShardedDataset, ShardStack
from lapsewatch.schema import WINDOW_STEPS

# Adam's decay rates for the first and second moments, and its epsilon for numerical stability.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
ADAM_EPSILON = 1e-7
NEGLIGIBLE_MAGNITUDE = 1e-25

# A window's gradient grows with its largest absolute scaled value, so windows above this limit are down-weighted.
MAX_LEVERAGE = 100.0

# NumPy call overhead dominates for these models, so each call is vectorised over up to this many shards.
SMALL_KINDS = {"logistic", "pooled"}
SHARDS_IN_STEP = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters, all independent of the dataset size.

    Attributes:
        batch_size: Windows per update, at most one block.
        shard_rows: Windows that one task trains on sequentially, before the tasks' weights are
            averaged. Larger shards give more updates per epoch, and smaller ones more parallel tasks.
    """

    epochs: int = 30
    batch_size: int = 32
    learning_rate: float = 1e-3
    loss: FocalLoss = FocalLoss()
    seed: int = DEFAULT_SEED
    shard_rows: int = SHARD_ROWS


class TrainingCheckpoint(NamedTuple):
    """The state needed to resume training after ``epoch``.

    The rows of ``state`` are the concatenated weights of all models and Adam's two moments.
    """

    epoch: int
    state: np.ndarray
    scaling: Scaling


@dataclass(frozen=True)
class Trainer:
    """Trains one model of each of ``kinds`` on standardised windows of ``features``."""

    kinds: Sequence[str]
    features: Sequence[str]
    steps: int = WINDOW_STEPS
    settings: TrainingConfig = TrainingConfig()

    def shards(self, windows: DataFrame, rows: int, dtype=np.float32) -> ShardedDataset:
        """Partition ``rows`` windows, each with a ``label`` and a ``weight``, into shards."""
        shape = self.steps, len(self.features)
        return ShardedDataset(
            windows, rows, shape, dtype, self.settings.seed, self.settings.shard_rows
        )

    def fit(self, windows: DataFrame, rows: int) -> TrainingCheckpoint:
        """Train from scratch on ``rows`` windows, each with a ``label`` and a ``weight``."""
        with closing(self.shards(windows, rows)) as shards:
            checkpoint = self.start(shards)
            for _ in range(self.settings.epochs):
                checkpoint = self.next_epoch(shards, checkpoint)
        return checkpoint

    def start(self, shards: ShardedDataset) -> TrainingCheckpoint:
        """Initialise the weights, fit the feature scaling and return the checkpoint for epoch 0."""
        models = [
            init_layers(kind, self.steps, len(self.features), self.settings.seed)
            for kind in self.kinds
        ]
        weights = np.concatenate(
            [
                param.ravel()
                for layers in models
                for layer in layers.values()
                for param in layer
            ]
        )
        state = np.stack(
            [weights, np.zeros_like(weights), np.zeros_like(weights)]
        ).astype(np.float32)
        return TrainingCheckpoint(0, state, fit_scaling(shards))

    def next_epoch(
        self, shards: ShardedDataset, checkpoint: TrainingCheckpoint
    ) -> TrainingCheckpoint:
        """Train for one epoch and average the shards' states, weighted by row count."""
        rows, state = shards.rows, checkpoint.state
        if not rows:
            return checkpoint._replace(epoch=checkpoint.epoch + 1)
        updates = checkpoint.epoch * math.ceil(
            rows / shards.count / self.settings.batch_size
        )

        def train_stack(stack: ShardStack) -> list[np.ndarray]:
            states, row_counts = np.repeat(
                state[:, None], len(stack), axis=1
            ), np.zeros(len(stack), int)
            trainers = [
                _StackedShardTrainer(self, kind, model_state, updates)
                for kind, model_state in self._by_kind(states).items()
            ]
            for blocks in zip_longest(
                *(self._shuffled(shard, checkpoint) for shard in stack)
            ):
                row_counts += [len(block.labels) if block else 0 for block in blocks]
                for trainer in trainers:
                    trainer.learn(blocks, self.settings.batch_size)
            return [
                shard_state * (count / rows)
                for shard_state, count in zip(
                    states.swapaxes(0, 1), row_counts.tolist()
                )
            ]

        stack_size = SHARDS_IN_STEP if SMALL_KINDS.issuperset(self.kinds) else 1
        averaged_state = shards.sum_over_stacks(
            train_stack, np.zeros_like(state), stack_size
        )
        return TrainingCheckpoint(
            checkpoint.epoch + 1, averaged_state, checkpoint.scaling
        )

    def networks(self, checkpoint: TrainingCheckpoint) -> dict[str, Network]:
        """Build the models from a checkpoint. They include the scaling, so they take unscaled windows."""
        scaling_layers = checkpoint.scaling.as_layers()
        return {
            kind: Network(
                kind,
                scaling_layers | self.layers(kind, state[0].astype(float)),
                tuple(self.features),
                self.steps,
            )
            for kind, state in self._by_kind(checkpoint.state).items()
        }

    def layers(self, kind: str, params: np.ndarray) -> Layers:
        """Return kernels and biases as views of one vector, so that Adam updates them all at once."""
        layers = {}
        for name, (inputs, outputs) in self._shapes(kind).items():
            kernel, bias, params = np.split(
                params, [inputs * outputs, (inputs + 1) * outputs], axis=-1
            )
            layers[name] = kernel.reshape(*kernel.shape[:-1], inputs, outputs), bias
        return layers

    def _shapes(self, kind: str) -> dict[str, tuple[int, int]]:
        return kernel_shapes(kind, self.steps, len(self.features))

    def _by_kind(self, state: np.ndarray) -> dict[str, np.ndarray]:
        sizes = [
            sum(
                (inputs + 1) * outputs
                for inputs, outputs in self._shapes(kind).values()
            )
            for kind in self.kinds
        ]
        return dict(zip(self.kinds, np.split(state, np.cumsum(sizes)[:-1], axis=-1)))

    def _shuffled(
        self, blocks: Iterator[Block], checkpoint: TrainingCheckpoint
    ) -> Iterator[Block]:
        """Shuffle and scale each block's windows for this epoch, down-weighting outliers to bound gradients."""
        rng = np.random.default_rng([self.settings.seed, checkpoint.epoch])
        for block in blocks:
            order = rng.permutation(len(block.labels))
            windows = checkpoint.scaling.apply(block.windows[order])
            leverage_ratio = np.maximum(np.abs(windows).max((1, 2)) / MAX_LEVERAGE, 1)
            yield Block(
                windows, block.labels[order], block.weights[order] / leverage_ratio
            )


class _StackedShardTrainer:
    """Trains one model on a stack of shards. Each shard's ``state`` is updated as if trained independently."""

    def __init__(self, trainer: Trainer, kind: str, state: np.ndarray, updates: int):
        self.members = [
            _AdamOptimizer(trainer, kind, shard_state, updates)
            for shard_state in state.swapaxes(0, 1)
        ]
        self.together = (
            _AdamOptimizer(trainer, kind, state, updates)
            if len(self.members) > 1
            else None
        )

    def learn(self, blocks: Sequence[Block | None], batch_size: int) -> None:
        """Vectorise across shards while every block has a full batch, then train on the remainders per shard."""
        stacked_rows = 0
        if self.together and all(
            block and block.windows.dtype == np.float32 for block in blocks
        ):
            stacked_rows = (
                min(len(block.labels) for block in blocks) // batch_size * batch_size
            )
        if stacked_rows:
            interleaved = Block(
                *(
                    _interleave_batches(
                        [array[:stacked_rows] for array in column], batch_size
                    )
                    for column in zip(*blocks)
                )
            )
            self.together.updates = self.members[0].updates
            self.together.learn(interleaved, len(blocks) * batch_size)
        for optimizer, block in zip(self.members, blocks):
            if block:
                optimizer.updates += stacked_rows // batch_size
                optimizer.learn(
                    Block(*(column[stacked_rows:] for column in block)), batch_size
                )
                # Flush to zero: the moments of inactive units decay into subnormals, which are very slow on CPUs.
                optimizer.state[np.abs(optimizer.state) < NEGLIGIBLE_MAGNITUDE] = 0


def _interleave_batches(columns: list[np.ndarray], batch_size: int) -> np.ndarray:
    """Concatenate the first batch of each column, then the second of each, and so on."""
    row_shape = columns[0].shape[1:]
    return np.stack(
        [column.reshape(-1, batch_size, *row_shape) for column in columns], axis=1
    ).reshape(-1, *row_shape)


class _AdamOptimizer:
    """Adam (Kingma and Ba, 2015) for one model on one shard or a stack of shards. Updates ``state`` in place."""

    def __init__(self, trainer: Trainer, kind: str, state: np.ndarray, updates: int):
        self.kind = kind
        self.settings = trainer.settings
        self.state = state
        self.updates = updates
        self.gradient = np.zeros_like(state[0])
        self.weights = Weights(
            trainer.layers(kind, state[0]), trainer.layers(kind, self.gradient)
        )

    def learn(self, block: Block, rows_per_step: int) -> None:
        for start in range(0, len(block.labels), rows_per_step):
            windows, labels, sample_weights = (
                column[start : start + rows_per_step] for column in block
            )
            logits, backward = LOGITS[self.kind](self.weights, windows)
            logit_grads = sample_weights * self.settings.loss.slopes(
                labels, logits[:, 0]
            )
            self.gradient.fill(0)
            backward(logit_grads[:, None] / self.settings.batch_size)
            self._update()

    def _update(self) -> None:
        """Apply one Adam step. Moments are stored as decayed sums, with their scaling folded into the step size."""
        params, first_moment, second_moment = self.state
        self.updates += 1
        mean_scale = (1 - MEAN_DECAY) / (1 - MEAN_DECAY**self.updates)
        rms_scale = math.sqrt((1 - SQUARE_DECAY) / (1 - SQUARE_DECAY**self.updates))
        first_moment *= MEAN_DECAY
        first_moment += self.gradient
        second_moment *= SQUARE_DECAY
        second_moment += np.square(self.gradient, out=self.gradient)
        step = np.sqrt(second_moment, out=self.gradient)
        step += ADAM_EPSILON / rms_scale
        np.divide(first_moment, step, out=step)
        step *= self.settings.learning_rate * mean_scale / rms_scale
        params -= step
