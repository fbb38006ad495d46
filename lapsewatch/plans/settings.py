"""Configuration for model training jobs."""

from dataclasses import dataclass
from fractions import Fraction

from lapsewatch.functions.draws import DEFAULT_SEED
from lapsewatch.models.network import NETWORK_KINDS
from lapsewatch.models.training import TrainingConfig
from lapsewatch.operators.rebalancing import RebalancingConfig
from lapsewatch.operators.splits import TEST_FRACTION
from lapsewatch.schema import WINDOW_STEPS

EXPLANATION_SAMPLE_SIZE = 200


@dataclass(frozen=True)
class TrainingJobConfig:
    """All settings that determine a training job's output.

    Attributes:
        kinds: Model types to train.
        infer_columns: Infer the columns from the extracts instead of using the standard schema.
            Every additional numeric column then becomes a feature.
        steps: Number of records per window.
        horizon: Prediction horizon, in records after the end of the window.
        by_policy: Hold out whole policies. Otherwise a policy's overlapping windows leak across
            the train/test split, which inflates test metrics.
        seed: Random seed for the split and the explanation sample.
    """

    kinds: tuple[str, ...] = NETWORK_KINDS
    infer_columns: bool = False
    steps: int = WINDOW_STEPS
    horizon: int = 1
    test_share: Fraction = TEST_FRACTION
    by_policy: bool = False
    seed: int = DEFAULT_SEED
    explained_windows: int = EXPLANATION_SAMPLE_SIZE
    rebalancing: RebalancingConfig = RebalancingConfig()
    training: TrainingConfig = TrainingConfig()


# For frequent retraining: one small model, few epochs, and class weights without oversampling.
ROUTINE_CONFIG = TrainingJobConfig(
    kinds=("conv",),
    rebalancing=RebalancingConfig(minority_ratio=Fraction(0), churn_boost=1.0),
    training=TrainingConfig(epochs=5, learning_rate=2e-3),
)
