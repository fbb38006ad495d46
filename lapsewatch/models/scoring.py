"""Apply trained models to the windows in column ``x``. Scoring never triggers a shuffle."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, when

from lapsewatch.functions import sql
from lapsewatch.functions.windows import is_well_formed
from lapsewatch.models.network import SCALE_LAYER, Network

# Windows are scored in blocks of exactly this size. Matrix routines then process every row the same way,
# so identical windows get bit-identical scores regardless of their position in a batch.
BLOCK_WINDOWS = 192


def churn_score(network: Network) -> Column:
    """Return the churn probability, or null for a window that is incomplete or has non-finite values."""
    if network.kind == "logistic" and SCALE_LAYER not in network.layers:
        return when(
            is_well_formed(*network.shape),
            expr(f"1 / (1 + exp(-({linear_logit(network)})))"),
        )

    def score(x: pa.Array) -> pa.Array:
        blocks = (
            x.slice(start, BLOCK_WINDOWS) for start in range(0, len(x), BLOCK_WINDOWS)
        )
        return pa.array(
            np.concatenate([_score_block(network, block) for block in blocks]),
            from_pandas=True,
        )

    return arrow_udf(score, "double")("x")


def score_array(network: Network, windows: np.ndarray) -> np.ndarray:
    """Score a NumPy array of well-formed windows within a task, matching ``churn_score`` bit for bit."""
    padded = np.pad(windows, [(0, -len(windows) % BLOCK_WINDOWS), (0, 0), (0, 0)])
    blocks = np.split(padded, len(padded) // BLOCK_WINDOWS)
    return np.concatenate([network.scores(block) for block in blocks])[: len(windows)]


def _score_block(network: Network, x: pa.ListArray) -> np.ndarray:
    """Score up to ``BLOCK_WINDOWS`` windows, returning NaN for malformed ones.

    The values are transferred to Python anyway, so they are validated here rather than in Spark.
    """
    steps, width = network.shape
    row_indices = np.flatnonzero(x.value_lengths().fill_null(0).to_numpy() == steps)
    widths = x.take(row_indices).flatten().value_lengths().fill_null(0).to_numpy()
    row_indices = row_indices[(widths.reshape(-1, steps) == width).all(1)]
    values = x.take(row_indices).flatten().flatten().to_numpy(zero_copy_only=False)

    windows = np.full((BLOCK_WINDOWS, steps, width), np.nan)
    windows[row_indices] = values.reshape(-1, steps, width)
    is_valid = np.isfinite(windows).all((1, 2))
    windows[~is_valid] = 0
    return np.where(is_valid, network.scores(windows), np.nan)[: len(x)]


def linear_logit(network: Network) -> str:
    """Build the SQL expression for the logit of an unscaled linear model, avoiding a Python UDF."""
    kernel, bias = network.layers["out"]
    weights = np.ndenumerate(kernel.reshape(network.shape))
    products = [
        f"x[{step}][{feature}] * {sql.double_literal(weight)}"
        for (step, feature), weight in weights
    ]
    return " + ".join([*products, sql.double_literal(bias[0])])


def build_score_log(
    windows_df: DataFrame, networks: Mapping[str, Network]
) -> DataFrame:
    """Score labelled windows with all models in one pass, returning ``sample_id``, ``label``, ``model``, ``score``."""
    score_cols = [
        churn_score(network).alias(name) for name, network in networks.items()
    ]
    wide_df = windows_df.select(
        col("window_id").alias("sample_id"), "label", *score_cols
    )
    return wide_df.unpivot(["sample_id", "label"], list(networks), "model", "score")
