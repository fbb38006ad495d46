"""Save and load networks as tables with one row per layer."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.models.network import SCALE_LAYER, Network, kernel_shapes
from lapsewatch.runtime import create_local_dataframe
from lapsewatch.schema import MEASURE_COLUMNS, NETWORK_WEIGHTS, WINDOW_STEPS
from lapsewatch.sources import files
from lapsewatch.sources.tables import read_table, write_table


def read_networks(
    weights_df: DataFrame,
    kinds: Sequence[str],
    features: Sequence[str] = MEASURE_COLUMNS,
    steps: int = WINDOW_STEPS,
) -> dict[str, Network]:
    """Build models from a table of layers, collecting only the layers used by the requested ``kinds``."""
    required = [
        f"{kind}.{name}"
        for kind in kinds
        for name in kernel_shapes(kind, steps, len(features))
    ]
    optional = [f"{kind}.{SCALE_LAYER}" for kind in kinds]
    layer_table = weights_df.filter(col("layer").isin(*required, *optional)).toArrow()
    names = layer_table["layer"].to_pylist()
    if missing := [name for name in required if name not in names]:
        raise ValueError(f"Saved layers are missing: {', '.join(missing)}")
    layers = {kind: {} for kind in kinds}
    for name, kernel, bias in zip(names, layer_table["kernel"], layer_table["bias"]):
        kind, layer = name.split(".")
        layers[kind][layer] = np.array(kernel.values.flatten()).reshape(
            len(kernel), -1
        ), np.array(bias.values)
    for kind in kinds:
        expected_shapes = kernel_shapes(kind, steps, len(features))
        if any(
            layers[kind][name][0].shape != shape
            for name, shape in expected_shapes.items()
        ):
            raise ValueError(
                f"The saved {kind} model does not take {steps} records of {len(features)} features."
            )
    return {kind: Network(kind, layers[kind], tuple(features), steps) for kind in kinds}


def read_network(spark: SparkSession, data_dir: str, kind: str) -> Network:
    """Read one model from the ``network_weights`` table in ``data_dir``."""
    return read_networks(read_table(spark, data_dir, "network_weights"), [kind])[kind]


def model_folder(output_dir: str, name: str) -> str:
    """Return the path of the named model within a job's output directory."""
    return files.resolve_output_path(
        files.resolve_output_path(output_dir, "models"), name
    )


def save_network(
    spark: SparkSession, network: Network, output_dir: str, name: str | None = None
) -> str:
    """Save the weights and feature order under the model's name, overwriting any existing copy."""
    model_dir = model_folder(output_dir, name or network.kind)
    rows = [
        (f"{network.kind}.{layer}", network.kind, list(kernel), bias)
        for layer, (kernel, bias) in network.layers.items()
    ]
    write_table(
        create_local_dataframe(spark, rows, NETWORK_WEIGHTS).coalesce(1),
        model_dir,
        "weights",
    )
    metadata = {
        "kind": network.kind,
        "steps": network.steps,
        "features": network.features,
    }
    files.write_bytes(
        spark,
        files.resolve_output_path(model_dir, "model.json"),
        json.dumps(metadata, indent=1).encode(),
    )
    return model_dir


def load_network(spark: SparkSession, model_dir: str) -> Network:
    """Load the model that ``save_network`` wrote to ``model_dir``."""
    metadata = json.loads(
        files.read_bytes(spark, files.resolve_output_path(model_dir, "model.json"))
    )
    weights_df = spark.read.schema(NETWORK_WEIGHTS).parquet(
        files.resolve_output_path(model_dir, "weights")
    )
    kind = metadata["kind"]
    return read_networks(weights_df, [kind], metadata["features"], metadata["steps"])[
        kind
    ]
