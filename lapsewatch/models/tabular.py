"""Spark ML classifiers for tabular data with one row per sample."""

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, get, lit

from lapsewatch.functions.draws import DEFAULT_SEED
from lapsewatch.runtime import new_temp_path
from lapsewatch.sources.files import resolve_output_path

TABULAR_KINDS = ("logistic", "trees")

# A random forest caches each sample with a count per tree, and a task scans its whole partition per tree level.
SAMPLES_PER_TASK = 100_000


def limit_partition_size(df: DataFrame, num_rows: int, key: str) -> DataFrame:
    """Repartition ``num_rows`` samples by ``key`` if partitions average more than ``SAMPLES_PER_TASK`` rows."""
    num_partitions = math.ceil(num_rows / SAMPLES_PER_TASK)
    if num_partitions <= df.rdd.getNumPartitions():
        return df
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def fit_classifier(
    df: DataFrame, features: Sequence[str], kind: str, seed: int = DEFAULT_SEED
) -> PipelineModel:
    """Fit a logistic regression ('logistic') or random forest ('trees') to samples with ``label`` and ``weight``."""
    if kind == "logistic":
        estimator = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4)
    elif kind == "trees":
        estimator = RandomForestClassifier(
            numTrees=30, maxDepth=7, minInstancesPerNode=5, seed=seed
        )
    else:
        raise ValueError(f"Unknown kind of classifier: {kind!r}")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, estimator.setWeightCol("weight")]).fit(df)


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted churn probability as ``score``, or 0 if the training data had no churners."""
    score = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
    return model.transform(df).select(*df.columns, score.alias("score"))


def split_gain_shares(spark: SparkSession, model: PipelineModel) -> dict[str, float]:
    """Return each feature's share of the total impurity reduction across the ensemble's splits.

    ``featureImportances`` normalises each tree separately, so the gains are summed from the
    saved model's node table instead.
    """
    assembler, forest = model.stages
    model_dir = new_temp_path(spark, "forest")
    forest.save(model_dir)
    splits_df = (
        spark.read.parquet(resolve_output_path(model_dir, "data"))
        .select("nodeData.*")
        .filter("leftChild >= 0")
    )
    weighted_gain = expr(
        "sum(gain * aggregate(impurityStats, 0D, (total, weight) -> total + weight))"
    )
    gains = dict(splits_df.groupBy("split.featureIndex").agg(weighted_gain).collect())
    total_gain = sum(gains.values()) or 1.0
    return {
        name: gains.get(index, 0.0) / total_gain
        for index, name in enumerate(assembler.getInputCols())
    }
