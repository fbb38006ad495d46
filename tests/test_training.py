"""Tests for gradient correctness, training reproducibility and model performance on held-out windows."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from lapsewatch.models.layers import Weights
from lapsewatch.models.loss import FocalLoss
from lapsewatch.models.network import LOGITS, NETWORK_KINDS, init_layers
from lapsewatch.models.store import load_network, model_folder
from lapsewatch.models.training import Trainer, TrainingConfig
from lapsewatch.operators.splits import filter_valid_windows
from lapsewatch.plans.settings import ROUTINE_CONFIG, TrainingJobConfig
from lapsewatch.queries import training
from lapsewatch.queries.sequences_sql import EARLY_WARNING_SEQUENCES
from lapsewatch.schema import MEASURE_COLUMNS
from lapsewatch.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows, run_sql

FAST_TRAINING_SETTINGS = TrainingJobConfig(
    kinds=("pooled",), training=TrainingConfig(epochs=4)
)


def compute_holdout_auc(predictions) -> float:
    holdout = predictions[predictions.split == "test"]
    assert predictions.score.between(0, 1).all() and len(holdout) == -(
        -len(predictions) // 5
    )
    return brute_force.compute_roc_auc(holdout.label, holdout.score)


def test_focal_loss_and_its_derivatives():
    loss = FocalLoss()
    labels = np.tile([1.0, 0.0], 4)
    logits = np.repeat([0, -4, 0.7, 3], 2)
    assert loss.of_logits(labels, logits)[:2] == pytest.approx(
        [0.129965, 0.043322], abs=1e-6
    )
    for function, derivative in [
        (loss.of_logits, loss.slopes),
        (loss.slopes, loss.curvatures),
    ]:
        expected = (
            function(labels, logits + 1e-6) - function(labels, logits - 1e-6)
        ) / 2e-6
        np.testing.assert_allclose(derivative(labels, logits), expected, atol=1e-8)


@pytest.mark.parametrize("kind", LOGITS)
def test_weight_gradients_match_finite_differences(kind):
    rng = np.random.default_rng(0)
    initial_layers = init_layers(kind, 4, 3, 1)
    layers = {
        name: (kernel, rng.normal(0, 0.1, len(bias)))
        for name, (kernel, bias) in initial_layers.items()
    }
    gradients = {
        name: (np.zeros_like(kernel), np.zeros_like(bias))
        for name, (kernel, bias) in layers.items()
    }
    windows = rng.normal(size=(5, 4, 3))
    logits, backward = LOGITS[kind](Weights(layers, gradients), windows)
    backward(np.ones_like(logits))
    for name in layers:
        for param, gradient in zip(layers[name], gradients[name]):
            perturbation = 1e-7 * rng.normal(size=param.shape)
            param += perturbation
            logit_delta = LOGITS[kind](Weights(layers), windows)[0].sum() - logits.sum()
            param -= perturbation
            assert logit_delta == pytest.approx(
                (gradient * perturbation).sum(), rel=1e-3, abs=1e-13
            ), name


@pytest.mark.parametrize("kind", NETWORK_KINDS)
def test_networks_meet_min_auc_and_reproduce_scores_after_reload(
    spark, medium_dir, tmp_path, kind
):
    predictions = getattr(training, f"train_{kind}_classifier")(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert compute_holdout_auc(predictions) >= 0.65
    windows = brute_force.windows(medium_dir, (0, 1))
    model = load_network(spark, model_folder(str(tmp_path), kind))
    assert sorted(predictions.window_id) == sorted(windows)
    x = np.array([windows[window_id] for window_id in predictions.window_id])
    np.testing.assert_allclose(
        model.scores(x[:, ::-1] if kind == "pooled" else x),
        predictions.score,
        atol=1e-9,
    )


def test_training_is_invariant_to_partitioning_and_arrow_batch_size(
    spark, medium_dir, configure
):
    valid_df = filter_valid_windows(read_table(spark, medium_dir, "window_samples"))
    windows = valid_df.selectExpr(
        "window_id", "explode(sequence(1, 5)) AS copy", "label", "1D AS weight", "x"
    )
    trainer = Trainer(
        ["gru"], MEASURE_COLUMNS, settings=FAST_TRAINING_SETTINGS.training
    )
    baseline_fit = trainer.fit(windows, windows.count())
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    repartitioned_fit = trainer.fit(windows.repartition(7), windows.count())
    np.testing.assert_array_equal(repartitioned_fit.state, baseline_fit.state)


@pytest.mark.parametrize(("rows", "shards"), [(100, 1), (4_097, 2), (40_000, 10)])
def test_shard_count_scales_with_rows_while_epochs_stay_fixed(spark, rows, shards):
    windows = spark.range(rows).selectExpr(
        "id", "int(id % 2) AS label", "1D AS weight", "array(array(id % 2D)) AS x"
    )
    trainer = Trainer(["logistic"], ["value"], 1, ROUTINE_CONFIG.training)
    assert trainer.shards(windows, rows).count == shards
    assert (trainer.fit(windows, rows).epoch, trainer.settings.batch_size) == (5, 32)


def test_pooled_classifier_meets_min_auc_on_large_dataset(spark, large_dir, tmp_path):
    predictions = training.train_pooled_classifier(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    assert (
        predictions[predictions.split == "test"].label.sum() >= 250
        and compute_holdout_auc(predictions) >= 0.7
    )


@pytest.mark.parametrize("data", ["small_dir", "medium_dir", "odd_dir"])
def test_focal_logistic_fit_converges(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fit = training.focal_logistic_fit(spark, data_dir).orderBy("term").toPandas()
    x_by_class = [
        np.array(list(brute_force.windows(data_dir, [label]).values())).reshape(-1, 48)
        for label in (0, 1)
    ]
    x = np.vstack(x_by_class)
    np.testing.assert_allclose([fit.centre[1:], fit.spread[1:]], [x.mean(0), x.std(0)])

    def objective(coefficients: np.ndarray) -> float:
        loss = 0.001 * (coefficients[1:] ** 2).sum()
        for x_class, sign, weight in zip(x_by_class, (-1, 1), (0.25 / 2, 0.75 * 6 / 2)):
            logits = (
                coefficients[0] + (x_class - x.mean(0)) / x.std(0) @ coefficients[1:]
            )
            p = (1 / (1 + np.exp(-sign * logits))).clip(1e-7, 1 - 1e-7)
            loss -= weight * ((1 - p) ** 2 * np.log(p)).mean()
        return loss

    coefs = fit.coefficient.to_numpy()
    assert fit.objective.tolist() == pytest.approx(
        [objective(coefs)] * 49
    ) and objective(coefs) < objective(0 * coefs)
    assert (
        max(
            abs(objective(coefs + step) - objective(coefs - step)) / 2e-6
            for step in 1e-6 * np.eye(49)
        )
        < 1e-4
    )


def test_history_covers_every_epoch(spark, medium_dir):
    history = (
        training.resumable_training_history(spark, medium_dir)
        .orderBy("epoch")
        .toPandas()
    )
    assert history.epoch.tolist() == list(range(1, 31))
    assert 0 < history.train_loss.iloc[-1] < history.train_loss.iloc[0]
    assert history.test_auc.iloc[-1] >= 0.65


def test_early_warning_classifier(spark, medium_dir, tmp_path):
    predictions = training.early_warning_classifier(
        spark, medium_dir, str(tmp_path)
    ).toArrow()
    labels_sql = f"SELECT end_record_id, pol_num, label FROM ({EARLY_WARNING_SEQUENCES}) WHERE label IN (0, 1)"
    assert_same_rows(
        predictions.select(["end_record_id", "pol_num", "label"]),
        run_sql(labels_sql, medium_dir),
    )
    assert compute_holdout_auc(predictions.to_pandas()) >= 0.6
    features = load_network(
        spark, model_folder(str(tmp_path), "early_warning")
    ).features
    assert len(features) > 46 and not any("churn" in name for name in features)


def test_policy_summary_classifiers(spark, medium_dir, tmp_path):
    predictions = training.policy_summary_classifiers(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    for kind in ("logistic", "trees"):
        assert compute_holdout_auc(predictions[predictions.model == kind]) >= 0.75
        assert (
            PipelineModel.load(model_folder(str(tmp_path), kind)).stages[-1].numFeatures
            == 40
        )


def test_tree_feature_importance(spark, medium_dir):
    ranked = (
        training.tree_feature_importance(spark, medium_dir)
        .orderBy("importance_rank")
        .toPandas()
    )
    assert (
        ranked.importance_rank.tolist() == list(range(1, 16))
        and ranked.importance.is_monotonic_decreasing
    )
    assert 15 / 46 < ranked.importance.sum() <= 1
    assert ranked.test_auc.min() >= 0.75
