"""Test saved-model scores and attributions against NumPy reference implementations."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.models.layers import sigmoid
from lapsewatch.models.network import LOGITS, NETWORK_KINDS
from lapsewatch.models.store import read_networks, read_network
from lapsewatch.queries import scoring
from lapsewatch.queries.common_sql import is_valid_month
from lapsewatch.queries.evaluation_sql import MODEL_LEADERBOARD
from lapsewatch.queries.features_sql import FEATURE_TABLE
from lapsewatch.schema import MEASURE_COLUMNS
from lapsewatch.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows, run_sql


def compute_reference_integrated_gradients(
    network, windows: np.ndarray, baseline: np.ndarray, num_steps: int = 400
) -> np.ndarray:
    """Compute integrated gradients by the midpoint rule, with finer steps near the baseline where outliers saturate."""
    edges = np.linspace(0, 1, num_steps + 1) ** 3
    midpoints = (edges[1:] + edges[:-1])[:, None, None] / 2
    integrals = []
    for window in windows:
        logits, backward = network.logits(baseline + midpoints * (window - baseline))
        gradients = backward(sigmoid(logits) * sigmoid(-logits))
        integrals.append(
            np.tensordot(np.diff(edges), gradients, 1) * (window - baseline)
        )
    return np.array(integrals)


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("kind", NETWORK_KINDS)
def test_scores(spark, request, data, kind):
    data_dir = request.getfixturevalue(data)
    windows = brute_force.windows(data_dir)
    expected = dict.fromkeys(
        row["window_id"] for row in brute_force.read_rows(data_dir, "window_samples")
    )
    expected |= zip(
        windows,
        brute_force.load_reference_scorer(data_dir, kind)(
            np.array(list(windows.values()))
        ),
    )
    scores_df = getattr(scoring, f"score_{kind}_network")(spark, data_dir)
    assert_same_rows(
        scores_df,
        pa.table({"window_id": list(expected), "score": list(expected.values())}),
        1e-12,
    )
    actual = dict(scores_df.collect())
    window_bytes = {window_id: x.tobytes() for window_id, x in windows.items()}
    assert len(
        {(window_bytes[window_id], actual[window_id]) for window_id in window_bytes}
    ) == len(set(window_bytes.values())), "equal windows score equally"


def test_read_networks_error_names_missing_layer(spark, small_dir):
    weights_df = read_table(spark, small_dir, "network_weights").where(
        "layer <> 'gru.state'"
    )
    with pytest.raises(ValueError, match="gru.state"):
        read_networks(weights_df, ["gru"])


def test_compare_saved_models_matches_reference_leaderboard(spark, odd_dir, tmp_path):
    score_rows = []
    for label in (0, 1):
        windows = brute_force.windows(odd_dir, [label])
        for kind in LOGITS:
            scores = brute_force.load_reference_scorer(odd_dir, kind)(
                np.array(list(windows.values()))
            ).round(9)
            score_rows += [
                {"model": kind, "sample_id": window_id, "label": label, "score": score}
                for window_id, score in zip(windows, scores)
            ]
    expected = run_sql(MODEL_LEADERBOARD, model_scores=pa.Table.from_pylist(score_rows))
    assert_same_rows(
        scoring.compare_saved_models(spark, odd_dir, str(tmp_path)), expected
    )
    assert [
        row["model_rank"] for row in brute_force.read_report(tmp_path / "leaderboard")
    ] == list("1234567")


def test_retention_call_list_ranks_top_decile(spark, medium_dir, tmp_path):
    valid_month_sql = f"""
        SELECT * FROM ({FEATURE_TABLE}) WHERE {is_valid_month("year_month_trans")} ORDER BY year_month_trans, record_id"""
    features_pdf = run_sql(valid_month_sql, medium_dir).to_pandas()
    scorer = brute_force.load_reference_scorer(medium_dir, "gru")
    candidates = []
    for policy, history in features_pdf.groupby("pol_num"):
        latest = history.iloc[-1]
        if (
            len(history) >= 6
            and latest.year_month_trans == features_pdf.year_month_trans.max()
            and latest.churn != 1
        ):
            candidates.append(
                (
                    policy,
                    latest.record_id,
                    scorer(history[list(MEASURE_COLUMNS)].to_numpy()[None, -6:]).item(),
                )
            )
    candidates.sort(key=lambda candidate: (-round(candidate[2], 9), candidate[0]))
    calls = (
        scoring.retention_call_list(spark, medium_dir, str(tmp_path))
        .orderBy("call_rank")
        .collect()
    )
    expected = [
        (policy, rank, record_id, pytest.approx(score))
        for rank, (policy, record_id, score) in enumerate(candidates, 1)
    ]
    assert list(map(tuple, calls)) == expected[: len(candidates) // 10]
    report_rows = brute_force.read_report(tmp_path / "call_list")
    assert [int(row["pol_num"]) for row in report_rows] == [
        call.pol_num for call in calls
    ]


@pytest.mark.parametrize("kind", LOGITS)
def test_input_gradients_match_finite_differences(spark, odd_dir, kind):
    network = read_network(spark, odd_dir, kind)
    scorer = brute_force.load_reference_scorer(odd_dir, kind)
    window = np.random.default_rng(0).normal(size=(1, 6, 8))
    perturbations = 1e-6 * np.eye(48).reshape(48, 6, 8)
    logits, backward = network.logits(window)
    expected = (scorer(window + perturbations) - scorer(window - perturbations)) / 2e-6
    np.testing.assert_allclose(
        backward(sigmoid(logits) * sigmoid(-logits)).ravel(), expected, atol=1e-8
    )


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_network_attribution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    windows = brute_force.windows(data_dir)
    rows = scoring.network_attribution(spark, data_dir).collect()
    assert sorted(row.window_id for row in rows) == sorted(windows)
    x = np.array([windows[row.window_id] for row in rows])
    actual = np.array([row.attribution for row in rows])
    expected = compute_reference_integrated_gradients(
        read_network(spark, data_dir, "lstm"), x, x.mean(0)
    )
    within_tolerance = np.abs(actual - expected).sum((1, 2)) <= 0.005 + 0.05 * np.abs(
        expected
    ).sum((1, 2))
    satisfies_completeness = (
        np.abs(actual.sum((1, 2)) - [row.score - row.baseline_score for row in rows])
        <= 0.02
    )
    assert np.mean(within_tolerance & satisfies_completeness) >= 0.99


def test_explain_models_matches_reference_importance(spark, medium_dir, tmp_path):
    windows = brute_force.windows(medium_dir)
    rows = scoring.explain_models(spark, medium_dir, str(tmp_path)).collect()
    assert sorted(row.model for row in rows) == sorted(NETWORK_KINDS)
    for row in rows:
        assert row.sampled == 200 and row.window_ids == sorted(set(row.window_ids))
        x = np.array([windows[window_id] for window_id in row.window_ids])
        expected = np.abs(
            compute_reference_integrated_gradients(
                read_network(spark, medium_dir, row.model), x, x.mean(0), 150
            )
        ).mean(0)
        assert np.abs(row.cell_importance - expected).sum() <= 0.05 * expected.sum()
        np.testing.assert_allclose(
            row.feature_importance, np.mean(row.cell_importance, axis=0)
        )
    assert (
        len(brute_force.read_report(tmp_path / "attribution_importance")) == 6 * 7 * 8
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.explain_models,
        scoring.network_attribution,
        scoring.compare_saved_models,
        scoring.retention_call_list,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
