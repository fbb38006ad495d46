"""End-to-end tests for batch jobs and their output artifacts."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from lapsewatch.models.network import NETWORK_KINDS
from lapsewatch.queries import profiling, training
from lapsewatch.queries.evaluation_sql import (
    MODEL_LEADERBOARD,
    RANKING_METRICS,
    TARGETING_REPORT,
)
from lapsewatch.queries.loading_sql import CSV_EXTRACT_INGEST
from lapsewatch.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows, run_sql


def test_train_and_compare(spark, medium_dir, tmp_path):
    result_df = training.train_and_compare(spark, medium_dir, str(tmp_path))
    expected = f"""
        SELECT model, board.samples AS test_windows, churners AS test_churners, model_rank, auc_roc, auc_pr,
               board.ks, f1, f1_threshold, cost_threshold, board.recall_at_10, is_best
        FROM ({MODEL_LEADERBOARD}) board JOIN ({TARGETING_REPORT}) USING (model)"""
    scores = pq.read_table(tmp_path / "test_scores")
    assert_same_rows(
        result_df.drop("train_windows"), run_sql(expected, model_scores=scores)
    )
    best = result_df.where("is_best").first()
    assert (
        best.auc_roc >= 0.7
        and f"**{best.model}**" in (tmp_path / "summary.md").read_text()
    )
    assert {path.name for path in (tmp_path / "models").iterdir()} == set(NETWORK_KINDS)
    for report in (
        "leaderboard",
        "targeting_report",
        "lift_table",
        "attribution_importance",
        "training_history",
    ):
        assert {
            row["model"] for row in brute_force.read_report(tmp_path / report)
        } == set(NETWORK_KINDS)

    labels_sql = f"""
        SELECT churn FROM ({CSV_EXTRACT_INGEST}) WHERE pol_num IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY pol_num ORDER BY year_month_trans NULLS LAST, line_id) > 6
                AND churn IN (0, 1)"""
    num_windows = len(run_sql(labels_sql, medium_dir))
    scores = scores.to_pandas()
    history = {
        (row["model"], int(row["epoch"])): row
        for row in brute_force.read_report(tmp_path / "training_history")
    }
    assert history.keys() == {
        (kind, epoch) for kind in NETWORK_KINDS for epoch in range(1, 31)
    }
    for model in result_df.collect():
        assert (model.train_windows, model.test_windows) == (
            4 * num_windows // 5,
            -(-num_windows // 5),
        )
        assert model.auc_roc >= 0.6
        first, last, model_pdf = (
            history[model.model, 1],
            history[model.model, 30],
            scores[scores.model == model.model],
        )
        true_class_prob = np.where(
            model_pdf.label, model_pdf.score, 1 - model_pdf.score
        ).clip(1e-7, 1 - 1e-7)
        loss = -(
            np.where(model_pdf.label, 0.75, 0.25)
            * (1 - true_class_prob) ** 2
            * np.log(true_class_prob)
        ).mean()
        expected = [
            loss,
            ((model_pdf.score >= 0.5) == model_pdf.label).mean(),
            model.auc_roc,
        ]
        assert [
            float(last[f"test_{name}"]) for name in ("loss", "accuracy", "auc")
        ] == pytest.approx(expected)
        assert 0 <= float(last["train_loss"]) < float(first["train_loss"])


def test_builds_windows_and_model_per_horizon(spark, medium_dir, tmp_path):
    rows = (
        training.early_warning_by_horizon(spark, medium_dir, str(tmp_path))
        .orderBy("horizon")
        .collect()
    )
    assert [row.horizon for row in rows] == [1, 2, 3, 4, 5, 6]
    for row, min_auc in zip(rows, (0.75, 0.65, 0.6, 0, 0, 0)):
        labels_sql = f"""
            SELECT record_id, lead(churn, {row.horizon}) OVER history AS label
            FROM policy_months WHERE pol_num IS NOT NULL
            WINDOW history AS (PARTITION BY pol_num ORDER BY year_month_trans NULLS LAST, record_id)
            QUALIFY row_number() OVER history >= 6 AND label IN (0, 1)"""
        labels = (
            run_sql(labels_sql, medium_dir).to_pandas().set_index("record_id").label
        )
        scores = pq.read_table(
            tmp_path / "horizon_scores" / f"horizon={row.horizon}"
        ).to_pandas()
        assert scores.label.tolist() == labels[scores.end_record_id].tolist()
        assert row[1:4] == (4 * len(labels) // 5, len(scores), scores.label.sum())
        assert (
            row.auc_roc
            == pytest.approx(brute_force.compute_roc_auc(scores.label, scores.score))
            and row.auc_roc >= min_auc
        )


def test_profile_writes_every_report(spark, small_dir, tmp_path):
    num_rows = (
        profiling.profile_report(spark, small_dir, str(tmp_path)).first().num_rows
    )
    reports = {path.name: brute_force.read_report(path) for path in tmp_path.iterdir()}
    assert len(reports) == 8 and all(reports.values())
    assert reports["overview"][0]["num_rows"] == str(num_rows)
    ratios = [float(row["missing_ratio"]) for row in reports["missing_report"]]
    assert ratios == sorted(ratios, reverse=True)
    assert sum(
        float(row["proportion"]) for row in reports["churn_distribution"]
    ) == pytest.approx(1)
    assert (
        0.95 * num_rows
        < sum(int(row["records"]) for row in reports["churn_rate_by_month"])
        <= num_rows
    )


def test_reloaded_model_reproduces_scores(spark, medium_dir, tmp_path):
    scores = training.save_reload_score(spark, medium_dir, str(tmp_path)).toArrow()
    latest_sql = """
        SELECT pol_num, record_id AS end_record_id, churn AS last_churn FROM policy_months WHERE pol_num IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY pol_num ORDER BY year_month_trans NULLS LAST, record_id)
                = greatest(6, count(*) OVER (PARTITION BY pol_num))"""
    assert_same_rows(
        scores.select(["pol_num", "end_record_id", "last_churn"]),
        run_sql(latest_sql, medium_dir),
    )
    assert scores["score"].equals(scores["score_before_saving"])
    assert brute_force.compute_roc_auc(scores["last_churn"], scores["score"]) >= 0.75
