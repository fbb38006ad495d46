"""Approximate results must stay within their stated error bounds."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.operators.profiling import estimate_categories
from lapsewatch.operators.quantiles import approx_quartiles
from lapsewatch.operators.ranking import estimate_ranking_metrics
from lapsewatch.queries import evaluation, features, profiling
from lapsewatch.queries.common_sql import VALID_SCORES
from lapsewatch.queries.evaluation_sql import RANKING_METRICS
from lapsewatch.queries.features_sql import UNIMPUTED_FEATURE_CELLS
from lapsewatch.queries.profiling_sql import NUMERIC_CELLS
from tests.brute_force import read_rows
from tests.compare import run_sql


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def awkward_scores() -> pa.Table:
    """Return score distributions that fixed-width bins approximate poorly."""
    rng = np.random.default_rng(0)
    labels = (rng.random(30_000) < 0.05).astype(np.int32)
    rank = (rng.normal(size=len(labels)) + 2 * labels).argsort().argsort() / len(labels)
    scores = {
        "near one": 1 - (1 - rank) * 1e-11,
        "near zero": rank**40,
        "narrow": 0.3 + rank * 1e-9,
        "plain": rank,
    }
    columns = {"sample_id": np.arange(len(labels)), "label": labels}
    return pa.concat_tables(
        pa.table(columns | {"model": [m] * len(labels), "score": s})
        for m, s in scores.items()
    )


def assert_near_quantile(
    values: np.ndarray, estimate: float | None, quantile: float
) -> None:
    if not len(values):
        assert estimate is None
        return
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values > estimate).sum() <= (1 - quantile + 0.001) * len(values) + 1


def assert_near_ranking(estimates_df, exact_metrics: pa.Table) -> None:
    actual = {row.model: row for row in estimates_df.collect()}
    assert len(actual) == len(exact_metrics)
    for expected in exact_metrics.to_pylist():
        for metric, tolerance in {
            "samples": 0,
            "churners": 0,
            "auc_roc": 0.002,
            "auc_pr": 0.01,
            "ks": 0.005,
        }.items():
            assert actual[expected["model"]][metric] == pytest.approx(
                expected[metric], abs=tolerance
            )


def assert_valid_cutoffs(cutoffs_df, scores: pa.Table) -> None:
    models = dict(list(scores.to_pandas().groupby("model")))
    rows = cutoffs_df.collect()
    assert sorted((row.model, row.top_percent) for row in rows) == [
        (m, k) for m in sorted(models) for k in (5, 10, 20)
    ]
    for row in rows:
        model_pdf = models[row.model]
        selected_pdf = model_pdf[model_pdf.score >= row.cutoff]
        assert row.cutoff in set(model_pdf.score)
        assert_near_quantile(
            model_pdf.score.to_numpy(), row.cutoff, 1 - row.top_percent / 100
        )
        assert (row.samples, row.selected) == (len(model_pdf), len(selected_pdf))
        assert row.recall == (
            selected_pdf.label.sum() / model_pdf.label.sum()
            if model_pdf.label.any()
            else None
        )


def test_quartiles(spark, data_dir):
    cells = run_sql(NUMERIC_CELLS, data_dir).to_pandas()
    rows = profiling.approx_numeric_quartiles(spark, data_dir).collect()
    assert len(rows) == 11
    for row in rows:
        values = cells.value[cells.column_name == row.column_name].dropna().to_numpy()
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        for estimate, quantile in [(row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)]:
            assert_near_quantile(values, estimate, quantile)


def test_quartiles_beyond_sketch_capacity(spark):
    row = approx_quartiles(spark.range(3_000_000), ["id"]).first()
    assert [row.q25, row.q50, row.q75] == pytest.approx(
        [750_000, 1_500_000, 2_250_000], abs=3_000
    )


def test_feature_medians(spark, data_dir):
    cells = run_sql(UNIMPUTED_FEATURE_CELLS, data_dir).to_pandas(
        strings_to_categorical=True
    )
    rows = features.approx_feature_medians(spark, data_dir).collect()
    assert len(rows) == 46
    for row in rows:
        values = cells.value[cells.feature == row.feature].to_numpy()
        finite = values[np.isfinite(values)]
        assert (row.value_count, row.to_fill) == (
            len(finite),
            len(values) - len(finite),
        )
        if len(finite):
            # The two engines round logarithms differently, which would make tied values compare unequal.
            finite[np.isclose(finite, row.fill_value, rtol=1e-14, atol=0)] = (
                row.fill_value
            )
        assert_near_quantile(finite, row.fill_value, 0.5)


def test_categorical_summary(spark, data_dir):
    records = read_rows(data_dir, "policy_months")
    rows = profiling.approx_categorical_summary(spark, data_dir).collect()
    assert [row.column_name for row in rows] == [
        "pol_num",
        "insur_type",
        "agent_code",
        "remark",
    ]
    for row in rows:
        counts = Counter(
            str(record[row.column_name])
            for record in records
            if record[row.column_name] is not None
        )
        tolerance = 0.001 * counts.total()
        assert row.value_count == counts.total()
        assert row.unique_values == pytest.approx(len(counts), rel=0.05, abs=2)
        assert row.most_frequent in (counts or [None])
        assert counts[row.most_frequent] >= max(counts.values(), default=0) - tolerance
        assert abs(row.most_frequent_count - counts[row.most_frequent]) <= tolerance


def test_categorical_summary_beyond_sketch_capacity(spark):
    df = spark.range(500_000).selectExpr("id", "if(id % 400 = 0, -1, id) AS lumpy")
    distinct, skewed = estimate_categories(df, df.columns).collect()
    assert distinct.unique_values == pytest.approx(500_000, rel=0.05)
    assert (
        0 <= int(distinct.most_frequent) < 500_000
        and distinct.most_frequent_count <= 501
    )
    assert (skewed.most_frequent, skewed.most_frequent_count) == (
        "-1",
        pytest.approx(1_250, abs=500),
    )


def test_ranking_metrics(spark, data_dir):
    assert_near_ranking(
        evaluation.approx_ranking_metrics(spark, data_dir),
        run_sql(RANKING_METRICS, data_dir),
    )


def test_cutoffs(spark, data_dir):
    scores = run_sql(f"SELECT model, label, score FROM {VALID_SCORES}", data_dir)
    assert_valid_cutoffs(evaluation.approx_risk_cutoffs(spark, data_dir), scores)
