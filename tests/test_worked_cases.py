"""Tests on small datasets with expected values computed by hand or in exact arithmetic, without SQL."""

import math
import random
from fractions import Fraction
from statistics import mean, variance

import pytest

from lapsewatch.operators import profiling, ranking, signals
from lapsewatch.operators.quality import audit_policies
from lapsewatch.runtime import create_local_dataframe

SCORES = [0.9, 0.8, 0.7, 0.7, 0.55, 0.4, 0.3, 0.2, 0.15, 0.02]
LABELS = [1, 0, 1, 0, 1, 0, 0, 1, 0, 0]


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        ("tiny", sample_id, *pair) for sample_id, pair in enumerate(zip(LABELS, SCORES))
    ]
    return create_local_dataframe(
        spark, rows, "model string, sample_id bigint, label int, score double"
    )


def test_roc_and_precision_recall_curves(scores):
    # Threshold -> (false positives, true positives). The ROC curve drops the collinear points at 0.4 and 0.15.
    counts = {
        0.9: (0, 1),
        0.8: (1, 1),
        0.7: (2, 2),
        0.55: (2, 3),
        0.3: (4, 3),
        0.2: (4, 4),
        0.02: (6, 4),
    }
    roc_curve = {
        row.threshold: (row.fpr, row.tpr)
        for row in ranking.roc_points(scores).collect()
    }
    assert roc_curve == {math.inf: (0, 0)} | {
        threshold: (fp / 6, tp / 4) for threshold, (fp, tp) in counts.items()
    }
    counts |= {0.4: (3, 3), 0.15: (5, 4)}
    pr_curve = {
        row.threshold: (row.precision, row.recall)
        for row in ranking.precision_recall_points(scores).collect()
    }
    assert pr_curve == {math.inf: (1, 0)} | {
        threshold: (tp / (tp + fp), tp / 4) for threshold, (fp, tp) in counts.items()
    }


def test_policy_audit_counts_data_quality_issues(spark):
    # March is duplicated, February arrives late, April and May are missing, and June is a post-churn record.
    month_labels = [
        (202401, 0),
        (202403, 0),
        (202403, 1),
        (202402, None),
        (202406, 0),
        (202413, 7),
    ]
    rows = [
        (record_id, 1, *month_label)
        for record_id, month_label in enumerate(month_labels)
    ]
    df = create_local_dataframe(
        spark, rows, "record_id bigint, pol_num bigint, year_month_trans int, churn int"
    )
    expected = {
        "records": 6,
        "bad_months": 1,
        "bad_labels": 2,
        "repeated_records": 1,
        "gap_months": 2,
    }
    assert audit_policies(df).first().asDict() == {
        "pol_num": 1,
        **expected,
        "late_records": 1,
        "after_churn": 1,
    }


def test_box_plot_statistics(spark):
    # Q1 = 2.25 and Q3 = 6.75, so the 1.5 * IQR fences are -4.5 and 13.5.
    df = create_local_dataframe(
        spark,
        [(value, 1) for value in (-5, 1, 2, 3, 4, 5, 6, 7, 13, 14)],
        "amount int, churn int",
    )
    stats = profiling.box_plot_statistics(df).first()
    assert (stats.q25, stats.q50, stats.q75, stats.whisker_low, stats.whisker_high) == (
        2.25,
        4.5,
        6.75,
        1,
        13,
    )
    assert (stats.value_count, stats.low_outliers, stats.high_outliers) == (10, 1, 1)


def test_statistics_of_extreme_values_match_exact_arithmetic(spark):
    rng = random.Random(4)
    labels = [i % 3 // 2 for i in range(600)]
    columns = {
        "label": labels,
        "offset": [9e18 + 1024 * (rng.randrange(40) + 9 * label) for label in labels],
        "huge": [rng.choice([1e40, 12.5, 3e39 * label]) for label in labels],
    }
    exact = {name: [*map(Fraction, values)] for name, values in columns.items()}
    df = create_local_dataframe(
        spark, zip(*columns.values()), "label int, offset double, huge double"
    ).repartition(5)

    def compute_correlation(a: str, b: str) -> float:
        comoment = sum(x * y for x, y in zip(exact[a], exact[b])) - len(labels) * mean(
            exact[a]
        ) * mean(exact[b])
        return (
            comoment
            / (len(labels) - 1)
            / math.sqrt(variance(exact[a]) * variance(exact[b]))
        )

    for row in profiling.describe_numbers(df).collect():
        values = exact[row.column_name]
        assert (row.mean, row.std) == pytest.approx(
            (float(mean(values)), math.sqrt(variance(values))), rel=1e-12
        )
    for row in profiling.compute_correlations(df).collect():
        assert row.correlation == pytest.approx(
            compute_correlation(row.column_a, row.column_b), abs=1e-12
        )
    for row in signals.label_correlations(df, ["offset", "huge"]).collect():
        assert row.correlation == pytest.approx(
            compute_correlation(row.feature, "label"), abs=1e-12
        )
