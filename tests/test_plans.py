"""Physical plan checks for performance problems that timings on small datasets cannot reveal."""

import re
from unittest.mock import Mock

import pytest

from lapsewatch.queries import evaluation, features, profiling, scoring, sequences
from lapsewatch.runtime import (
    BROADCAST_BYTES_SETTING,
    broadcast_if_small,
    get_persistent_partitions,
    new_temp_path,
)


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        features.lag_features,
        features.behaviour_counters,
        sequences.fixed_window_sequences,
    ],
)
def test_history_queries_shuffle_once_and_prune_columns(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert [count_operators(plan, name) for name in ("Exchange", "Sort", "Window")] == [
        1,
        1,
        1,
    ]
    assert "PushedFilters: [IsNotNull(pol_num)]" in plan and "remark" not in plan


@pytest.mark.parametrize(
    "query",
    [
        features.rolling_features,
        evaluation.ranking_metrics,
        evaluation.lift_table,
        evaluation.cost_threshold,
    ]
    + [sequences.policy_summary, scoring.logistic_attribution],
)
def test_no_python_udf_cross_join_or_single_partition(
    spark, small_dir, as_if_large, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert not re.search(
        "Python|InArrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "query",
    [profiling.correlation_matrix, profiling.approx_numeric_quartiles]
    + [profiling.approx_categorical_summary, features.approx_feature_medians],
)
def test_summaries_do_not_coalesce_scan_partitions(spark, small_dir, plan_of, query):
    assert not count_operators(plan_of(query(spark, small_dir)), "Coalesce")


@pytest.mark.parametrize(
    ("settings", "expected"), [({}, 16), ({"spark.sql.shuffle.partitions": "500"}, 500)]
)
def test_persistent_partition_count_is_independent_of_active_executors(
    settings, expected
):
    assert (
        get_persistent_partitions(
            Mock(spec=["conf"], conf=settings), "spark.lapsewatch.statePartitions"
        )
        == expected
    )


def test_policy_summary_uses_hash_aggregation(spark, small_dir, plan_of):
    assert (
        count_operators(
            plan_of(sequences.policy_summary(spark, small_dir)), "HashAggregate"
        )
        == 2
    )


@pytest.mark.parametrize(("length", "broadcast"), [(10, True), (10_000, False)])
def test_broadcast_depends_on_measured_size(
    spark, configure, plan_of, length, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES_SETTING, 5_000)
    lookup_df = broadcast_if_small(
        spark.range(3).selectExpr("id", f"repeat('a', {length}) AS name")
    )
    assert (
        "BroadcastHashJoin" in plan_of(spark.range(100).join(lookup_df, "id"))
    ) == broadcast


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    mock_spark.sparkContext.configure_mock(master="yarn", getCheckpointDir=lambda: None)
    assert new_temp_path(mock_spark, "stage").startswith("hdfs:///shared/lapsewatch-")
    mock_spark.conf.clear()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(mock_spark, "stage")
