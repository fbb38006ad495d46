"""Data quality checks for issues in a policy's records that silently distort its history features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, expr, when

from lapsewatch.functions.periods import is_valid_month, month_index
from lapsewatch.runtime import broadcast_if_small, checkpoint_table


def audit_policies(records: DataFrame) -> DataFrame:
    """Per policy, count invalid months and labels, duplicates, gaps, late-arriving records and records after churn.

    Records are first aggregated to one row per policy and valid month, so a policy's rows in any
    task are bounded by the number of months. Records with a null policy number form one group.
    """
    period = col("year_month_trans")
    dated_records = records.withColumn(
        "month", when(is_valid_month(period), month_index(period))
    )
    policy_stats = checkpoint_table(
        _aggregate_by_policy(_aggregate_by_month(dated_records))
    )

    # Row-level checks are only needed for months recorded partly before and partly after a later month.
    mixed_months = broadcast_if_small(
        policy_stats.selectExpr("pol_num AS policy", "inline(mixed_months)")
    )
    late_counts = (
        dated_records.join(
            mixed_months,
            expr(
                "pol_num <=> policy AND month = mixed_month AND record_id > overtaken_at"
            ),
        )
        .groupBy("policy")
        .agg(count("*").alias("late_in_mixed_months"))
    )
    return policy_stats.join(
        late_counts, expr("pol_num <=> policy"), "left"
    ).selectExpr(
        *(
            "pol_num",
            "records",
            "bad_months",
            "bad_labels",
            "repeated_records",
            "gap_months",
        ),
        "late_records + coalesce(late_in_mixed_months, 0) AS late_records",
        "after_churn",
    )


def _aggregate_by_month(dated_records: DataFrame) -> DataFrame:
    monthly_stats = dated_records.groupBy("pol_num", "month").agg(
        count("*").alias("records"),
        expr("count_if(churn IS NULL OR churn NOT IN (0, 1)) AS bad_labels"),
        expr("bool_or(churn = 1) AS churned"),
        F.min("record_id").alias("first_id"),
        F.max("record_id").alias("last_id"),
    )
    policy_window = Window.partitionBy("pol_num").orderBy(desc_nulls_last("month"))
    later_months = policy_window.rowsBetween(Window.unboundedPreceding, -1)
    all_months = policy_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return monthly_stats.withColumns(
        {
            "overtaken_at": when(
                col("month").isNotNull(), F.min("first_id").over(later_months)
            ),
            "first_churn": F.min(when(col("churned"), col("month"))).over(all_months),
        }
    )


def _aggregate_by_policy(monthly_stats: DataFrame) -> DataFrame:
    agg_exprs = [
        "sum(records) AS records",
        "sum(if(month IS NULL, records, 0)) AS bad_months",
        "sum(bad_labels) AS bad_labels",
        "sum(if(month IS NULL, 0, records - 1)) AS repeated_records",
        "coalesce(max(month) - min(month) + 1 - count(month), 0) AS gap_months",
        "sum(if(first_id > overtaken_at, records, 0)) AS late_records",
        "sum(if(month > first_churn, records, 0)) AS after_churn",
        "collect_list(struct(month AS mixed_month, overtaken_at))"
        " FILTER (WHERE overtaken_at BETWEEN first_id AND last_id) AS mixed_months",
    ]
    return monthly_stats.groupBy("pol_num").agg(*map(expr, agg_exprs))
