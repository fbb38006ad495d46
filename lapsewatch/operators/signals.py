"""Feature statistics comparing policies that are about to lapse with the rest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, inline, posexplode, var_pop

from lapsewatch.functions import sql
from lapsewatch.functions.windows import step_name
from lapsewatch.operators.columns import unpivot_to_cells, with_null_cells
from lapsewatch.operators.history import policy_records, with_history_features
from lapsewatch.schema import WINDOW_STEPS


def churn_by_recent_payments(
    records: DataFrame, steps: int = WINDOW_STEPS
) -> DataFrame:
    """Compute the next-record churn rate by recent missed payment count and premium decline streak."""
    payment_cols = ["zero_prem_3m", "prem_decline_streak"]
    features_df = with_history_features(
        policy_records(records), [*payment_cols, "policy_age_month"], labels_ahead=[1]
    )
    return (
        features_df.filter(f"policy_age_month >= {steps} AND churn_ahead1 IN (0, 1)")
        .groupBy(payment_cols)
        .agg(count("*").alias("windows"), F.sum("churn_ahead1").alias("churners"))
        .withColumn("churn_rate", col("churners") / col("windows"))
    )


def label_correlations(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean per ``label`` (0 or 1) and its Pearson correlation with the label.

    For class proportions p and q, this is the point-biserial correlation: the difference in class
    means times sqrt(p * q), divided by the feature's standard deviation. It needs only a mean and
    variance per label. Values are shifted by those of one row to avoid precision loss at large offsets.
    """
    value_exprs = [f"double({sql.quote_identifier(name)})" for name in features]
    reference_values = sql.array(
        sql.double_literal(value or 0)
        for value in samples.selectExpr(*value_exprs).first() or [0]
    )
    shifted_value = expr(f"value - {reference_values}[column_index]")
    label_stats_df = (
        unpivot_to_cells(samples, value_exprs, keep=["label"])
        .groupBy("column_index", "label")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            avg(shifted_value).alias("mean_offset"),
            var_pop(shifted_value).alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    agg_exprs = {
        "pairs": "coalesce(sum(n), 0)",
        "mean_stayed": "max(mean) FILTER (WHERE label = 0)",
        "mean_churned": "max(mean) FILTER (WHERE label = 1)",
        "difference": "max(mean_offset) FILTER (WHERE label = 1) - max(mean_offset) FILTER (WHERE label = 0)",
        "churn_share": "sum(label * n) / sum(n)",
        "within_labels": "sum(variance * n) / sum(n)",
        "varies": "min(low) < max(high)",
    }
    return (
        with_null_cells(label_stats_df, len(features))
        .groupBy("column_index")
        .agg(*map(expr, sql.alias_expressions(agg_exprs)))
        .withColumn("gap", expr("difference * sqrt(churn_share * (1 - churn_share))"))
        .selectExpr(
            f"{sql.name_at('column_index', features)} AS feature",
            "pairs",
            "mean_stayed",
            "mean_churned",
            "if(varies, try_divide(gap, sqrt(within_labels + gap * gap)), NULL) AS correlation",
        )
    )


def mean_feature_sequences(
    df: DataFrame, features: Sequence[str], steps: int = WINDOW_STEPS
) -> DataFrame:
    """Compute each feature's mean at each step of the labelled windows, overall and per label.

    ``df`` must contain ``policy_age_month`` and the labels 1 to ``steps`` records ahead. Windows
    are not materialized. Instead, records are pre-aggregated by label pattern: for each step, the
    label of the window containing the record at that step. There are at most 3 ** steps patterns.
    """

    def window_label_expr(step: int) -> str:
        """Return SQL for the label of the window containing the record at this step, or null if there is none."""
        label_col = f"churn_ahead{steps - step}"
        return f"if(policy_age_month > {step} AND {label_col} IN (0, 1), {label_col}, NULL)"

    def mean_where(condition: str) -> Column:
        return expr(
            f"sum(total) FILTER (WHERE {condition}) / sum(records) FILTER (WHERE {condition})"
        )

    label_pattern = expr(sql.array(map(window_label_expr, range(steps))))
    sum_exprs = (
        sql.struct(
            feature=sql.text(name), total=f"sum(double({sql.quote_identifier(name)}))"
        )
        for name in features
    )
    step_totals_df = (
        df.groupBy(label_pattern.alias("role"))
        .agg(count("*").alias("records"), expr(sql.array(sum_exprs)).alias("totals"))
        .select("records", "totals", posexplode("role").alias("at", "label"))
        .filter("label IS NOT NULL")
        .select(
            step_name(col("at"), steps).alias("step"),
            "label",
            "records",
            inline("totals"),
        )
    )
    return step_totals_df.groupBy("step", "feature").agg(
        F.sum("records").alias("windows"),
        mean_where("true").alias("mean_all"),
        mean_where("label = 0").alias("mean_stayed"),
        mean_where("label = 1").alias("mean_churned"),
    )
