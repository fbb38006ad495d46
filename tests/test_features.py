"""Feature and window tests using a single policy small enough to verify by hand."""

import pytest
from pyspark.sql.functions import expr, lit
from lapsewatch.operators.preparation import (
    FittedPreprocessor,
    derive_features,
    prepare_features,
)
from lapsewatch.plans.features import build_feature_table
from lapsewatch.runtime import create_local_dataframe
from lapsewatch.sources.tables import read_table
from tests.compare import assert_same_rows

MONTHS = [1, 2, 3, 4, 6, 7, 8, 9, 10]
PAID = [100, 80, 0, 0, 120, 60, 30, 0, 0]
CLAIMS = [0, 1, 0, 0, 2, 0, 0, 0, 1]


@pytest.fixture
def policy(spark):
    rows = [
        (-month, 202400 + month, paid, claims)
        for month, paid, claims in zip(MONTHS, PAID, CLAIMS)
    ]
    schema = (
        "record_id bigint, year_month_trans int, prem_amt double, claim_count double"
    )
    return create_local_dataframe(spark, rows, schema).selectExpr(
        "*",
        "1L AS pol_num",
        "100D AS prem",
        "0D AS pos_amt",
        "0D AS claim_amt",
        "1 AS pay_freq_type",
        "0 AS churn",
    )


def test_history_features(policy):
    actual = (
        derive_features(policy).rows.orderBy("year_month_trans").toArrow().to_pydict()
    )
    assert actual["prem_amt_lag1"] == [None, *PAID[:-1]]
    assert actual["prem_amt_roll3"] == pytest.approx(
        [None, 100, 90, 60, 26.666667, 40, 60, 70, 30]
    )
    assert actual["prem_amt_std3"] == pytest.approx(
        [None, None, 14.142136, 52.915026, 46.188022, 69.282032, 60, 45.825757, 30]
    )
    assert actual["prem_amt_delta1"] == [None, -20, -80, 0, 120, -60, -30, -30, 0]
    assert actual["prem_amt_decline_flag"] == [0, 1, 1, 0, 0, 1, 1, 1, 0]
    assert actual["zero_prem_3m"] == [None, 0, 0, 1, 2, 2, 1, 0, 1]
    assert actual["prem_decline_streak"] == [0, 1, 2, 2, 1, 1, 2, 3, 2]
    assert actual["months_since_claim"] == [0, 1, 1, 1, 2, 2, 2, 2, 3]


def test_features_do_not_leak_future_records(policy):
    until_june = "year_month_trans <= 202406"
    assert_same_rows(
        derive_features(policy).rows.filter(until_june),
        derive_features(policy.filter(until_june)).rows,
    )


def test_missing_required_columns_raise(policy):
    with pytest.raises(ValueError, match="prem, claim_amt"):
        derive_features(policy.drop("prem", "claim_amt"))


def test_input_schema_determines_features(policy):
    extras = {
        "riders": expr("if(prem_amt > 0, 3, NULL)"),
        "channel": lit(None).cast("string"),
        "prem": lit("1d"),
    }
    features_df, preprocessor = prepare_features(policy.withColumns(extras))
    assert "insur_type_freq" not in preprocessor.model_inputs
    assert {"riders", "riders_miss", "channel_miss"} <= set(preprocessor.model_inputs)
    assert (
        features_df.filter("riders = 3 AND channel_miss = 1 AND prem = 0").count() == 9
    )


def test_reloaded_preprocessor_reproduces_feature_table(spark, odd_dir, tmp_path):
    records_df = read_table(spark, odd_dir, "policy_months")
    stored_df, preprocessor = build_feature_table(records_df, str(tmp_path))
    assert stored_df.columns[4:] == preprocessor.model_inputs
    reloaded = FittedPreprocessor.load(spark, str(tmp_path / "preparation"))
    assert_same_rows(
        reloaded.apply(derive_features(records_df).rows).select(stored_df.columns),
        stored_df,
        tolerance=0,
    )
