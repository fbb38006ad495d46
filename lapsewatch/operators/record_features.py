"""Row-level features computed from a single record."""

from pyspark.sql import DataFrame

from lapsewatch.functions import sql

# Payments per year for each pay_freq_type: monthly, quarterly, half-yearly, yearly, single, none.
PAYMENTS_PER_YEAR = {1: 12, 2: 4, 3: 2, 4: 1, 5: 1, 6: 0}
MAX_CLAIM_RATIO = 5
LOG_AMOUNT_COLUMNS = ("prem", "prem_amt", "pos_amt", "claim_amt")

# A premium of -1 causes division by zero: the ratio is then infinite with the claim's sign, or undefined.
_CLAIM_RATIO = (
    f"coalesce(try_divide(claim_amt, prem_amt + 1), claim_amt * {sql.INFINITY})"
)
_PAY_FREQ_CASES = " ".join(
    f"WHEN {code} THEN {payments}" for code, payments in PAYMENTS_PER_YEAR.items()
)
_PAYMENTS_PER_YEAR_EXPR = f"CASE pay_freq_type {_PAY_FREQ_CASES} ELSE 0 END"

RECORD_FEATURES = {
    "claim_ratio": f"if(isnan({_CLAIM_RATIO}), NULL, least(greatest(0D, {_CLAIM_RATIO}), {MAX_CLAIM_RATIO}D))",
    **{
        f"{amount}_log": f"log1p(greatest(0D, {amount}))"
        for amount in LOG_AMOUNT_COLUMNS
    },
    "has_claim": sql.flag("claim_count > 0"),
    "has_pos_amt": sql.flag("pos_amt > 0"),
    "pay_freq_num": _PAYMENTS_PER_YEAR_EXPR,
    "is_single_pay": sql.flag(f"{_PAYMENTS_PER_YEAR_EXPR} <= 1"),
    "zero_prem_flag": sql.flag("prem_amt = 0"),
    "claim_event": sql.flag("claim_count > 0"),
}


def with_record_features(records: DataFrame) -> DataFrame:
    """Add the claim ratio, log amounts, payment frequency and activity flags to ``policy_records`` output."""
    return records.selectExpr("*", *sql.alias_expressions(RECORD_FEATURES))
