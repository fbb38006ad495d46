"""The feature queries in DuckDB SQL."""

from lapsewatch.queries.common_sql import (
    POLICY_HISTORIES,
    HISTORY_WINDOW_SPEC,
    expand_template,
)
from lapsewatch.schema import ATTRIBUTE_COLUMNS, MEASURE_COLUMNS

_TRACKED_AMOUNTS = ("prem_amt", "pos_amt", "claim_amt")
_TRAILING_WINDOW = (
    f"OVER ({HISTORY_WINDOW_SPEC} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)"
)

_RATIO_AND_FLAGS = f"""
  CASE WHEN prem_amt = -1 THEN CASE WHEN claim_amt > 0 THEN 5 WHEN claim_amt < 0 THEN 0 END
       WHEN isinf(claim_amt) AND isinf(prem_amt) THEN NULL
       ELSE least(greatest(claim_amt / (prem_amt + 1), 0), 5) END AS claim_ratio,
  {expand_template("ln(1 + greatest(@, 0)) AS @_log", ("prem", *_TRACKED_AMOUNTS))},
  (claim_count > 0)::INT AS has_claim, (pos_amt > 0)::INT AS has_pos_amt,
  CASE WHEN pay_freq_type BETWEEN 1 AND 5 THEN [12, 4, 2, 1, 1][pay_freq_type] ELSE 0 END AS pay_freq_num,
  (pay_freq_num <= 1)::INT AS is_single_pay"""
_LAGS = ", ".join(
    f"lag(@, {lag}) OVER ({HISTORY_WINDOW_SPEC}) AS @_lag{lag}" for lag in (1, 2, 3)
)
_ROLLING_STATS = f"""avg(CASE WHEN isfinite(@) THEN @ END) {_TRAILING_WINDOW} AS @_roll3,
  stddev_samp(CASE WHEN isfinite(@) THEN @ END) {_TRAILING_WINDOW} AS @_std3"""
_DELTA_FEATURES = "nullif(@ - @_lag1, 'NaN'::DOUBLE) AS @_delta1, coalesce(@ < @_lag1, false)::INT AS @_decline_flag"
_COUNTERS = f"""CAST(sum((prem_amt = 0)::INT) {_TRAILING_WINDOW} AS INT) AS zero_prem_3m,
  row_number() OVER ({HISTORY_WINDOW_SPEC}) AS policy_age_month,
  (policy_age_month = 1)::INT AS is_first_month,
  CAST(sum(declined) OVER ({HISTORY_WINDOW_SPEC} ROWS 2 PRECEDING) AS INT) AS prem_decline_streak"""
_CUMULATIVE_CLAIMS = f"sum((claim_count > 0)::INT) OVER ({HISTORY_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)::BIGINT AS months_since_claim"
_PER_AMOUNT_FEATURES = expand_template(
    f"{_LAGS}, {_ROLLING_STATS}, {_DELTA_FEATURES}", _TRACKED_AMOUNTS
)


def _with_declines(source: str) -> str:
    decline_flag = (
        f"coalesce(prem_amt < lag(prem_amt) OVER ({HISTORY_WINDOW_SPEC}), false)::INT"
    )
    return f"(SELECT *, {decline_flag} AS declined FROM {source})"


def history_features(source: str) -> str:
    """Return a subquery that computes all history features for the rows in ``source``."""
    return f"(SELECT record_id, pol_num, {_PER_AMOUNT_FEATURES}, {_COUNTERS}, {_CUMULATIVE_CLAIMS} FROM {_with_declines(source)})"


RECORD_FEATURES = f"""
SELECT record_id, {_RATIO_AND_FLAGS}, (prem_amt = 0)::INT AS zero_prem_flag, has_claim AS claim_event
FROM {POLICY_HISTORIES}"""

LAG_FEATURES = f"SELECT record_id, pol_num, {expand_template(f'{_LAGS}, {_DELTA_FEATURES}', _TRACKED_AMOUNTS)} FROM {POLICY_HISTORIES}"

ROLLING_FEATURES = f"SELECT record_id, pol_num, {expand_template(_ROLLING_STATS, _TRACKED_AMOUNTS)} FROM {POLICY_HISTORIES}"

BEHAVIOUR_COUNTERS = f"SELECT record_id, pol_num, {_COUNTERS}, {_CUMULATIVE_CLAIMS} FROM {_with_declines(POLICY_HISTORIES)}"

_PRODUCT_FREQUENCY = "nullif(count(insur_type) OVER (PARTITION BY insur_type), 0) / count(insur_type) OVER () AS insur_type_freq"

FREQUENCY_ENCODE = (
    f"SELECT record_id, insur_type, {_PRODUCT_FREQUENCY} FROM {POLICY_HISTORIES}"
)

# Avoid the built-in median: its interpolation gives incorrect results between infinite values.
_MEDIAN = (
    "nullif(quantile_disc(@, 0.5) / 2 - quantile_disc(-(@), 0.5) / 2, 'NaN'::DOUBLE)"
)


def _impute_sql(source: str, columns) -> str:
    """Return a subquery that median-imputes ``columns`` of ``source``: missing values first, then non-finite ones."""
    return f"""(
  WITH known AS MATERIALIZED (
    SELECT * REPLACE ({expand_template("if(isnan(@::DOUBLE), NULL, @::DOUBLE) AS @", columns)}) FROM {source}),
  first_medians AS (SELECT {expand_template(_MEDIAN + " AS @", columns)} FROM known),
  half AS MATERIALIZED (SELECT k.* REPLACE ({expand_template("coalesce(k.@, m.@) AS @", columns)}) FROM known k, first_medians m),
  second_medians AS (SELECT {expand_template("median(@) FILTER (isfinite(@)) AS @", columns)} FROM half)
  SELECT h.* REPLACE ({expand_template("CASE WHEN isfinite(h.@) THEN h.@ ELSE m.@ END AS @", columns)})
  FROM half h, second_medians m)"""


_MISSING_FLAG = "coalesce(isnan(@::DOUBLE), true)::INT AS @_miss"
_FLAGGED_ATTRIBUTES = f"(SELECT record_id, {expand_template('@', ATTRIBUTE_COLUMNS)}, {expand_template(_MISSING_FLAG, ATTRIBUTE_COLUMNS)} FROM {POLICY_HISTORIES})"

MEDIAN_IMPUTE = f"SELECT * FROM {_impute_sql(_FLAGGED_ATTRIBUTES, ATTRIBUTE_COLUMNS)}"

_SUFFIXES = ("lag1", "lag2", "lag3", "roll3", "std3", "delta1", "decline_flag")
FEATURES = (
    *MEASURE_COLUMNS,
    *("claim_ratio", "prem_log", "prem_amt_log", "pos_amt_log", "claim_amt_log"),
    *("has_claim", "has_pos_amt", "pay_freq_num", "is_single_pay"),
    *(f"{amount}_{suffix}" for amount in _TRACKED_AMOUNTS for suffix in _SUFFIXES),
    *(
        "zero_prem_flag",
        "zero_prem_3m",
        "policy_age_month",
        "is_first_month",
        "prem_decline_streak",
    ),
    *("claim_event", "months_since_claim", "insur_type_freq"),
)
_INTEGER_FEATURE_PREFIXES = (
    "has_",
    "is_",
    "pay_freq_num",
    "policy_age",
    "prem_decline",
    "claim_event",
    "months_since",
)
_DOUBLE_FEATURES = [
    name
    for name in FEATURES
    if not name.startswith(_INTEGER_FEATURE_PREFIXES) and not name.endswith("_flag")
]
_STRING_COLUMNS = ("insur_type", "agent_code", "remark")
_FLAG_ORDER = (
    *(
        "year_month_trans",
        "pay_freq_type",
        "insur_type",
        "insured_age",
        "sum_assured",
        "agent_code",
        "remark",
    ),
    *_DOUBLE_FEATURES[len(MEASURE_COLUMNS) :],
)
_MISSING_COLUMN_CASES = (
    expand_template("CASE WHEN @ IS NULL THEN '@' END", _STRING_COLUMNS)
    + ", "
    + expand_template(
        "CASE WHEN coalesce(isnan(@::DOUBLE), true) THEN '@' END",
        [n for n in _FLAG_ORDER if n not in _STRING_COLUMNS],
    )
)
_UNIMPUTED_FEATURES = f"""(
  SELECT record_id, pol_num, year_month_trans, churn, {expand_template("@", FEATURES)},
         list_sort(list_filter([{_MISSING_COLUMN_CASES}], lambda name: name IS NOT NULL)) AS missing
  FROM (SELECT *, {_RATIO_AND_FLAGS}, (prem_amt = 0)::INT AS zero_prem_flag, has_claim AS claim_event,
               {_PER_AMOUNT_FEATURES}, {_COUNTERS}, {_CUMULATIVE_CLAIMS}, {_PRODUCT_FREQUENCY}
        FROM {_with_declines(POLICY_HISTORIES)}))"""

FEATURE_TABLE = f"SELECT * FROM {_impute_sql(_UNIMPUTED_FEATURES, _DOUBLE_FEATURES)}"

_FEATURE_NAMES = f"""unnest([{expand_template("'@'", FEATURES)}]) AS feature"""
FEATURE_CELLS = (
    f"""{_FEATURE_NAMES}, unnest([{expand_template("@::DOUBLE", FEATURES)}]) AS value"""
)


def unpivot_inputs_sql(table: str) -> str:
    """Return a subquery that unpivots ``table`` to one row per record and model input, including missing flags."""
    return f"""(
  SELECT record_id, {FEATURE_CELLS} FROM {table}
  UNION ALL
  SELECT record_id, name || '_miss', list_contains(missing, name)::DOUBLE
  FROM {table}, (SELECT DISTINCT unnest(missing) AS name FROM {table}))"""


FEATURE_MANIFEST = f"""
WITH unfilled AS MATERIALIZED {_UNIMPUTED_FEATURES},
cells AS (SELECT record_id, feature, nullif(value, 'NaN'::DOUBLE) AS value FROM {unpivot_inputs_sql("unfilled")})
SELECT feature,
       CAST(row_number() OVER (
         ORDER BY list_position([{expand_template("'@'", FEATURES)}, {expand_template("'@_miss'", _FLAG_ORDER)}], feature)
       ) AS INT) AS feature_position,
       CASE WHEN feature_position <= 8 THEN 'raw' WHEN feature_position <= 46 THEN 'derived' ELSE 'flag' END AS origin,
       count(record_id) - count(value) AS missing_count, count(*) FILTER (isinf(value)) AS infinite_count,
       {expand_template(_MEDIAN, ["value"])} AS median
FROM cells FULL JOIN (SELECT {_FEATURE_NAMES}) USING (feature) GROUP BY feature"""

FEATURE_CHURN_CORRELATION = f"""
WITH paired AS (SELECT *, lead(churn) OVER ({HISTORY_WINDOW_SPEC}) AS label FROM ({FEATURE_TABLE}))
SELECT feature, count(label) AS pairs, avg(value) FILTER (label = 0) AS mean_stayed,
       avg(value) FILTER (label = 1) AS mean_churned,
       CASE WHEN min(value) < max(value) AND min(label) < max(label) THEN corr(value, label) END AS correlation
FROM (SELECT label, {FEATURE_CELLS} FROM paired WHERE label IN (0, 1))
RIGHT JOIN (SELECT {_FEATURE_NAMES}) USING (feature) GROUP BY feature"""

_FITTED_COLUMNS = (*ATTRIBUTE_COLUMNS, "insur_type_freq")

FITTED_TRANSFORM_APPLY = f"""
WITH history AS (SELECT *, {_PRODUCT_FREQUENCY} FROM {POLICY_HISTORIES}),
medians AS (SELECT {expand_template("median(@::DOUBLE) FILTER (isfinite(@::DOUBLE)) AS @", _FITTED_COLUMNS)} FROM history),
messages AS (
  SELECT *, {expand_template(_MISSING_FLAG, _FITTED_COLUMNS)}
  FROM (SELECT DISTINCT * FROM policy_feed)
  LEFT JOIN (SELECT DISTINCT insur_type, insur_type_freq FROM history) USING (insur_type))
SELECT feed_id, {expand_template("CASE WHEN isfinite(f.@::DOUBLE) THEN f.@ ELSE m.@ END AS @", _FITTED_COLUMNS)}, {expand_template("@_miss", _FITTED_COLUMNS)}
FROM messages f, medians m"""

UNIMPUTED_FEATURE_CELLS = f"SELECT {FEATURE_CELLS} FROM {_UNIMPUTED_FEATURES}"
