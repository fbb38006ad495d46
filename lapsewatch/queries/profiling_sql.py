"""The profiling queries in DuckDB SQL."""

from lapsewatch.queries.common_sql import expand_template, monthly_churn, is_valid_month
from lapsewatch.queries.loading_sql import ACCEPTED_FIELDS
from lapsewatch.schema import MEASURE_COLUMNS

_NUMERIC_COLUMNS = ("pol_num", "year_month_trans", "churn", *MEASURE_COLUMNS)
_STRING_COLUMNS = ("insur_type", "agent_code", "remark")

NUMERIC_CELLS = f"""
SELECT *, CASE WHEN isfinite(raw) THEN raw END AS value FROM (
  SELECT record_id, churn, unnest([{expand_template("'@'", _NUMERIC_COLUMNS)}]) AS column_name,
         unnest([{expand_template("@::DOUBLE", _NUMERIC_COLUMNS)}]) AS raw
  FROM policy_months)"""

_QUARTILES = expand_template("quantile_cont(value, 0.@) AS q@", (25, 50, 75))
_SUMMARY_STATS = f"""avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS min_value, {_QUARTILES}, max(value) AS max_value"""
_PEARSON = "CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END"

TABLE_OVERVIEW = """
SELECT (SELECT count(*) FROM policy_months) AS num_rows, count(*)::INT AS num_columns,
       (count(*) FILTER (column_type <> 'VARCHAR'))::INT AS num_numerical,
       (count(*) FILTER (column_type = 'VARCHAR'))::INT AS num_categorical
FROM (DESCRIBE SELECT * EXCLUDE (record_id) FROM policy_months)"""

_NUMERIC_MISSING_COUNTS = "SELECT '@', 'numeric', count(*), count(*) FILTER (@ IS NULL OR isnan(@::DOUBLE)) FROM policy_months"
_STRING_MISSING_COUNTS = (
    "SELECT '@', 'categorical', count(*), count(*) - count(@) FROM policy_months"
)

MISSING_REPORT = f"""
SELECT *, missing_count / nullif(num_rows, 0) AS missing_ratio,
       CAST(row_number() OVER (ORDER BY missing_count DESC, column_name) AS INT) AS missing_rank
FROM ({expand_template(_NUMERIC_MISSING_COUNTS, _NUMERIC_COLUMNS, " UNION ALL ")} UNION ALL {expand_template(_STRING_MISSING_COUNTS, _STRING_COLUMNS, " UNION ALL ")})
     AS gaps(column_name, kind, num_rows, missing_count)"""

NUMERIC_SUMMARY = f"""
SELECT column_name, count(value) AS value_count, count(*) FILTER (isinf(raw)) AS infinite_count, {_SUMMARY_STATS}
FROM (SELECT unnest([{expand_template("'@'", _NUMERIC_COLUMNS)}]) AS column_name) LEFT JOIN ({NUMERIC_CELLS}) USING (column_name)
GROUP BY column_name"""

CATEGORICAL_SUMMARY = expand_template(
    """
SELECT '@' AS column_name, count(*) AS unique_values, first(@ ORDER BY n DESC, @) AS most_frequent,
       coalesce(max(n), 0) AS most_frequent_count
FROM (SELECT @, count(*) AS n FROM policy_months WHERE @ IS NOT NULL GROUP BY @)""",
    _STRING_COLUMNS,
    " UNION ALL ",
)

CHURN_DISTRIBUTION = """
SELECT churn, count(*) AS records, count(*) / sum(count(*)) OVER () AS proportion
FROM policy_months WHERE churn IS NOT NULL GROUP BY churn"""

BOX_STATS_BY_LABEL = f"""
WITH cells AS (SELECT * FROM ({NUMERIC_CELLS}) WHERE column_name <> 'churn' AND value IS NOT NULL),
boxes AS (
  SELECT column_name, churn, {_QUARTILES}, q25 - 1.5 * (q75 - q25) AS low, q75 + 1.5 * (q75 - q25) AS high
  FROM cells GROUP BY column_name, churn)
SELECT column_name, churn, count(*) AS value_count, q25, q50, q75,
       least(min(value) FILTER (value >= low), q25) AS whisker_low,
       greatest(max(value) FILTER (value <= high), q75) AS whisker_high,
       count(*) FILTER (value < low) AS low_outliers, count(*) FILTER (value > high) AS high_outliers
FROM cells JOIN boxes USING (column_name, churn) GROUP BY column_name, churn, q25, q50, q75"""

CORRELATION_MATRIX = f"""
WITH cells AS (SELECT * FROM ({NUMERIC_CELLS}) WHERE value IS NOT NULL),
names AS (SELECT unnest([{expand_template("'@'", _NUMERIC_COLUMNS)}]) AS name),
found AS (
  SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS pairs, {_PEARSON} AS correlation
  FROM cells a JOIN cells b USING (record_id) GROUP BY ALL)
SELECT column_a, column_b, coalesce(pairs, 0) AS pairs, correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a, names b) LEFT JOIN found USING (column_a, column_b)"""

CHURN_RATE_BY_MONTH = monthly_churn("policy_months")

PANEL_QUALITY_AUDIT = f"""
WITH dated AS (
  SELECT *, CASE WHEN {is_valid_month("year_month_trans")}
                 THEN year_month_trans // 100 * 12 + year_month_trans % 100 END AS month_no
  FROM policy_months),
placed AS (
  SELECT *, max(month_no) OVER (PARTITION BY pol_num ORDER BY record_id) AS reached,
         min(month_no) FILTER (churn = 1) OVER (PARTITION BY pol_num) AS first_churn
  FROM dated)
SELECT pol_num, count(*) AS records, count(*) - count(month_no) AS bad_months,
       count(*) FILTER (churn IS NULL OR churn NOT IN (0, 1)) AS bad_labels,
       count(month_no) - count(DISTINCT month_no) AS repeated_records,
       coalesce(max(month_no) - min(month_no) + 1 - count(DISTINCT month_no), 0) AS gap_months,
       count(*) FILTER (month_no < reached) AS late_records, count(*) FILTER (month_no > first_churn) AS after_churn
FROM placed GROUP BY pol_num"""

PROFILE_REPORT = f"""
WITH fields AS MATERIALIZED {ACCEPTED_FIELDS},
kinds AS (
  SELECT column_name, CASE WHEN count(field) = count(number) THEN 'numeric' ELSE 'categorical' END AS kind,
         (SELECT count(DISTINCT line_id) FROM fields) AS num_rows, count(field) AS present
  FROM fields GROUP BY column_name),
cells AS (
  SELECT line_id, column_name, number AS value
  FROM fields JOIN kinds USING (column_name) WHERE kind = 'numeric' AND isfinite(number)),
numbers AS (SELECT column_name, {_SUMMARY_STATS} FROM cells GROUP BY column_name),
texts AS (
  SELECT column_name, count(*) AS unique_values, first(field ORDER BY n DESC, field) AS most_frequent
  FROM (SELECT column_name, field, count(*) AS n FROM fields JOIN kinds USING (column_name)
        WHERE kind = 'categorical' AND field IS NOT NULL GROUP BY ALL)
  GROUP BY column_name),
with_churn AS (
  SELECT a.column_name, {_PEARSON} AS churn_corr
  FROM cells a JOIN cells b USING (line_id) WHERE b.column_name = 'churn' GROUP BY ALL)
SELECT *
FROM (SELECT column_name, kind, num_rows, num_rows - present AS missing_count, missing_count / num_rows AS missing_ratio
      FROM kinds)
LEFT JOIN numbers USING (column_name) LEFT JOIN texts USING (column_name) LEFT JOIN with_churn USING (column_name)"""
