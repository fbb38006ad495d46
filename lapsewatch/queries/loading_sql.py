"""The loading queries in DuckDB SQL."""

from lapsewatch.functions.csv_text import MISSING_MARKS
from lapsewatch.queries.common_sql import (
    LATEST_MESSAGES,
    PARSED_MESSAGES,
    parse_number,
    expand_template,
    policy_histories_sql,
    trim_whitespace,
)
from lapsewatch.queries.features_sql import history_features
from lapsewatch.schema import AMOUNT_COLUMNS, RECORD_TYPES, REQUIRED_COLUMNS

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _split_fields_sql(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
      regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1),
      lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


_VALIDATED_LINES = f"""(
  WITH headers AS (
    SELECT file_id, list_transform(names, lambda name, place: CASE
             WHEN list_position(list_transform(names, lambda n: lower(n)), lower(name)) = place THEN name END) AS header
    FROM (SELECT file_id, {_split_fields_sql("regexp_replace(raw_line, '^' || chr(65279), '')")} AS names
          FROM extract_lines WHERE line_no = 1))
  SELECT line_id, file_id, header,
         list_transform({_split_fields_sql("raw_line")},
                        lambda f: CASE WHEN f NOT IN ({expand_template("'@'", MISSING_MARKS)}) THEN f END) AS fields,
         CASE WHEN list_has_all(header, [{expand_template("upper('@')", REQUIRED_COLUMNS)}]) IS NOT TRUE THEN 'bad_header'
              WHEN fields IS NULL THEN 'bad_quoting'
              WHEN len(fields) > len(header) THEN 'too_many_fields' ELSE 'ok' END AS status
  FROM extract_lines LEFT JOIN headers USING (file_id) WHERE line_no > 1 AND raw_line <> '')"""


def _cast_column_sql(name: str, data_type: str) -> str:
    field_expr = f"(CASE WHEN status = 'ok' THEN fields[list_position(header, '{name.upper()}')] END)"
    if data_type == "string":
        return f"{field_expr} AS {name}"
    if data_type == "double":
        return f"{parse_number(field_expr)} AS {name}"
    return f"CASE WHEN ({parse_number(field_expr)}) % 1 = 0 THEN try_cast({trim_whitespace(field_expr)} AS {data_type}) END AS {name}"


CSV_EXTRACT_INGEST = f"""
SELECT line_id, file_id, status, {", ".join(_cast_column_sql(*column) for column in RECORD_TYPES.items())}
FROM {_VALIDATED_LINES}"""

ACCEPTED_FIELDS = f"""(
  SELECT *, {parse_number("field")} AS number FROM (
    SELECT line_id, file_id, lower(header[place]) AS column_name, place::INT AS column_position, fields[place] AS field
    FROM (SELECT *, unnest(generate_series(1, len(header))) AS place FROM {_VALIDATED_LINES} WHERE status = 'ok'))
  WHERE column_name IS NOT NULL)"""

CSV_SCHEMA_INFERENCE = f"""
SELECT file_id, column_name, column_position, count(field) AS present, count(field) - count(number) AS non_numbers,
       CASE WHEN present = 0 THEN 'empty' WHEN non_numbers > 0 THEN 'text'
            WHEN present = count(try_cast({trim_whitespace("field")} AS BIGINT))
                           FILTER (regexp_full_match({trim_whitespace("field")}, '[+-]?[0-9]+')) THEN 'integer'
            ELSE 'float' END AS inferred_type,
       inferred_type <> 'text' AND column_name NOT IN ('pol_num', 'year_month_trans', 'churn') AS is_feature
FROM {ACCEPTED_FIELDS} GROUP BY file_id, column_name, column_position"""

CSV_TABLE_EXPORT = f"""
SELECT * REPLACE ({expand_template("CASE WHEN NOT isnan(@) THEN @ END AS @", (*AMOUNT_COLUMNS, "sum_assured"))},
                  {expand_template("nullif(@, '') AS @", ("insur_type", "agent_code", "remark"))})
FROM policy_months"""

COERCE_AMOUNTS = f"""
SELECT feed_id, {expand_template("coalesce(m.@, 0) AS @", AMOUNT_COLUMNS)}, {expand_template("(m.@ IS NULL)::INT", AMOUNT_COLUMNS, " + ")} AS zeroed
FROM {PARSED_MESSAGES} m"""

PARSE_PERIOD = f"SELECT feed_id, period_date, year_month_trans AS period_month FROM {PARSED_MESSAGES}"

PANEL_UPSERT = f"""
WITH current AS MATERIALIZED {LATEST_MESSAGES}
SELECT record_id, 'kept' AS change, {expand_template("@", RECORD_TYPES)} FROM policy_months ANTI JOIN current USING (record_id)
UNION ALL
SELECT record_id, CASE WHEN record_id IN (SELECT record_id FROM policy_months) THEN 'updated' ELSE 'inserted' END,
       {expand_template("@", RECORD_TYPES)}
FROM current"""

INCREMENTAL_FEATURE_REFRESH = f"""
WITH merged AS MATERIALIZED ({PANEL_UPSERT}),
touched AS (
  SELECT pol_num FROM merged WHERE change <> 'kept'
  UNION
  SELECT pol_num FROM policy_months
  WHERE pol_num IS NOT NULL AND record_id IN (SELECT record_id FROM merged WHERE change = 'updated'))
SELECT record_id, pol_num, pol_num IN (SELECT pol_num FROM touched) AS touched, * EXCLUDE (record_id, pol_num)
FROM {history_features(policy_histories_sql("merged"))}"""
