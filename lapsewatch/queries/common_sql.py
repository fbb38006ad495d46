"""Shared DuckDB SQL fragments for the reference queries. They favour readability over performance."""

from lapsewatch.schema import AMOUNT_COLUMNS

HISTORY_WINDOW_SPEC = (
    "PARTITION BY pol_num ORDER BY year_month_trans NULLS LAST, record_id"
)


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def trim_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace."""
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def parse_number(expr: str) -> str:
    """Return SQL that parses a string as a double, yielding null if it is not numeric."""
    pattern = r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    return f"CASE WHEN regexp_full_match({trim_whitespace(expr)}, '{pattern}') THEN try_cast({trim_whitespace(expr)} AS DOUBLE) END"


def is_valid_month(month: str) -> str:
    """Return SQL that checks whether an integer is a valid yyyymm in the years 1900 to 2200."""
    return f"coalesce({month} // 100 BETWEEN 1900 AND 2200 AND {month} % 100 BETWEEN 1 AND 12, false)"


def policy_histories_sql(source: str) -> str:
    """Return SQL for the ``source`` rows with a non-null ``pol_num``, replacing null and NaN amounts with 0."""
    amount_exprs = expand_template(
        "CASE WHEN @ IS NULL OR isnan(@) THEN 0 ELSE @ END AS @", AMOUNT_COLUMNS
    )
    return (
        f"(SELECT * REPLACE ({amount_exprs}) FROM {source} WHERE pol_num IS NOT NULL)"
    )


POLICY_HISTORIES = policy_histories_sql("policy_months")

_PERIOD = trim_whitespace("year_month_trans")
PARSED_MESSAGES = f"""(
  SELECT * REPLACE ({expand_template(parse_number("@") + " AS @", AMOUNT_COLUMNS)},
                    CAST(year(period_date) * 100 + month(period_date) AS INT) AS year_month_trans)
  FROM (
    SELECT *, CASE WHEN year(parsed) BETWEEN 1900 AND 2200 THEN parsed END AS period_date
    FROM (
      SELECT DISTINCT *, try_cast(CASE
        WHEN regexp_full_match({_PERIOD}, '[0-9]{{6}}') THEN {_PERIOD}[1:4] || '-' || {_PERIOD}[5:6] || '-01'
        WHEN regexp_full_match({_PERIOD}, '[0-9]{{4}}-[0-9]{{2}}') THEN {_PERIOD} || '-01'
        WHEN regexp_full_match({_PERIOD}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN {_PERIOD}
      END AS DATE) AS parsed
      FROM policy_feed)))"""

LATEST_MESSAGES = f"""(
  SELECT *, count(*) OVER (PARTITION BY record_id) AS versions
  FROM {PARSED_MESSAGES}
  WHERE record_id IS NOT NULL AND pol_num IS NOT NULL AND year_month_trans IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sent_at DESC, feed_id DESC) = 1)"""

IS_WELL_FORMED_WINDOW = """coalesce(len(x) = 6 AND len(list_filter(x, lambda s: len(s) = 8)) = 6
  AND len(list_filter(flatten(x), lambda cell: isfinite(cell))) = 48, false)"""

VALID_SCORES = "(SELECT * FROM model_scores WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score))"


def outcome_counts_sql(threshold: str) -> str:
    """Return SQL for the four confusion matrix counts at ``threshold``."""
    return f"""count(*) FILTER (label = 0 AND score < {threshold}) AS tn,
      count(*) FILTER (label = 0 AND score >= {threshold}) AS fp,
      count(*) FILTER (label = 1 AND score < {threshold}) AS fn,
      count(*) FILTER (label = 1 AND score >= {threshold}) AS tp"""


def monthly_churn(source: str) -> str:
    """Return SQL for the record count and churn rate per valid month in ``source``."""
    return f"""
SELECT make_date(year_month_trans // 100, year_month_trans % 100, 1) AS month_start,
       count(*) AS records, count(churn) AS labelled, avg(churn) AS churn_rate
FROM {source} WHERE {is_valid_month("year_month_trans")} GROUP BY ALL"""
