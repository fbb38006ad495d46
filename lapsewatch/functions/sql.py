"""Helpers for building Spark SQL expression strings.

Operators that repeat an expression over dozens of columns build it as SQL: parsing a string
costs a single JVM call, whereas the Column API costs several calls per operator.
"""

from collections.abc import Iterable, Mapping

INFINITY = "double('inf')"


def quote_identifier(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build an escaped string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(value: float | None) -> str:
    """Build a full-precision double literal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its key."""
    return [
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in expressions.items()
    ]


def struct(**fields: str) -> str:
    """Build a struct from the named expressions."""
    return f"struct({', '.join(alias_expressions(fields))})"


def array(expressions: Iterable[str]) -> str:
    """Build an array from the expressions."""
    return f"array({', '.join(expressions)})"


def name_at(index: str, names: Iterable[str]) -> str:
    """Look up a name by its 0-based index."""
    return f"cast({array(map(text, names))} AS array<string>)[int({index})]"


def is_finite(value: str) -> str:
    """Check whether a number is finite. NaN gives false because Spark orders it above infinity."""
    return f"abs(double({value})) < {INFINITY}"


def is_missing(value: str) -> str:
    """Check whether a number is null or NaN."""
    return f"({value} IS NULL OR isnan({value}))"


def finite_or_null(value: str) -> str:
    """Cast to double, replacing NaN and infinities with null."""
    return f"if({is_finite(value)}, double({value}), NULL)"


def known(value: str) -> str:
    """Cast to double, replacing NaN with null and preserving infinities."""
    return f"nanvl(double({value}), NULL)"


def flag(condition: str) -> str:
    """Build an indicator that is 1 if the condition is true and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"
