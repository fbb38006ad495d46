"""Expressions for feature windows: arrays of time steps, oldest first, each an array of feature values."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

from lapsewatch.functions import sql
from lapsewatch.schema import MEASURE_COLUMNS, WINDOW_STEPS


def is_well_formed(
    num_steps: int = WINDOW_STEPS, num_features: int = len(MEASURE_COLUMNS)
) -> Column:
    """Check whether column ``x`` is a ``num_steps`` by ``num_features`` array of finite numbers.

    The result is never null. To avoid a per-element lambda, ``array_max`` detects NaN and infinity,
    while ``array_contains`` detects negative infinity and returns null, not false, if a step has a null.
    """
    finite_expr = f"array_max(step) < {sql.INFINITY} AND NOT array_contains(step, -{sql.INFINITY})"
    return expr(
        f"coalesce(size(x) = {num_steps} AND forall(x, step -> size(step) = {num_features} AND {finite_expr}), false)"
    )


def interpolate(start: str, end: str, fraction: str) -> Column:
    """Linearly interpolate from window ``start`` to window ``end`` by ``fraction``."""
    return expr(
        f"zip_with({start}, {end}, (s, e) -> zip_with(s, e, (a, b) -> a + {fraction} * (b - a)))"
    )


def step_name(index: Column, num_steps: int = WINDOW_STEPS) -> Column:
    """Label a 0-based step with its lag from the predicted record, e.g. ``T-6`` to ``T-1``."""
    return concat(lit("T-"), (num_steps - index).cast("string"))
