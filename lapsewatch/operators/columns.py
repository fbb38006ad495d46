"""Helpers to summarise many columns in one scan, by unpivoting them or with one wide aggregation."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from lapsewatch.functions import sql
from lapsewatch.runtime import create_local_dataframe

SKETCH_GROUPS = 64


def unpivot_to_cells(
    df: DataFrame,
    value_exprs: Iterable[str],
    keep: Sequence[str] = (),
    kind: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and SQL expression, with ``keep``, ``column_index`` and ``value``.

    Grouping cells by index is markedly faster than by name; ``sql.name_at`` restores the names.
    """
    return df.selectExpr(
        *keep,
        f"posexplode(cast({sql.array(value_exprs)} AS array<{kind}>)) AS (column_index, value)",
    )


def with_null_cells(cells: DataFrame, column_count: int) -> DataFrame:
    """Add an all-null row per column, so that columns without values still appear in a summary."""
    null_cells = create_local_dataframe(
        cells.sparkSession,
        [[index] for index in range(column_count)],
        "column_index int",
    )
    return cells.unionByName(null_cells.coalesce(1), allowMissingColumns=True)


def with_null_row(df: DataFrame) -> DataFrame:
    """Add an all-null row, so that empty input still yields a summary. Null-skipping aggregates ignore it."""
    return df.unionByName(
        df.sparkSession.range(0, 1, numPartitions=1).select(), allowMissingColumns=True
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    *agg_templates: str,
    constants: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return one row per ``column_name`` from a single aggregation.

    In each SQL template, ``{0}`` stands for the column and ``{1}`` for its entry in ``constants``.
    """

    def build_struct(name: str, column: str) -> str:
        constant = sql.double_literal((constants or {}).get(name))
        return f"struct({sql.text(name)} AS column_name, {', '.join(agg_templates).format(column, constant)})"

    if not columns:
        return df.selectExpr(f"inline(array({build_struct('', '0D')}))").filter("false")
    return df.selectExpr(
        f"inline({sql.array(build_struct(name, sql.quote_identifier(name)) for name in columns)})"
    )


def partial_sketches(
    df: DataFrame, columns: Sequence[str], *agg_templates: str
) -> DataFrame:
    """Pre-aggregate to at most ``SKETCH_GROUPS`` rows, in which each column is a struct of its aggregates.

    Every task yields a sketch per column, and on a large cluster those are too many for one merge.
    """
    structs = {
        name: f"struct({', '.join(agg_templates).format(sql.quote_identifier(name))})"
        for name in columns
    }
    return df.groupBy(spark_partition_id() % SKETCH_GROUPS).agg(
        *map(expr, sql.alias_expressions(structs))
    )
