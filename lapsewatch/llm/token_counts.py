"""Token statistics from one exact histogram of document lengths.

A corpus of T tokens has at most sqrt(2 T) + 1 distinct lengths. Once the documents are counted by
length, totals, quantiles and the effect of any context limit follow from suffix sums alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from lapsewatch.operators.ordered import ordered_window
from lapsewatch.runtime import checkpoint_table


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """Return one row per distinct ``length`` (``n_tokens``), e.g. ``PieceModel.count("text")``. Null counts as 0.

    * ``n_docs``: the number of rows with that length, including duplicates.
    * ``docs_at_least`` and ``tokens_at_least``: row and token counts for rows of that length or longer.
    * ``truncated_tokens``: the tokens remaining if every document is truncated to that length.
    * ``quantile``: the fraction of rows of that length or shorter.
    * ``total_docs`` and ``total_tokens``: corpus totals, the same in every row.
    """
    counts = docs.select(length.cast("bigint").alias("n_tokens"))
    counts = checkpoint_table(
        counts.fillna(0).groupBy("n_tokens").agg(count("*").alias("n_docs"))
    )
    weighted = counts.selectExpr(
        "*", "n_docs * n_tokens AS tokens", "-n_tokens AS longest_first"
    )
    suffix_sums = ordered_window(
        weighted,
        [],
        ["longest_first"],
        running=["n_docs", "tokens"],
        max_rows=counts.count(),
    )
    return suffix_sums.selectExpr(
        "n_tokens",
        "n_docs",
        "n_docs_so_far AS docs_at_least",
        "tokens_so_far AS tokens_at_least",
        "tokens_total - tokens_so_far + n_tokens * n_docs_so_far AS truncated_tokens",
        "(n_docs_total - n_docs_so_far + n_docs) / n_docs_total AS quantile",
        "n_docs_total AS total_docs",
        "tokens_total AS total_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_cut`` and ``tokens_kept`` for truncation at each distinct ``context_limit``.

    Suffix sums decrease with length, so ``max`` selects those of the first length above a limit.
    """
    if min(limits, default=0) < 0:
        raise ValueError("Context limits must not be negative")
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
    )
    over_limit = exploded.groupBy("context_limit", "total_tokens").agg(
        expr("max(if(n_tokens > context_limit, docs_at_least, 0)) AS docs_cut"),
        expr("max(if(n_tokens > context_limit, tokens_at_least, 0)) AS tokens_above"),
    )
    totals = over_limit.withColumn(
        "tokens_cut", expr("tokens_above - context_limit * docs_cut")
    )
    return totals.selectExpr(
        "context_limit",
        "docs_cut",
        "tokens_cut",
        "total_tokens - tokens_cut AS tokens_kept",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` whose cumulative document fraction reaches each distinct probability (``share``)."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("Shares must lie between 0 and 1")
    exploded = histogram.withColumn(
        "share", explode(lit([*map(float, probabilities)]).cast("array<double>"))
    )
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
