"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

A word budget is allocated to sources in proportion to their weights. Each source is capped at a maximum
number of epochs, and any excess is redistributed to the others. Each document is then sampled once per
full epoch of its source, and once more if its seeded hash is within the cutoff for the fractional epoch.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from lapsewatch.functions.draws import DEFAULT_SEED, random_long
from lapsewatch.llm.tables import join_decisions
from lapsewatch.llm.text import nested_literal, document_key, words
from lapsewatch.operators.ordered import with_position
from lapsewatch.runtime import broadcast_if_small, checkpoint_table, staged

# Sampling hashes have 63 bits. The top 12 bucket each source into slices, so only one slice needs sorting.
BITS_WITHIN_SLICE = 51

# Adds a non-negative ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources, including the null source, get ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights must not be negative")
    weight = try_element_at(
        nested_literal(dict(weights), "map<string, double>"),
        col("source").cast("string"),
    )
    return lambda sources: sources.withColumn("weight", coalesce(weight, lit(default)))


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted by code point, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sources = checkpoint_table(sources.withColumn("unnamed", isnull("source")))
        ranked = with_position(
            sources, ["unnamed", "source"], "position", max_rows=sources.count()
        )
        weight_index = ((col("position") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", nested_literal(list(weights), "array<double>")[weight_index]
        ).drop("unnamed", "position")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """Per-document word counts (``sizes``) and the per-source sampling ``plan``."""

    sizes: DataFrame
    plan: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``copies`` and words ``taken``, with its source's size and ``target``."""
        df = self.sizes.join(broadcast_if_small(self.plan), "key").withColumn(
            "copies", _copy_count(col("draw"))
        )
        return df.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "key.source",
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Repeat or drop each row of the planned ``docs`` according to its copy count, preserving all columns."""
        df = join_decisions(docs, _source_key(), self.plan).select(
            "*", "row.doc_id", "row.text"
        )
        copies = _copy_count(_sampling_hash(self.seed)).cast("int")
        return df.select("row", explode(array_repeat(lit(True), copies))).select(
            "row.*"
        )


def plan_mix(
    docs: DataFrame,
    weight_fn: Weighting,
    budget_ratio: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = DEFAULT_SEED,
) -> MixPlan:
    """Allocate ``budget_ratio`` times the total word count of ``docs`` across the values of the ``source`` column.

    Each source's sampled word count is within half a document of its target, and no document is sampled
    more than ``ceil(max_epochs)`` times. If the budget exceeds the combined caps, every weighted source
    stops at its cap. Null is treated as a regular source, null text counts as zero words, and sources
    with no words are excluded. Rows with the same id and text all count and get the same number of copies.
    """
    word_count = size(words()).cast("bigint").alias("size")
    sizes = staged(
        docs.select(
            "doc_id",
            _source_key().alias("key"),
            word_count,
            _sampling_hash(seed).alias("draw"),
        )
    )
    sources = sizes.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    sources = checkpoint_table(
        weight_fn(sources).withColumn("cap", col("source_size") * float(max_epochs))
    )
    target = least(
        "cap", col("weight") * _solve_words_per_weight(sources, budget_ratio)
    )
    plan = sources.select(
        _source_key().alias("key"), "source_size", target.alias("target")
    )
    plan = plan.withColumn(
        "epochs", expr("nvl(floor(try_divide(target, source_size)), 0)")
    )
    return MixPlan(
        sizes, plan.join(_compute_sampling_cutoffs(sizes, plan), "key", "left"), seed
    )


def _solve_words_per_weight(sources: DataFrame, budget_ratio: float) -> float:
    """Solve for words per unit of weight. Each iteration clamps sources to their caps and reallocates the remainder."""
    words_per_weight = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * float(budget_ratio) - F.sum(
            when(is_capped, col("cap")).otherwise(0.0)
        )
        (next_estimate,) = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _compute_sampling_cutoffs(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute the inclusive sampling hash cutoff for each source with a fractional epoch."""
    sizes = sizes.withColumn("slice", shiftright("draw", BITS_WITHIN_SLICE))
    slices = (
        sizes.groupBy("key", "slice").agg(F.sum("size").alias("size")).join(plan, "key")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy("slice")
    ) - col("size")
    boundary_slices = slices.withColumn(
        "missing", expr("target - epochs * source_size") - preceding_size
    )
    boundary_slices = boundary_slices.filter("missing > 0 AND missing <= size").select(
        "key", "slice", "missing"
    )

    candidates = sizes.join(broadcast_if_small(boundary_slices), ["key", "slice"])
    candidates = candidates.groupBy("key", "slice", "missing", "draw").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("key", "slice").orderBy("draw"))
        - col("size") / 2
    )
    cutoff = f"nvl(max(draw) FILTER (WHERE middle <= missing), shiftleft(slice, {BITS_WITHIN_SLICE}) - 1)"
    return (
        candidates.withColumn("middle", midpoint)
        .groupBy("key", "slice")
        .agg(expr(cutoff).alias("cutoff"))
        .drop("slice")
    )


def _source_key() -> Column:
    return struct(col("source").alias("source"))


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(random_long("mix", document_key(), seed=seed), 1)


def _copy_count(sampling_hash: Column) -> Column:
    return col("epochs") + when(sampling_hash <= col("cutoff"), 1).otherwise(0)
