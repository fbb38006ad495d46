"""Connected components by iterative graph contraction, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, struct

from lapsewatch.functions.draws import random_long
from lapsewatch.runtime import broadcast_if_small, staged

# At or below this edge count, an iteration is faster in a single partition than with a shuffle.
LINKS_FOR_ONE_TASK = 100_000


def connected_components(df: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected edge list (``a``, ``b``) with a representative node as ``component``.

    Nodes may have any sortable type; those with only self-loops are excluded. Each iteration merges
    nodes that choose the same representative, until no edges remain. Selection is an aggregation and
    relabelling is a join that Spark can split on skew, so there is no limit on node degree.
    """
    edges_df = _materialize_without_self_loops(df)
    mappings = []
    while edge_count := edges_df.count():
        edges_df = (
            edges_df.coalesce(1) if edge_count <= LINKS_FOR_ONE_TASK else edges_df
        )
        neighbours_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        mapping_df = broadcast_if_small(
            neighbours_df.groupBy("node").agg(
                _choose_representative(len(mappings)).alias("component")
            )
        )
        mappings.append(mapping_df)
        edges_df = _materialize_without_self_loops(
            relabel(relabel(edges_df, "a", mapping_df), "b", mapping_df)
        )
    components_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    while mappings:
        components_df = broadcast_if_small(
            relabel(mappings.pop(), "component", components_df)
        )
    return components_df


def relabel(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their component ids, leaving unmatched nodes unchanged."""
    joined_df = df.join(components_df.toDF(node_col, "_component"), node_col, "left")
    return joined_df.withColumn(node_col, coalesce("_component", node_col)).select(
        *df.columns
    )


def _materialize_without_self_loops(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the edges and write them to a staging table.

    Unlike a table, a checkpoint would propagate Spark's size estimate, whose digit count triples
    with every iteration.
    """
    return staged(
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representative(iteration: int) -> Column:
    """Select the minimum of a node and its neighbours under this iteration's ordering.

    The first iteration uses natural ordering. Later ones use a random ordering, which shrinks any
    graph by a constant factor, so even a path graph needs only O(log n) iterations. Each random
    ordering is used twice to collapse star subgraphs.
    """
    if not iteration:
        return least("node", F.min("other"))

    def random_sort_key(node_col: str) -> Column:
        return struct(
            random_long("contraction", node_col, seed=(iteration - 1) // 2).alias(
                "draw"
            ),
            col(node_col).alias("id"),
        )

    return least(random_sort_key("node"), F.min(random_sort_key("other")))["id"]
