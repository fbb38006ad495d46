"""Near-duplicate detection using MinHash LSH, Bayesian pruning and exact verification.

Two shingle sets are a candidate pair if they share an LSH bucket. Pairs are never materialised as
rows, because a bucket may hold a third of the corpus. Instead:

1. Identical shingle sets are deduplicated.
2. Sets that are close in the bucket graph are assigned to the same cluster (the ``home`` column),
   and each cluster is partitioned into *cells* of bounded size.
3. Each cell is paired with itself and with the cells it shares a bucket with (the ``meeting``
   column). One task prunes a cell pair's candidates by signature. Texts are joined only to the
   remaining candidates, and a second task verifies them on full sets and returns a spanning forest.
4. A cluster with several cells is *oversized*, and is pruned in linear time before its cells are
   paired. Comparisons within random cells connect its large components, which become ``settled``
   clusters that need no internal comparison. Each set also gets a ``tier`` based on the shingles
   that no other set in an oversized cluster has, which rules out texts that only share a template.

A candidate pair is skipped only if its sets are known to be already connected or dissimilar.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from lapsewatch.functions import sql
from lapsewatch.functions.draws import random_index
from lapsewatch.llm.blocks import map_texts, string_bytes
from lapsewatch.llm.components import connected_components, relabel
from lapsewatch.llm.minhash import (
    SKETCH_SCHEMA,
    MinHash,
    merge_similar,
    prune_candidate_pairs,
)
from lapsewatch.llm.tables import join_decisions
from lapsewatch.llm.text import document_key
from lapsewatch.runtime import (
    broadcast_if_small,
    checkpoint_table,
    run_in_parallel,
    staged,
)
from lapsewatch.session import eager_shuffle_cleanup

CELL_CAPACITY = 1000

# A long text occupies several slots, so a cell's capacity bounds both its shingle and set counts.
SHINGLES_PER_SLOT = 500

# Two sets in oversized clusters can be similar only if their tiers sum to at most this value.
NUM_TIERS = 7


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), cell_seats: int = CELL_CAPACITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true
    if that is the document's own id. Null ids sort last. A text without words has no shingles and
    matches nothing. ``cell_seats``, the cell capacity, bounds the work per task and never changes the result.
    """
    return _with_representatives(docs, minhash, cell_seats).selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), cell_seats: int = CELL_CAPACITY
) -> DataFrame:
    """Keep exactly one row with the smallest id per near-duplicate group, even if that row is duplicated.

    Rows without words belong to no group and are all kept. The output has the same columns as ``docs``.
    """
    grouped = _with_representatives(docs, minhash, cell_seats).filter("in_group")
    decisions = grouped.groupBy("key", expr("key = leader").alias("leads")).count()
    decisions = checkpoint_table(
        decisions.filter("NOT leads OR count > 1").drop("count")
    )
    joined = join_decisions(docs, document_key(), decisions)
    deduplicated = joined.filter("leads IS NULL").select("row")
    if not decisions.filter("leads").isEmpty():
        representative = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            joined.filter("leads").groupBy("key").agg(representative).select("row")
        )
    return deduplicated.select("row.*")


def _with_representatives(
    docs: DataFrame, minhash: MinHash, cell_seats: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``in_group`` flag and group representative's key (``leader``)."""
    with eager_shuffle_cleanup(docs.sparkSession):
        sketches = docs.select(
            document_key().alias("key"),
            map_texts(minhash.sketch, SKETCH_SCHEMA, "text").alias("sketch"),
        )
        sketches = staged(sketches.select("key", "sketch.*"))
        components = connected_components(
            _build_similarity_edges(
                docs, _find_candidates(sketches), minhash, cell_seats
            )
        )
        labelled = relabel(
            sketches.select("key", "n_shingles", "set_id"), "set_id", components
        )
        representatives = (
            labelled.filter("set_id IS NOT NULL")
            .groupBy("set_id")
            .agg(
                expr("min(struct(key.doc_id IS NULL, key)).key AS leader"),
                count("*").alias("size"),
            )
        )
        representatives = broadcast_if_small(
            representatives.filter("size > 1").drop("size")
        )
    return labelled.join(representatives, "set_id", "left").selectExpr(
        "key",
        "n_shingles",
        "leader IS NOT NULL AS in_group",
        "coalesce(leader, key) AS leader",
    )


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return the distinct sets that share a bucket, with the minimum hash within two bucket hops as ``anchor``."""
    sets = sketches.filter("set_id IS NOT NULL").groupBy("set_id", "n_shingles")
    sets = staged(
        sets.agg(
            F.min("key").alias("key"),
            *(first(name).alias(name) for name in ("bands", "signature")),
        )
    )
    entries = sets.select("set_id", explode("bands").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min(xxhash64("set_id")).alias("anchor"), count("*").alias("size")
    )
    min_anchor = F.min("anchor").alias("anchor")
    first_hop = entries.join(
        broadcast_if_small(bucket_stats.filter("size > 1").drop("size")), "bucket"
    )
    first_hop = checkpoint_table(
        first_hop.groupBy("set_id").agg(
            min_anchor, collect_list("bucket").alias("buckets")
        )
    )
    members = first_hop.select("set_id", "anchor", explode("buckets").alias("bucket"))
    second_hop = broadcast_if_small(members.groupBy("bucket").agg(min_anchor))
    anchors = (
        members.drop("anchor")
        .join(second_hop, "bucket")
        .groupBy("set_id")
        .agg(min_anchor)
    )
    slots = ceil(col("n_shingles") / SHINGLES_PER_SLOT).alias("seats")
    candidates = sets.join(broadcast_if_small(anchors), "set_id").withColumnRenamed(
        "set_id", "component"
    )
    return checkpoint_table(candidates.select("*", slots))


def _build_similarity_edges(
    docs: DataFrame, candidates: DataFrame, minhash: MinHash, cell_seats: int
) -> DataFrame:
    """Return edges between sets that yield the same connected components as all similar candidate pairs."""
    assigned = _assign_cells(
        candidates.withColumn("home", _home("anchor", "false", "int(NULL)")), cell_seats
    )
    oversized = assigned.filter("cells > 1")
    if oversized.isEmpty():
        return _hold(_replicate_to_candidate_cells(assigned), docs, minhash)

    jobs = [
        lambda: _hold(_assign_random_cells(oversized), docs, minhash),
        lambda: _compute_tiers(oversized, docs, minhash),
    ]
    edges, tiers = run_in_parallel(docs.sparkSession, jobs)
    grouped = checkpoint_table(
        relabel(candidates, "component", connected_components(edges)).join(
            tiers, "key", "left"
        )
    )
    large_components = (
        grouped.groupBy("component")
        .agg((F.sum("seats") > cell_seats).alias("settled"))
        .filter("settled")
    )
    cluster_key = _home(
        "if(settled, xxhash64(component), anchor)", "settled IS TRUE", "tier"
    )
    reclustered = grouped.join(
        broadcast_if_small(large_components), "component", "left"
    ).withColumn("home", cluster_key)
    return edges.union(
        _hold(
            _replicate_to_candidate_cells(_assign_cells(reclustered, cell_seats)),
            docs,
            minhash,
        )
    )


def _home(anchor: str, settled: str, tier: str) -> Column:
    return expr(sql.struct(anchor=anchor, settled=settled, tier=tier))


def _candidate_pair_condition(source: str, host: str) -> str:
    same_component = (
        f"{source}.settled AND {host}.settled AND {source}.anchor = {host}.anchor"
    )
    return (
        f"NOT ({same_component}) AND nvl({source}.tier + {host}.tier, 0) <= {NUM_TIERS}"
    )


def _compute_tiers(
    oversized: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Bin each set's ratio of unique to shared shingles, with ``NUM_TIERS`` bins spanning (1 - t) / t.

    Unique shingles count towards a union but never an intersection. Two sets can therefore reach the
    Jaccard threshold t only if their ratios sum to at most (1 - t) / t.
    """
    sets = _select_texts(docs, oversized).withColumn(
        "shingles", map_texts(minhash.shingle_lists, "array<bigint>", "text")
    )
    by_shingle = sets.select("key.*", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    doc_key = expr(sql.struct(doc_id="min(doc_id)", version="min(version)"))
    by_shingle = by_shingle.agg(doc_key.alias("key"), count("*").alias("n"))
    unique_counts = (
        by_shingle.filter("n = 1").groupBy("key").agg(count("*").alias("own"))
    )
    numerator, denominator = minhash.exact_threshold.as_integer_ratio()
    tier_sql = f"{NUM_TIERS * numerator}L * own div nullif({denominator - numerator} * (n_shingles - own), 0)"
    counts = (
        oversized.select("key", "n_shingles")
        .join(unique_counts, "key", "left")
        .fillna(0, ["own"])
    )
    return broadcast_if_small(
        counts.selectExpr("key", f"int(least({tier_sql}, {NUM_TIERS + 1})) AS tier")
    )


def _select_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return ``key`` and ``text`` for the documents whose key appears in ``keys``."""
    texts = docs.select(document_key().alias("key"), "text")
    return texts.join(broadcast_if_small(keys.select("key").distinct()), "key")


def _assign_cells(candidates: DataFrame, cell_seats: int) -> DataFrame:
    """Add the number of ``cells`` in each set's cluster and the ``cell`` the set is assigned to."""
    cell_counts = (
        candidates.groupBy("home")
        .agg(ceil(F.sum("seats") / cell_seats).alias("cells"))
        .filter("cells > 1")
    )
    joined = candidates.join(broadcast_if_small(cell_counts), "home", "left").fillna(
        1, ["cells"]
    )
    return joined.withColumn(
        "cell", _cell_key("home", random_index("cell", col("cells"), "key"))
    )


def _cell_key(cluster_col: str, cell_index: Column) -> Column:
    return struct(col(cluster_col).alias("home"), cell_index.alias("number"))


def _assign_random_cells(oversized: DataFrame) -> DataFrame:
    """Randomly partition each cluster into cells twice. The two overlap enough to connect any large component."""
    n_cells = col("cells")
    cell_keys = [
        _cell_key("home", i * n_cells + random_index("deal", n_cells, "key", seed=i))
        for i in range(2)
    ]
    return oversized.withColumn("cell", explode(array(*cell_keys))).withColumn(
        "other", col("cell")
    )


def _replicate_to_candidate_cells(assigned: DataFrame) -> DataFrame:
    """Replicate each set to every cell (``other``) that may contain a candidate match."""
    entries = assigned.select("home", "cells", "cell", explode("bands").alias("bucket"))
    spans_clusters = expr("min(xxhash64(home)) != max(xxhash64(home)) AS is_border")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(spans_clusters)
        .filter("is_border")
        .select("bucket")
    )
    shared_entries = checkpoint_table(
        entries.distinct().join(broadcast_if_small(shared_buckets), "bucket")
    )
    targets = shared_entries.selectExpr(
        "bucket", "home AS host", "cells AS host_cells"
    ).distinct()
    overlaps = (
        shared_entries.join(targets, "bucket")
        .filter("home != host")
        .filter(_candidate_pair_condition("home", "host"))
    )
    overlaps = overlaps.groupBy("cell", "host", "host_cells").agg(
        collect_list("bucket").alias("border")
    )
    cross_cluster = (
        assigned.join(broadcast_if_small(overlaps), "cell")
        .filter(arrays_overlap("bands", "border"))
        .drop("border")
    )
    same_cluster = assigned.filter(
        _candidate_pair_condition("home", "home")
    ).selectExpr("*", "home AS host", "cells AS host_cells")
    replicas = same_cluster.unionByName(cross_cluster).withColumn(
        "number", expr("explode(sequence(0L, host_cells - 1))")
    )
    return replicas.withColumn("other", _cell_key("host", col("number")))


def _hold(replicas: DataFrame, docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Prune and verify the candidates of each cell pair. Return edges (``a``, ``b``) between components."""
    min_matches = minhash.least_matches()
    candidates = replicas.selectExpr(
        "to_json(struct(least(cell, other), greatest(cell, other))) AS meeting",
        "key",
        "component",
        "cell <= other AS on_left",
        "cell >= other AS on_right",
        "n_shingles",
        "bands",
        "signature",
    )
    schema = candidates.selectExpr(
        "meeting", "key", "component", "0L AS seat", "binary('') AS partners"
    ).schema
    filtered = candidates.groupBy("meeting").applyInArrow(
        lambda table: _filter_candidates(table, minhash, min_matches), schema
    )
    filtered = checkpoint_table(filtered)
    texts = (
        _select_texts(docs, filtered)
        .dropDuplicates(["key"])
        .withColumn("text", make_valid_utf8("text"))
    )
    cell_pairs = filtered.join(texts.hint("merge"), "key").groupBy("meeting")
    return checkpoint_table(
        cell_pairs.applyInArrow(
            lambda table: _verify_candidates(table, minhash), "a string, b string"
        )
    )


def _filter_candidates(
    candidates: pa.Table, minhash: MinHash, min_matches: list[int]
) -> pa.Table:
    """Return the sets in pairs that pass pruning, with their row index (``seat``) and a bitmap of ``partners``."""
    n_rows = len(candidates)
    left, right = (
        np.flatnonzero(candidates[side].to_numpy()) for side in ("on_left", "on_right")
    )
    shares_bucket = np.zeros((len(left), len(right)), bool)
    for keys in (
        candidates["bands"].combine_chunks().flatten().to_numpy().reshape(n_rows, -1).T
    ):
        shares_bucket |= keys[left, None] == keys[right]
    rows, columns = np.nonzero(
        np.triu(shares_bucket, 1)
        if len(left) == len(right) == n_rows
        else shares_bucket
    )
    left, right = left[rows], right[columns]

    sizes = candidates["n_shingles"].to_numpy()
    labels = (
        candidates["component"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    eligible = minhash.reaches_threshold(
        np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
    )
    eligible &= labels[left] != labels[right]
    signatures = string_bytes(candidates["signature"].combine_chunks())[0].reshape(
        n_rows, -1
    )
    adjacency = np.zeros((n_rows, n_rows), bool)
    adjacency[
        prune_candidate_pairs(left[eligible], right[eligible], signatures, min_matches)
    ] = True

    indices = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    bitmaps = pa.array(
        [row.tobytes() for row in np.packbits(adjacency[indices], axis=1)], pa.binary()
    )
    filtered = candidates.select(["meeting", "key", "component"]).take(indices)
    return filtered.append_column("seat", pa.array(indices)).append_column(
        "partners", bitmaps
    )


def _verify_candidates(candidates: pa.Table, minhash: MinHash) -> pa.Table:
    """Return edges linking each component to the smallest component id reachable through verified pairs."""
    candidates = candidates.sort_by("seat")
    bitmaps = string_bytes(candidates["partners"].combine_chunks())[0].reshape(
        len(candidates), -1
    )
    adjacency = [
        *map(
            np.flatnonzero,
            np.unpackbits(bitmaps, axis=1)[:, candidates["seat"].to_numpy()],
        )
    ]
    component_ids, labels = np.unique(
        candidates["component"].to_numpy(), return_inverse=True
    )
    merged = merge_similar(
        minhash, candidates["text"].combine_chunks(), adjacency, labels
    )
    changed = merged != labels
    component_ids = pa.array(component_ids, pa.string())
    return pa.table(
        {
            "a": component_ids.take(merged[changed]),
            "b": component_ids.take(labels[changed]),
        }
    )
