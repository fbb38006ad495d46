import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import near_duplicates, queries
from lapsewatch.llm.minhash import MinHash, prune_candidate_pairs
from lapsewatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm import corpus, plain


def expected_rows(
    texts: dict, shingle_size: int = 5, threshold: str = "0.8"
) -> list[tuple]:
    groups = plain.find_near_duplicate_groups(texts, shingle_size, threshold)
    return corpus.sorted_rows(
        (doc_id, size, min_id, doc_id == min_id)
        for doc_id, (size, min_id) in groups.items()
    )


def test_query_matches_all_pairs_reference(spark, small_dir, sample_docs):
    expected = expected_rows(
        {doc_id: row.text for doc_id, row in sample_docs.items()}, 3, "0.85"
    )
    assert not all(is_canonical for *_, is_canonical in expected)
    assert corpus.sorted_rows(queries.near_duplicates(spark, small_dir)) == expected


def test_clusters_near_threshold_match_reference_with_small_cell_capacity(
    spark, as_if_large
):
    base_text = corpus.generate_text("base", 200)
    passage = corpus.generate_text("passage", 120)
    variants = [
        corpus.replace_random_words(base_text, seed, 1 + seed % 7)
        for seed in range(220)
    ]
    shared_prefix_texts = [
        f"{passage} {corpus.generate_text(seed, 8 + seed % 25)}" for seed in range(90)
    ]
    chain = [corpus.generate_text("chain", 150)]
    for step in range(40):
        chain.append(corpus.replace_random_words(chain[-1], step, 2))
    texts = dict(
        enumerate([*variants, *shared_prefix_texts, *chain, *[variants[5]] * 50])
    )
    groups_df = near_duplicate_groups(corpus.table(spark, texts), cell_seats=16)
    assert corpus.sorted_rows(groups_df) == expected_rows(texts)


def test_work_is_linear_for_documents_sharing_only_a_template(spark, monkeypatch):
    original_fn = near_duplicates._hold
    row_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_hold",
        lambda df, *args: row_counts.append(df.count()) or original_fn(df, *args),
    )
    texts = [
        f"{corpus.generate_text('template', 120)} {corpus.generate_text(seed, 20)}"
        for seed in range(600)
    ]
    texts = dict(enumerate([*texts, texts[3] + " again"]))
    groups_df = near_duplicate_groups(corpus.table(spark, texts), cell_seats=16)
    assert corpus.sorted_rows(groups_df) == expected_rows(texts)
    assert sum(row_counts) <= 4 * len(texts)


def test_threshold_is_inclusive_and_only_ascii_case_and_whitespace_are_ignored(spark):
    words = [f"w{i}" for i in range(22)]
    at_threshold = " ".join(words[:19])
    below_threshold = " ".join(word + "b" for word in words[:18])
    texts = [
        " ".join(words),
        at_threshold,
        " ".join(word + "b" for word in words),
        below_threshold,
    ]
    texts += [
        "Two  WORDS",
        "two\twords\n",
        "two",
        "two words two",
        "É",
        "é",
        "two words",
    ]
    groups_df = near_duplicate_groups(corpus.table(spark, texts), MinHash(3, 0.85))
    assert [row.component_id for row in groups_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
    ]


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash, num_pairs = MinHash(1, 0.8), 400

    def count_retained_pairs(overlap: int) -> int:
        spans = [range(0, 50 + overlap // 2), range(50 - overlap // 2, 100)]
        texts = [
            " ".join(f"{pair}-{word}" for word in span)
            for span in spans
            for pair in range(num_pairs)
        ]
        signatures = b"".join(
            minhash.sketch(pa.array(texts)).field("signature").to_pylist()
        )
        signatures = np.frombuffer(signatures, np.uint8).reshape(len(texts), -1)
        indices = np.arange(num_pairs)
        return len(
            prune_candidate_pairs(
                indices, indices + num_pairs, signatures, minhash.least_matches()
            )[0]
        )

    assert (count_retained_pairs(80), count_retained_pairs(56)) == (num_pairs, 0)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_lsh_banding_satisfies_miss_probability_bound(threshold):
    minhash = MinHash(threshold=threshold)
    num_bands, rows_per_band = minhash.banding()
    assert (1 - threshold**rows_per_band) ** num_bands <= minhash.miss_probability


def test_deduplicates_edge_case_rows_to_one_per_group(awkward):
    canonical_rows = [
        (doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 4, 6, 6, None, -7, 2**62)
    ]
    groups_df = near_duplicate_groups(awkward).drop("n_shingles")
    assert corpus.sorted_rows(groups_df) == corpus.sorted_rows(
        [*canonical_rows, (5, 4, False), (None, 6, False)]
    )
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.dtypes == awkward.dtypes
    expected = [
        row for i, row in enumerate(corpus.EDGE_CASE_DOCUMENTS) if i not in (4, 5, 9)
    ]
    assert corpus.sorted_rows(
        deduplicated_df.drop(*corpus.CONFLICTING_COLUMN_NAMES)
    ) == corpus.sorted_rows(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert (
        near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
