import math
import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import count_distinct

from lapsewatch.llm.fingerprints import fit_lexicon, fingerprint_similarity
from lapsewatch.runtime import BROADCAST_BYTES_SETTING, create_local_dataframe
from tests.llm import corpus

TEXTS = [f"the {corpus.generate_text(seed, 150)} and" for seed in range(200)]


def terms(text: str) -> set[int]:
    normalized_terms = filter(
        None, (re.sub(r"[\W_]", "", word.lower()) for word in text.split())
    )
    return {
        (xxhash.xxh3_64_intdigest(term.encode()) + 2**63) % 2**64 - 2**63
        for term in normalized_terms
    }


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(corpus.table(spark, TEXTS), min_idf=2, max_idf=5)


def compute_similarities(spark, lexicon, other_texts: list[str]) -> list[float]:
    pairs_df = create_local_dataframe(
        spark, zip(TEXTS, other_texts), "text string, other string"
    )
    pairs_df = lexicon.with_fingerprint(
        lexicon.with_fingerprint(pairs_df), "other", "other"
    )
    return [
        value
        for (value,) in pairs_df.select(
            fingerprint_similarity("fingerprint", "other")
        ).collect()
    ]


def test_fingerprints_hash_sorted_terms_in_idf_range_per_subset(spark, lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in terms(text))
    masks = dict(lexicon.terms.collect())
    assert set(masks) == {
        term
        for term, count in doc_freqs.items()
        if 2 <= math.log(len(TEXTS) / count) <= 5
    }
    assert sum(mask >> 5 & 1 for mask in masks.values()) / len(masks) == pytest.approx(
        0.86**5, abs=0.04
    )
    for row in lexicon.with_fingerprint(corpus.table(spark, TEXTS[:20])).collect():
        for subset_index, actual in enumerate(row.fingerprint.split("-")):
            subset_terms = sorted(
                term
                for term in terms(row.text)
                if masks.get(term, 0) >> subset_index & 1
            )
            hash_fn = (
                xxhash.xxh32_hexdigest if subset_index else xxhash.xxh3_128_hexdigest
            )
            assert actual == (
                hash_fn(struct.pack(f"<{len(subset_terms)}q", *subset_terms))
                if subset_terms
                else ""
            )


def test_fingerprints_ignore_word_order_case_stop_words_and_typos(spark, lexicon):
    other_texts = [
        " ".join(reversed(text.upper().split())) + " the, the zzxqy" for text in TEXTS
    ]
    assert set(compute_similarities(spark, lexicon, other_texts)) == {1.0}


def test_similarity_decreases_with_edit_count(spark, lexicon):
    variants = [
        [corpus.replace_random_words(text, text, edits) for text in TEXTS]
        for edits in (2, 40)
    ] + [TEXTS[::-1]]
    few_edits, many_edits, unrelated = (
        sum(compute_similarities(spark, lexicon, texts)) / len(TEXTS)
        for texts in variants
    )
    assert few_edits > 0.55 > many_edits > 0.1 > 0.01 > unrelated


def test_broadcast_and_joined_lexicons_produce_same_fingerprints(
    spark, awkward, configure
):
    broadcast_lexicon = fit_lexicon(awkward, min_idf=0.5)
    configure(BROADCAST_BYTES_SETTING, -1)
    joined_lexicon = fit_lexicon(awkward, min_idf=0.5)
    assert broadcast_lexicon.shared and not joined_lexicon.shared
    result_df = broadcast_lexicon.with_fingerprint(awkward)
    assert result_df.columns == [*awkward.columns, "fingerprint"]
    assert corpus.sorted_rows(result_df) == corpus.sorted_rows(
        joined_lexicon.with_fingerprint(awkward)
    )
    pairs = {(row.text or "", row.fingerprint) for row in result_df.collect()}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert result_df.filter(
        fingerprint_similarity("fingerprint", "fingerprint").eqNullSafe(1)
    ).count() == len(corpus.EDGE_CASE_DOCUMENTS)


def test_empty_lexicon_matches_only_exact_duplicates(spark, no_docs):
    empty_lexicon = fit_lexicon(no_docs)
    assert empty_lexicon.with_fingerprint(no_docs).collect() == []
    result_df = empty_lexicon.with_fingerprint(
        corpus.table(spark, ["a b", "a b", "a c"])
    )
    assert result_df.agg(count_distinct("fingerprint")).first()[0] == 2
