"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) is within a range, which excludes
both stop words and typos. A fingerprint hashes a text's sorted distinct terms within the full
lexicon, and within each of several random subsets of it. An edit changes only the hashes of the
subsets that contain an added or removed term. The subsets decrease in size, so the larger ones
match only near-duplicates and the smaller ones tolerate heavier edits.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_remove,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    log,
    md5,
    sequence,
    sort_array,
    split,
    struct,
    try_divide,
    unhex,
    when,
    zip_with,
)

from lapsewatch.functions.draws import DEFAULT_SEED, random_fraction
from lapsewatch.llm.blocks import (
    to_list_array,
    hash_strings,
    map_texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    sorted_distinct,
    split_words,
)
from lapsewatch.llm.tables import join_decisions
from lapsewatch.llm.text import evaluate_once, text_or_empty
from lapsewatch.runtime import checkpoint_table, fits_broadcast
from lapsewatch.session import eager_shuffle_cleanup

MAX_SUBSETS = 63
BYTES_PER_TERM = 16


@dataclass(frozen=True)
class Lexicon:
    """Hashed terms within the IDF range, each with a bitmask of the ``subsets`` that contain it.

    If the lexicon is small enough to broadcast, ``shared`` holds the same data as sorted arrays and
    texts are fingerprinted map-side. Otherwise their terms are joined with the ``terms`` table.
    """

    terms: DataFrame
    subsets: int
    shared: Broadcast | None

    def with_fingerprint(
        self, df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace ``output_col`` with a fingerprint: one hash per subset, joined by hyphens.

        A slot is empty if its subset contains none of the text's terms. A text with no lexicon
        terms, such as a null or empty one, falls back to a hash of the full text in the first slot,
        so it matches only exact duplicates.
        """
        num_subsets = self.subsets
        lexicon_broadcast = self.shared
        if lexicon_broadcast:
            hashes = map_texts(
                lambda texts: _fingerprint_texts(texts, lexicon_broadcast, num_subsets),
                "string",
                text_col,
            )
            hashed_df = df.select(struct("*").alias("row"), hashes.alias("hashes"))
        else:
            hashed_df = self._joined(df, text_col)
        fallback = concat(
            md5(text_or_empty(col("row")[text_col])), lit("-" * (num_subsets - 1))
        )
        return hashed_df.select(
            col("row").withField(output_col, coalesce("hashes", fallback)).alias("row")
        ).select("row.*")

    def _joined(self, df: DataFrame, text_col: str) -> DataFrame:
        num_subsets = self.subsets
        join_key = unhex(md5(text_or_empty(text_col)))

        def hash_subsets(entries: pa.Array) -> pa.Array:
            terms, masks = (field.to_numpy() for field in entries.flatten().flatten())
            return _hash_subsets(
                terms,
                masks,
                sizes_to_offsets(entries.value_lengths().to_numpy()),
                num_subsets,
            )

        terms_df = df.select(join_key.alias("key"), _terms(text_col).alias("terms"))
        terms_df = terms_df.select("key", explode("terms").alias("term"))
        entries_df = terms_df.join(self.terms.hint("merge"), "term").groupBy("key")
        entries_df = entries_df.agg(
            sort_array(collect_set(struct("term", "mask"))).alias("entries")
        )
        return join_decisions(
            df,
            join_key,
            entries_df.select(
                "key", arrow_udf(hash_subsets, "string")("entries").alias("hashes")
            ),
        )


def fit_lexicon(
    docs_df: DataFrame,
    min_idf: float = 1.5,
    max_idf: float = 9.0,
    num_subsets: int = 48,
    decay: float = 0.86,
    seed: int = DEFAULT_SEED,
) -> Lexicon:
    """Build a lexicon of the terms in ``docs_df`` with an IDF between ``min_idf`` and ``max_idf``.

    IDF is ln(total rows / rows with the term), and a term is the lower-cased letters and digits of a
    word. Subset ``n`` samples each term with probability ``decay ** n``. The lexicon size is bounded
    by ``exp(max_idf)`` times the mean number of terms per document, regardless of corpus size.
    """
    spark = docs_df.sparkSession
    if not 0 < num_subsets <= MAX_SUBSETS:
        raise ValueError(f"Choose between 1 and {MAX_SUBSETS} subsets")
    idf = log(lit(float(docs_df.count())) / col("count"))

    def append_subset_bit(mask: Column, subset_index: Column) -> Column:
        in_subset = random_fraction("lexicon", subset_index, "term", seed=seed) < F.pow(
            lit(decay), subset_index
        )
        return 2 * mask + in_subset.cast("bigint")

    mask = aggregate(
        sequence(lit(num_subsets - 1), lit(0)), lit(0).cast("bigint"), append_subset_bit
    )
    with eager_shuffle_cleanup(spark):
        doc_counts_df = (
            docs_df.select(_terms("text").alias("terms"))
            .selectExpr("explode(terms) AS term")
            .groupBy("term")
            .count()
        )
        terms_df = checkpoint_table(
            doc_counts_df.filter(idf.between(min_idf, max_idf)).select(
                "term", mask.alias("mask")
            )
        )
    if not fits_broadcast(spark, BYTES_PER_TERM * terms_df.count()):
        return Lexicon(terms_df, num_subsets, None)
    arrays = [
        column.to_numpy() for column in terms_df.toArrow().sort_by("term").columns
    ]
    return Lexicon(terms_df, num_subsets, spark.sparkContext.broadcast(arrays))


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching subset hashes, ignoring slots that are empty in both fingerprints."""

    def hashes_match(left: Column, right: Column) -> Column:
        return when((left != "") | (right != ""), left == right)

    matches = array_compact(
        zip_with(split(fingerprint, "-"), split(other, "-"), hashes_match)
    )
    return evaluate_once(
        matches,
        lambda flags: try_divide(
            array_size(array_remove(flags, False)), array_size(flags)
        ),
    )


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted term hashes, each text's sorted indices into them, and per-text offsets."""
    words = split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", ""
    )
    hashes, term_indices = np.unique(
        hash_strings(normalised).view(np.int64), return_inverse=True
    )
    is_term = pc.not_equal(normalised, "").to_numpy(zero_copy_only=False)
    doc_term_pairs = sorted_distinct(
        (offsets_to_segment_ids(words.offsets) << 32 | term_indices[words.codes])[
            is_term[words.codes]
        ]
    )
    return (
        hashes,
        doc_term_pairs & 0xFFFFFFFF,
        np.searchsorted(doc_term_pairs, np.arange(len(texts) + 1) << 32),
    )


def _terms(text_col: str) -> Column:
    def hash_terms(texts: pa.Array) -> pa.Array:
        hashes, term_indices, offsets = _distinct_terms(texts)
        return to_list_array(hashes[term_indices], offsets)

    return map_texts(hash_terms, "array<bigint>", text_col)


def _fingerprint_texts(
    texts: pa.Array, lexicon_broadcast: Broadcast, num_subsets: int
) -> pa.Array:
    lexicon_terms, lexicon_masks = lexicon_broadcast.value
    hashes, term_indices, offsets = _distinct_terms(texts)
    masks = np.zeros_like(hashes)
    if len(lexicon_terms):
        lookup_indices = np.searchsorted(lexicon_terms, hashes).clip(
            max=len(lexicon_terms) - 1
        )
        masks = np.where(
            lexicon_terms[lookup_indices] == hashes, lexicon_masks[lookup_indices], 0
        )
    return _hash_subsets(
        hashes[term_indices], masks[term_indices], offsets, num_subsets
    )


def _hash_subsets(
    terms: np.ndarray, masks: np.ndarray, offsets: np.ndarray, num_subsets: int
) -> pa.Array:
    """Hash each text's sorted terms per subset and concatenate the hashes. Texts with no lexicon terms get null."""
    subset_hashes = []
    for subset_index in range(num_subsets):
        member_indices = np.flatnonzero(masks & 1 << subset_index != 0)
        data, byte_offsets = (
            terms[member_indices].tobytes(),
            (terms.itemsize * np.searchsorted(member_indices, offsets)).tolist(),
        )
        # Use a 128-bit hash for the full lexicon (subset 0) so it can serve as a key on its own.
        hash_fn = xxhash.xxh32_hexdigest if subset_index else xxhash.xxh3_128_hexdigest
        subset_hashes.append(
            [
                hash_fn(data[start:end]) if start < end else ""
                for start, end in pairwise(byte_offsets)
            ]
        )
    return pa.array(
        ["-".join(hashes) if hashes[0] else None for hashes in zip(*subset_hashes)],
        pa.string(),
    )
