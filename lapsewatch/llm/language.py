"""Language identification using bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its common n-grams. The filters share their hash functions and
store one bit per language in each slot, so a few lookups return a bitmask of all languages that
contain an n-gram. The predicted language is the one with the highest hit rate after correcting
for its filter's false positive rate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, explode, expr, shiftright

from lapsewatch.llm.blocks import (
    to_list_array,
    map_texts,
    sizes_to_offsets,
    sum_segments,
    mix64,
    split_words,
    string_bytes,
)
from lapsewatch.llm.text import words
from lapsewatch.runtime import checkpoint_table, create_local_dataframe
from lapsewatch.session import eager_shuffle_cleanup

UNDETERMINED = "und"
NGRAM_BYTES = (2, 4, 6)

# Each Bloom filter probe uses a separate bit range of the n-gram's 64-bit hash.
NUM_HASHES = 3
MAX_SLOT_BITS = 64 // NUM_HASHES

# Limits the broadcast filters to 128 MiB at MAX_SLOT_BITS.
MAX_LANGUAGES = 512


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filter ``masks`` and ``false_positive_rates`` for ``languages``, ordered by descending training size.

    Bit ``i % 8`` of ``masks.value[i // 8, slot]`` belongs to language ``i``.
    """

    languages: list[str]
    masks: Broadcast
    false_positive_rates: np.ndarray
    slot_bits: int

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang`` and ``score``, the estimated fraction of the text's n-grams in that language.

        Ties go to the language with more training data. The result is ``UNDETERMINED`` with a score
        of 0 if the text is null or has no letters, or if no languages were fitted.
        """
        return map_texts(
            self._predict_block, "struct<lang: string, score: double>", text
        )

    def _predict_block(self, texts: pa.Array) -> pa.Array:
        tokens = split_words(texts)
        ngrams, ngram_offsets = _hash_word_ngrams(tokens.distinct)
        slots = [
            (ngrams >> probe * self.slot_bits) & (2**self.slot_bits - 1)
            for probe in range(NUM_HASHES)
        ]
        ngram_counts = np.maximum(
            sum_segments(np.diff(ngram_offsets)[tokens.codes], tokens.offsets), 1
        )
        best_indices = np.zeros(len(texts), int)
        best_scores = np.full(len(texts), -np.inf)
        for lang_index, fp_rate in enumerate(self.false_positive_rates):
            if lang_index % 8 == 0:
                masks = np.bitwise_and.reduce(
                    [self.masks.value[lang_index // 8].take(slot) for slot in slots]
                )
            hits = sum_segments(
                sum_segments(masks >> lang_index % 8 & 1, ngram_offsets)[tokens.codes],
                tokens.offsets,
            )
            hit_rate = np.maximum(hits / ngram_counts - fp_rate, 0) / max(
                1 - fp_rate, 1e-9
            )
            best_indices = np.where(
                hit_rate > best_scores, lang_index + 1, best_indices
            )
            best_scores = np.maximum(hit_rate, best_scores)
        best_indices *= pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scores = np.where(best_indices > 0, best_scores.clip(0, 1), 0.0)
        predicted_langs = pa.array([UNDETERMINED, *self.languages]).take(best_indices)
        return pa.StructArray.from_arrays(
            [predicted_langs, pa.array(scores)], ["lang", "score"]
        )


def fit_language_filters(
    docs: DataFrame, min_frequency: float = 5e-6, slot_bits: int = MAX_SLOT_BITS
) -> LanguageFilters:
    """Fit a Bloom filter per language on the ``text`` and ``lang`` of ``docs``, ignoring rows where either is null.

    Each filter has ``2 ** slot_bits`` bits and stores the n-grams with a relative frequency of at least ``min_frequency``
    in its language. This excludes quoted foreign words and limits a filter to ``1 / min_frequency`` n-grams.
    """
    if not 6 <= slot_bits <= MAX_SLOT_BITS:
        raise ValueError(f"slot_bits must lie between 6 and {MAX_SLOT_BITS}")
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark):
        labelled_words = docs.filter("lang IS NOT NULL").select(
            col("lang").cast("string"), explode(words()).alias("word")
        )
        ngrams = map_texts(
            lambda block: to_list_array(*_hash_word_ngrams(block)),
            "array<bigint>",
            "word",
        )
        counts = (
            labelled_words.groupBy("lang", "word").count().withColumn("grams", ngrams)
        )
        counts = counts.select("lang", "count", explode("grams").alias("gram"))
        counts = checkpoint_table(
            counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    totals = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")

    min_counts = [
        (lang, lang_index, total * min_frequency)
        for lang_index, (lang, total) in enumerate(totals)
    ]
    min_counts = broadcast(
        create_local_dataframe(
            spark, min_counts, "lang string, number int, floor double"
        )
    )
    probes = array(
        *(
            shiftright("gram", probe * slot_bits).bitwiseAND(2**slot_bits - 1)
            for probe in range(NUM_HASHES)
        )
    )
    slots = (
        counts.join(min_counts, "lang")
        .filter("count >= floor")
        .select("number", explode(probes).alias("slot"))
    )
    bitset_chunks = slots.groupBy("number", expr("slot div 64")).agg(
        expr("bit_or(shiftleft(1L, int(slot % 64)))")
    )
    lang_index, chunk_index, bits = (
        column.to_numpy() for column in bitset_chunks.toArrow().columns
    )
    bitsets = np.zeros((len(totals), 2**slot_bits // 64), "<i8")
    bitsets[lang_index, chunk_index] = bits

    masks = np.zeros((-(-len(totals) // 8), 2**slot_bits), np.uint8)
    fp_rates = np.zeros(len(totals))
    for lang_index, bitset in enumerate(bitsets):
        is_set = np.unpackbits(bitset.view(np.uint8), bitorder="little")
        masks[lang_index // 8] |= is_set << lang_index % 8
        fp_rates[lang_index] = is_set.mean() ** NUM_HASHES
    return LanguageFilters(
        [lang for lang, _ in totals],
        spark.sparkContext.broadcast(masks),
        fp_rates,
        slot_bits,
    )


def _hash_word_ngrams(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte n-grams of each word's lowercased, space-padded letters, with per-word offsets."""
    letters = pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+", "")
    data, offsets = string_bytes(
        pc.if_else(
            pc.equal(letters, ""),
            letters,
            pc.binary_join_element_wise("", letters, "", " "),
        )
    )
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    byte_windows = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=1)
    ngrams = np.stack(
        [byte_windows & np.uint64(256**size - 1) for size in NGRAM_BYTES], axis=1
    )
    within_word = np.stack([remaining_bytes >= size for size in NGRAM_BYTES], axis=1)
    ngrams_per_word = sum(
        np.maximum(np.diff(offsets) - size + 1, 0) for size in NGRAM_BYTES
    )
    return mix64(ngrams[within_word]).view(np.int64), sizes_to_offsets(ngrams_per_word)
