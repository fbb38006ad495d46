"""MinHash sketches of shingle sets, with sequential pruning and exact verification of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Everything here operates on a single
block of texts; ``near_duplicates`` decides how texts are partitioned across tasks.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lapsewatch.llm.blocks import (
    to_list_array,
    hash_strings,
    sizes_to_offsets,
    mix64,
    sorted_distinct,
    split_words,
)

SKETCH_SCHEMA = "struct<n_shingles: bigint, set_id: string, bands: array<bigint>, signature: binary>"
HASHES_PER_BATCH = 32

# Signatures store one byte per MinHash value, so two different values collide with this probability.
COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MinHash:
    """Similarity and recall settings for near-duplicate detection with MinHash LSH.

    Args:
        shingle_words: Words per shingle. A text with fewer words forms a single shingle.
        threshold: Minimum Jaccard similarity for two shingle sets to be near duplicates.
        miss_probability: The probability that two sets exactly at the threshold share no band. A pair
            is also pruned when its posterior probability of reaching the threshold falls below this.
        batches: Signature length, in batches of ``HASHES_PER_BATCH``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    batches: int = 10
    seed: int = 42

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                f"Need at least one word per shingle, and shares between 0 and 1: {self}"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the number and width of the widest LSH bands that satisfy ``miss_probability``."""
        num_hashes = self.batches * HASHES_PER_BATCH
        for band_width in range(num_hashes, 0, -1):
            for num_bands in range(1, num_hashes // band_width + 1):
                if (
                    1 - self.threshold**band_width
                ) ** num_bands <= self.miss_probability:
                    return num_bands, band_width
        raise ValueError(f"Too few batches for so low a threshold: {self}")

    def least_matches(self) -> list[int]:
        """Return the minimum number of matching hashes a pair needs after each batch to avoid pruning.

        With a uniform prior, m matches among n hashes give the match rate a Beta(m + 1, n - m + 1)
        posterior. Its mass above p, the match rate at the threshold, is P(Binomial(n + 1, p) <= m).
        """
        rate = min(
            self.threshold + (1 - self.threshold) * COLLISION_PROBABILITY, 1 - 1e-12
        )
        min_matches = []
        for batch in range(1, self.batches + 1):
            trials = batch * HASHES_PER_BATCH + 1
            matches = np.arange(trials)
            log_binomials = np.array(
                [math.log(math.comb(trials, count)) for count in range(trials)]
            )
            posterior = np.cumsum(
                np.exp(
                    log_binomials
                    + matches * math.log(rate)
                    + (trials - matches) * math.log1p(-rate)
                )
            )
            min_matches.append(
                min(int(np.searchsorted(posterior, self.miss_probability)), trials - 1)
            )
        return min_matches

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reaches_threshold(
        self, intersection: np.ndarray, union: np.ndarray
    ) -> np.ndarray:
        """Check whether ``intersection / union`` is at least the threshold, using exact arithmetic."""
        return (
            self.exact_threshold.denominator * intersection
            >= self.exact_threshold.numerator * union
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, lowercasing only ASCII letters."""
        words = split_words(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.distinct)[words.codes]
        hashes_by_width = [word_hashes[:0], word_hashes]
        for width in range(1, self.shingle_words):
            hashes_by_width.append(
                mix64(hashes_by_width[width][:-1] * np.uint64(3) + word_hashes[width:])
            )
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            width = min(self.shingle_words, end - start)
            sets.append(
                sorted_distinct(hashes_by_width[width][start : end - width + 1])
            )
        return sets

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return ``shingle_sets`` as an Arrow list array."""
        sets = self.shingle_sets(texts)
        return to_list_array(
            np.concatenate(sets).view(np.int64), sizes_to_offsets([*map(len, sets)])
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute a ``SKETCH_SCHEMA`` struct per text. Equal shingle sets share a ``set_id``, which is null if empty."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = (np.concatenate(sets) >> 32).astype(np.uint32) | 1
        nonempty_rows = np.flatnonzero(sizes)
        starts = sizes_to_offsets(sizes)[nonempty_rows]
        hash_seeds = mix64(
            np.arange(self.batches * HASHES_PER_BATCH, dtype=np.uint64)
            + np.uint64(self.seed << 32)
        )
        min_hashes = np.zeros((len(sets), len(hash_seeds)), np.uint64)
        for index, multiplier in enumerate(hash_seeds.astype(np.uint32) | 1):
            min_hashes[nonempty_rows, index] = np.minimum.reduceat(
                shingles * multiplier, starts
            )
        min_hashes = mix64(min_hashes + hash_seeds)
        num_bands, band_width = self.banding()
        band_keys = (
            min_hashes[:, : num_bands * band_width]
            .reshape(-1, band_width)
            .sum(axis=1)
            .view(np.int64)
        )
        fields = {
            "n_shingles": pa.array(sizes, pa.int64()),
            "set_id": pa.array(
                [*map(xxhash.xxh3_128_hexdigest, sets)], pa.string(), mask=sizes == 0
            ),
            "bands": to_list_array(band_keys, np.arange(len(sets) + 1) * num_bands),
            "signature": pa.array(
                [row.tobytes() for row in min_hashes.astype(np.uint8)]
            ),
        }
        return pa.StructArray.from_arrays([*fields.values()], [*fields])


def prune_candidate_pairs(
    left: np.ndarray, right: np.ndarray, signatures: np.ndarray, min_matches: list[int]
):
    """Return the pairs of row indices into ``signatures`` that meet ``min_matches`` after every batch."""
    matches = np.zeros(len(left), np.int16)
    for batch, required_matches in zip(
        np.split(signatures, len(min_matches), axis=1), min_matches
    ):
        batch = np.ascontiguousarray(batch)
        is_match = batch.take(left, axis=0) == batch.take(right, axis=0)
        for chunk_matches in np.bitwise_count(is_match.view(np.uint64)).T:
            matches += chunk_matches
        keep_indices = np.flatnonzero(matches >= required_matches)
        left = left[keep_indices]
        right = right[keep_indices]
        matches = matches[keep_indices]
    return left, right


def merge_similar(
    minhash: MinHash,
    texts: pa.Array,
    candidates_by_row: list[np.ndarray],
    groups: np.ndarray,
) -> np.ndarray:
    """Merge the ``groups`` of texts whose exact Jaccard similarity meets the threshold, keeping the lowest group ID.

    Each text is compared with its candidates in ``candidates_by_row``, skipping those already in its group.
    """
    sets = minhash.shingle_sets(texts)
    sizes = np.array([len(shingles) for shingles in sets])
    codes, distinct_shingles = pd.factorize(np.concatenate(sets))
    sets, groups = np.split(codes, sizes_to_offsets(sizes)[1:-1]), groups.copy()
    in_current_set = np.zeros(len(distinct_shingles), bool)
    for row, candidates in enumerate(candidates_by_row):
        candidates = candidates[groups[candidates] != groups[row]]
        if len(candidates):
            in_current_set[sets[row]] = True
            is_shared = in_current_set.take(
                np.concatenate([sets[candidate] for candidate in candidates.tolist()])
            )
            in_current_set[sets[row]] = False
            intersection = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            similar_rows = candidates[
                minhash.reaches_threshold(
                    intersection, sizes[row] + sizes[candidates] - intersection
                )
            ]
            groups_to_merge = groups[np.append(similar_rows, row)]
            groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
    return groups
