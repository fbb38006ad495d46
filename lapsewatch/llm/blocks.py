"""Arrow helpers for vectorised processing of text blocks within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from lapsewatch.llm.text import text_or_empty

BLOCK_BYTES = 2 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a block. Text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once per block."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.greater(pc.binary_length(word_lists.values), 0)
    encoded = word_lists.values.filter(is_non_empty).dictionary_encode()
    offsets = sizes_to_offsets(is_non_empty.to_numpy(zero_copy_only=False))[
        word_lists.offsets.to_numpy()
    ]
    return EncodedWords(offsets, encoded.indices.to_numpy(), encoded.dictionary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment, or 0 for an empty segment."""
    return np.diff(sizes_to_offsets(values)[offsets])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. On hashes, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets in that buffer."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def iter_text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield blocks of whole texts, about ``BLOCK_BYTES`` each, regardless of the session's batch size."""
    block_ids = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // BLOCK_BYTES
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(texts)]
    ):
        yield texts[start:end].cast(pa.string())


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text_col: Column | str
) -> Column:
    """Apply ``kernel`` to each block, after replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(block) for block in iter_text_blocks(texts)])

    # Kernels are deterministic; asNondeterministic() only stops Spark from re-evaluating the UDF per reference.
    return arrow_udf(apply, return_type).asNondeterministic()(
        make_valid_utf8(text_or_empty(text_col))
    )
