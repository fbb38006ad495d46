"""SentencePiece encoding and decoding as column expressions that match the library's output.

The library is only used on the driver, to load the model file. The vocabulary is serialised with the tasks.
"""

import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, lit

from lapsewatch.llm.backtracking import BacktrackingTokenizer, merge
from lapsewatch.llm.blocks import to_list_array, map_texts, string_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
CACHED_RUNS, LONGEST_CACHED_RUN = 1 << 18, 64

# Texts that encode differently if a model uses another algorithm, a normaliser or other whitespace rules.
PROBE_TEXTS = [
    "  Two  spaces,\ta tab\nand the ﬁrst Ａ①  ",
    "unbelievably retokenised \U0001fae0 12345",
]


@dataclass(frozen=True)
class PieceModel:
    """A BPE SentencePiece model with byte fallback and no text normalisation.

    Pieces are stored with plain spaces. ``surfaces`` holds the bytes that each id decodes to.
    """

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    unknown_id: int
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``. Reject unsupported model types."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        scores, ids, byte_ids, surfaces = {}, {}, {}, []
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                scores[piece], ids[piece] = processor.get_score(token_id), token_id
        reachable = {
            piece: token_id
            for piece, token_id in ids.items()
            if merge(piece, scores) == [piece]
        }
        byte_ids = [token_id for _, token_id in sorted(byte_ids.items())]
        model = cls(
            scores,
            reachable,
            byte_ids,
            surfaces,
            processor.unk_id(),
            processor.bos_id(),
            processor.eos_id(),
        )
        probes = [*PROBE_TEXTS, *(ids.keys() - reachable.keys())]
        if len(byte_ids) < 256 or BlockEncoder(model)(
            pa.array(probes)
        ).to_pylist() != processor.encode(probes):
            raise ValueError(
                f"{path} is not a plain BPE model with byte fallback and without normalisation"
            )
        return model

    def encode(
        self, text: Column | str, add_begin: bool = False, add_end: bool = True
    ) -> Column:
        """Encode the full text as token ids. A null or empty text yields only the requested BOS/EOS tokens."""
        ids = map_texts(BlockEncoder(self), "array<int>", text)
        ids = concat(F.array(lit(self.begin_id)), ids) if add_begin else ids
        return concat(ids, F.array(lit(self.end_id))) if add_end else ids

    def count(
        self, text: Column | str, add_begin: bool = False, add_end: bool = True
    ) -> Column:
        """Count the tokens that ``encode`` would return, without transferring the ids out of Python."""
        encoder = BlockEncoder(self)
        n_tokens = map_texts(
            lambda texts: pc.list_value_length(encoder(texts)), "int", text
        )
        return n_tokens.cast("bigint") + int(add_begin) + int(add_end)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text. Control ids add nothing, invalid bytes become U+FFFD and null yields an empty string.

        Null or out-of-vocabulary ids decode as the unknown token.
        """
        decoder = BlockDecoder(self)

        def apply(rows: pa.Array) -> pa.Array:
            return decoder(rows)

        return arrow_udf(apply, "string")(ids)


class BlockEncoder:
    """Encodes blocks of texts within one task.

    Texts are split between bytes that are never adjacent within a piece, so no piece spans a split.
    The resulting runs are encoded independently and cached, so a task encodes each frequent run only once.
    """

    def __init__(self, model: PieceModel):
        self.scores = model.scores
        self.ids = model.ids
        self.byte_ids = model.byte_ids
        self.can_cut = np.ones((256, 256), bool)
        self.can_cut[:, 0x80:0xC0] = False
        for byte_pair in {
            pair for piece in self.ids for pair in pairwise(piece.encode())
        }:
            self.can_cut[byte_pair] = False
        self.backtracker = self.cached_run = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.backtracker is None:
            self.backtracker = BacktrackingTokenizer(self.scores, list(self.ids))
            self.cached_run = lru_cache(CACHED_RUNS)(self.encode_run)
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARK, " "), " "
        )
        data, text_offsets = string_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.can_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        runs = runs.dictionary_encode()
        encoded = [
            (
                self.cached_run(run)
                if len(run) <= LONGEST_CACHED_RUN
                else self.encode_run(run)
            )
            for run in runs.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, run_offsets = string_bytes(
            pa.array(encoded, pa.large_binary()).take(runs.indices)
        )
        return to_list_array(
            ids.view(np.int32),
            run_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def encode_run(self, run: str) -> bytes:
        """Encode a run as packed 32-bit token ids, using byte fallback for out-of-vocabulary characters."""
        ids = array("i")
        for piece in self.backtracker.split(run):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()


class BlockDecoder:
    """Decodes batches of id arrays within one task."""

    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(model.surfaces, pa.large_binary())
        self.unknown_id = model.unknown_id
        self.is_control = np.array([not surface for surface in model.surfaces])
        self.has_added_space = np.array(
            [surface.startswith(b" ") for surface in model.surfaces]
        )
        self.has_added_space[[model.unknown_id, *model.byte_ids]] = False

    def __call__(self, rows: pa.Array) -> pa.Array:
        ids = rows.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, offsets = string_bytes(self.surfaces.take(ids))
        texts, end = [], 0
        for size in pc.list_value_length(rows).fill_null(0).to_pylist():
            start, end = end, end + size
            is_control = self.is_control[ids[start:end]]
            # A multi-byte character cannot span a control token.
            boundaries = offsets[[start, *start + np.flatnonzero(is_control), end]]
            text = "".join(
                _decode_utf8(data[lo:hi].tobytes()) for lo, hi in pairwise(boundaries)
            )
            texts.append(
                text[1:]
                if text and self.has_added_space[ids[start + is_control.argmin()]]
                else text
            )
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
