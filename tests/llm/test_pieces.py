import hashlib
import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.backtracking import BacktrackingTokenizer, merge
from lapsewatch.llm.pieces import DEFAULT_MODEL, BlockDecoder, BlockEncoder
from tests.llm import corpus

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "the",
    "ing",
    "aaa",
    "====",
    "<s>",
    "<0x41>",
    "é",
    "語",
    "🫠",
    "\x00",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS)
    | st.text(max_size=4)
    | st.text("abeinrst .", max_size=12)
).map("".join)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def encoder(piece_model):
    return BlockEncoder(piece_model)


@pytest.fixture(scope="module")
def decoder(piece_model):
    return BlockDecoder(piece_model)


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.text("abc", min_size=2, max_size=4), st.integers(0, 5)),
    st.text("abcd", max_size=40),
)
def test_backtracking_matches_bpe_merging_for_any_vocabulary(scores, text):
    reachable = ["a", *(piece for piece in scores if merge(piece, scores) == [piece])]
    assert BacktrackingTokenizer(scores, reachable).split(text) == merge(text, scores)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_token_ids_match_sentencepiece(library, encoder, texts):
    assert encoder(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoding_matches_sentencepiece_for_all_pieces_and_long_runs(library, encoder):
    pieces = [library.id_to_piece(token_id) for token_id in range(library.vocab_size())]
    texts = [
        *pieces,
        "".join(pieces),
        *(char * count for char in " a=\r" for count in (*range(70), 50_001)),
    ]
    assert encoder(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 28705])
            | st.integers(0, 300)
            | st.integers(0, 31_999)
        )
    )
)
def test_decoding_matches_sentencepiece_for_arbitrary_ids(library, decoder, rows):
    assert decoder(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in rows
    ]


def test_round_trip_query_hashes_match_sentencepiece(
    spark, small_dir, sample_docs, library
):
    def build_expected_row(doc) -> tuple:
        ids = library.encode(doc.text, add_eos=True)
        texts = " ".join(map(str, ids)), library.decode(ids)
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    result_df = queries.piece_round_trip(spark, small_dir)
    assert corpus.sorted_rows(result_df) == corpus.sorted_rows(
        map(build_expected_row, sample_docs.values())
    )


def test_encodes_and_decodes_edge_case_rows(awkward, no_docs, piece_model, library):
    encoded_df = awkward.withColumn("ids", piece_model.encode("text", add_begin=True))
    rows = encoded_df.select("text", "ids", piece_model.decode("ids")).collect()
    assert len(rows) == len(corpus.EDGE_CASE_DOCUMENTS)
    for text, ids, decoded in rows:
        assert ids == library.encode(
            text or "", add_bos=True, add_eos=True
        ) and decoded == library.decode(ids)
    assert (
        no_docs.select(piece_model.decode(piece_model.encode("text"))).collect() == []
    )


def test_invalid_utf8_and_token_ids_use_fallback_values(spark, piece_model, library):
    df = spark.sql(
        "SELECT string(X'61FF62') AS text, array(264, NULL, -1, 32000) AS ids"
    )
    df = df.selectExpr("*", "cast(NULL AS array<int>) AS no")
    assert df.select(
        piece_model.encode("text"), piece_model.decode("ids"), piece_model.decode("no")
    ).first() == (
        library.encode("a�b", add_eos=True),
        library.decode([264, 0, 0, 0]),
        "",
    )
