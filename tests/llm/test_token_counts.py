import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from lapsewatch.llm import queries
from lapsewatch.llm.pieces import BlockEncoder
from lapsewatch.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from lapsewatch.runtime import create_local_dataframe
from tests.llm import corpus


def expected_histogram(lengths: list[int]) -> list[tuple]:
    def build_row(length: int) -> tuple:
        tail = [n for n in lengths if n >= length]
        cdf = sum(n <= length for n in lengths) / len(lengths)
        truncated_total = sum(min(n, length) for n in lengths)
        return (
            length,
            lengths.count(length),
            len(tail),
            sum(tail),
            truncated_total,
            cdf,
            len(lengths),
            sum(lengths),
        )

    return corpus.sorted_rows(map(build_row, set(lengths)))


def encoded_lengths(model, texts: list) -> list[int]:
    return [
        len(ids) + 1
        for ids in BlockEncoder(model)(pa.array([text or "" for text in texts]))
    ]


def test_query_counts_tokens_for_every_document(
    spark, small_dir, sample_docs, piece_model
):
    lengths = encoded_lengths(piece_model, [doc.text for doc in sample_docs.values()])
    assert corpus.sorted_rows(
        queries.token_counts(spark, small_dir)
    ) == expected_histogram(lengths)


def test_truncated_totals_and_quantiles_match_reference(spark, as_if_large):
    lengths = [0, 0, 1000, *(i**2 % 211 for i in range(397))]
    histogram_df = length_histogram(
        create_local_dataframe(
            spark, [[length or None] for length in lengths], "n int"
        ),
        col("n"),
    )
    assert corpus.sorted_rows(histogram_df) == expected_histogram(lengths)
    limits = [*range(215), 999, 1000, 5000]
    probabilities = [0, 0.01, 0.25, 0.5, 0.99, 1]
    excess = {limit: [n - limit for n in lengths if n > limit] for limit in limits}
    assert corpus.sorted_rows(
        truncated_totals(histogram_df, limits)
    ) == corpus.sorted_rows(
        (
            limit,
            len(excess[limit]),
            sum(excess[limit]),
            sum(min(n, limit) for n in lengths),
        )
        for limit in limits
    )
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert dict(length_quantiles(histogram_df, probabilities).collect()) == dict(
        zip(probabilities, expected)
    )


def test_histogram_handles_edge_case_rows_and_empty_input(
    awkward, no_docs, piece_model
):
    lengths = encoded_lengths(
        piece_model, [text for _, text, *_ in corpus.EDGE_CASE_DOCUMENTS]
    )
    assert corpus.sorted_rows(
        length_histogram(awkward, piece_model.count("text"))
    ) == expected_histogram(lengths)
    empty_df = length_histogram(no_docs, piece_model.count("text"))
    assert (
        empty_df.isEmpty()
        and truncated_totals(empty_df, [8]).isEmpty()
        and length_quantiles(empty_df, [1]).isEmpty()
    )
