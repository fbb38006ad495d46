import random
from collections import Counter

import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from lapsewatch.llm.quality import assess_quality, quality_signals
from lapsewatch.llm.tables import read_corpus
from tests.llm import corpus, plain


def test_signals_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "é", "#", "a|", "😀", " ", " ", "\n", "\t", "\r", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += ["a a a a", "a b c a b c d", "a b c\n \n \na b c\na b c ", "la " * 100_000]
    texts += [text for _, text, *_ in corpus.EDGE_CASE_DOCUMENTS]
    signals_df = quality_signals(corpus.table(spark, texts))
    assert not corpus.uses_python_udf(signals_df)
    for row in signals_df.collect():
        expected = plain.compute_base_signals(texts[row.key.doc_id])
        assert {name: row[name] for name in expected} == expected


def test_expectation_maximisation_recovers_true_accuracies():
    rng = random.Random(5)
    good_accuracies = [0.95, 0.9, 0.99, 0.7, 0.85]
    bad_accuracies = [0.9, 0.6, 0.4, 0.8, 0.75]
    pattern_counts = Counter()
    for _ in range(60_000):
        true_label, accuracies = (
            (GOOD, good_accuracies) if rng.random() < 0.7 else (BAD, bad_accuracies)
        )
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)
        ] += 1
    model = fit_label_model(pattern_counts, 5)
    assert [model.good_share, *model.on_good, *model.on_bad] == pytest.approx(
        [0.7, *good_accuracies, *bad_accuracies], abs=0.02
    )


def test_predictions_match_held_out_labels(spark, medium_dir):
    labels_df = read_corpus(spark, medium_dir, "labels")
    rows = (
        queries.quality_rules(spark, medium_dir)
        .drop("quality")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    outcomes = Counter((row.quality, row.kept) for row in rows if not row.base_failed)
    assert outcomes[1, True] >= 99 * outcomes[1, False] and outcomes[0, False] >= max(
        19 * outcomes[0, True], 10
    )


def test_keeps_documents_failing_one_rule_and_drops_those_failing_several(spark):
    clean = [corpus.generate_text(seed, 80) for seed in range(200)]
    unterminated = [text.rstrip(".") for text in clean[:20]]
    # Synthetic text, deliberately corrupted for this test.
    spam = [text.replace(" ", "$$$ ") for text in clean[:30]]
    rows = (
        assess_quality(corpus.table(spark, [*clean, *unterminated, *spam]))
        .report()
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [True] * 220 + [False] * 30
    assert all(BAD in row.votes for row in rows[200:])


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = corpus.table(
        spark, [corpus.generate_text(seed, 50 + seed) for seed in range(100)]
    )
    assert assess_quality(docs_df).keep_good(docs_df).count() == 100


def test_filters_edge_case_rows_by_text_only(awkward, no_docs):
    filtered_df = assess_quality(awkward).keep_good(awkward)
    assert filtered_df.dtypes == awkward.dtypes
    expected = [
        row
        for row in corpus.EDGE_CASE_DOCUMENTS
        if len(plain.split_words(row[1])) >= 50
    ]
    assert corpus.sorted_rows(
        filtered_df.drop(*corpus.CONFLICTING_COLUMN_NAMES)
    ) == corpus.sorted_rows(expected)
    assert assess_quality(no_docs).report().collect() == []
