import random

import pytest
from pyspark.sql.functions import upper

from lapsewatch.llm import queries
from lapsewatch.llm.language import UNDETERMINED, fit_language_filters
from lapsewatch.llm.tables import read_corpus
from lapsewatch.runtime import create_local_dataframe
from tests.llm import corpus


def create_synthetic_language_df(spark, syllable_counts: list[int], split: str):
    rows = []
    for lang_index, count in enumerate(syllable_counts):
        rng = random.Random(lang_index)
        alphabet = (
            "абвгдежзиклмноп" if lang_index % 3 == 2 else "abcdefghijklmnopqrstuvwxyzéñ"
        )
        syllables = ["".join(rng.choices(alphabet, k=2)) for _ in range(count)]
        rows += [
            (corpus.generate_text((split, i), 60, syllables), f"l{lang_index}")
            for i in range(20)
        ]
    return create_local_dataframe(spark, rows, "text string, lang string")


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    rows = (
        queries.language_id(spark, medium_dir)
        .join(read_corpus(spark, medium_dir), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert 0.15 < len(held_out) / len(rows) < 0.25 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out)


def test_distinguishes_more_languages_than_fit_in_one_mask_byte(spark):
    filters = fit_language_filters(
        create_synthetic_language_df(spark, [12] * 11, "train")
    )
    predictions_df = create_synthetic_language_df(spark, [12] * 11, "test").select(
        "lang", filters.predict(upper("text"))["lang"]
    )
    assert all(lang == prediction for lang, prediction in predictions_df.collect())


def test_false_positives_do_not_inflate_score_of_saturated_filter(spark):
    filters = fit_language_filters(
        create_synthetic_language_df(spark, [200, 4], "train"), slot_bits=13
    )
    assert filters.false_positive_rates[filters.languages.index("l0")] > 0.4
    greek_syllables = [
        "".join(pair) for pair in zip("αβγδεζηθικλμνξπρ" * 3, "αεηιουω" * 7)
    ]
    unseen_language_df = corpus.table(
        spark, [corpus.generate_text("foreign", 3000, greek_syllables)]
    )
    assert unseen_language_df.select(filters.predict()["score"]).first()[
        0
    ] == pytest.approx(0, abs=0.25)


def test_texts_without_letters_are_undetermined(spark, awkward):
    filters = fit_language_filters(awkward)
    assert filters.languages == ["en", "de"]
    texts_df = awkward.select("text").union(
        corpus.table(spark, ["12 + 3!", "́", "😀", "ß", "語"]).select("text")
    )
    for text, (lang, score) in texts_df.select("text", filters.predict()).collect():
        assert (lang in filters.languages) == any(map(str.isalpha, text or ""))
        assert 0 <= score <= 1 and (lang != UNDETERMINED or score == 0)


def test_filters_fitted_on_empty_table_predict_undetermined(awkward, no_docs):
    filters = fit_language_filters(no_docs)
    assert {
        tuple(prediction)
        for (prediction,) in awkward.select(filters.predict()).collect()
    } == {(UNDETERMINED, 0.0)}
    assert no_docs.select(filters.predict()).collect() == []
