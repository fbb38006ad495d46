from collections import Counter
from fractions import Fraction

import pytest

from lapsewatch.llm import mixing, queries
from lapsewatch.llm.mixing import cyclic_weights, fixed_weights, plan_mix
from lapsewatch.runtime import create_local_dataframe
from tests.llm import corpus, plain


def create_sources_df(spark, doc_counts: dict):
    rows = [
        (source, "w " * (1 + i * 7 % 40))
        for source, count in doc_counts.items()
        for i in range(count)
    ]
    return create_local_dataframe(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id bigint, source string, text string",
    )


def assert_follows_cyclic_weights(rows: list) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        assert 0 <= row.copies <= 3 and row.taken == row.copies * row["size"]
        sizes[row.source] += row["size"]
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row["size"])
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = plain.water_fill(
        sizes,
        {name: 1 + i % 3 for i, name in enumerate(sorted_sources)},
        Fraction(sizes.total()),
        3,
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )


def test_source_mix_query_meets_targets(spark, small_dir, sample_docs):
    result_df = queries.source_mix(spark, small_dir)
    assert not corpus.uses_python_udf(result_df)
    rows = result_df.collect()
    sizes = {
        doc_id: len(plain.split_words(doc.text)) for doc_id, doc in sample_docs.items()
    }
    assert {row.doc_id: row["size"] for row in rows} == sizes
    assert_follows_cyclic_weights(rows)


def test_redistributes_excess_until_no_source_exceeds_cap(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "BITS_WITHIN_SLICE", 60)
    docs_df = create_sources_df(
        spark, {"hot": 3000, None: 30, **{f"s{i}": 1 + i for i in range(60)}}
    )
    rows = plan_mix(docs_df, cyclic_weights([1, 2, 3])).report().collect()
    assert_follows_cyclic_weights(rows)
    assert (
        10 < len({row.source for row in rows if row.target == 3 * row.source_size}) < 60
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_sources_df(spark, {"a": 200, "b": 100})
    weight_fn = fixed_weights({"a": 1, "b": 1})
    mix = plan_mix(docs_df, weight_fn)
    report = corpus.sorted_rows(mix.report())
    assert report == corpus.sorted_rows(
        plan_mix(docs_df.repartition(5), weight_fn).report()
    )
    assert report != corpus.sorted_rows(plan_mix(docs_df, weight_fn, seed=1).report())
    copies = Counter(dict(mix.report().select("doc_id", "copies").collect()))
    assert Counter(row.doc_id for row in mix.resample(docs_df).collect()) == copies


def test_caps_budget_at_max_epochs_and_excludes_unweighted_sources(spark):
    mix = plan_mix(
        create_sources_df(spark, {"a": 5, "b": 9, "c": 4}),
        fixed_weights({"a": 1, "b": 5}),
        10,
        max_epochs=2,
    )
    assert set(mix.report().select("source", "copies").collect()) == {
        ("a", 2),
        ("b", 2),
        ("c", 0),
    }


def test_mix_handles_edge_case_rows_and_empty_input(awkward, no_docs):
    mix = plan_mix(awkward, cyclic_weights([1, 2, 3]))
    rows = mix.report().collect()
    resampled_df = mix.resample(awkward)
    assert len(rows) == len(corpus.EDGE_CASE_DOCUMENTS)
    assert_follows_cyclic_weights(rows)
    assert resampled_df.dtypes == awkward.dtypes and resampled_df.count() == sum(
        row.copies for row in rows
    )
    assert plan_mix(no_docs, cyclic_weights([1])).resample(no_docs).collect() == []
