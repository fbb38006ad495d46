import random

import pytest
from pyspark.sql.functions import col, lit

from lapsewatch.llm import queries
from lapsewatch.llm.tables import read_corpus
from lapsewatch.llm.urls import (
    ALLOW,
    BLOCK,
    fit_url_filter,
    lexical_features,
    url_host,
    url_path,
)
from lapsewatch.runtime import create_local_dataframe
from tests.llm import corpus

# All URLs in this module are synthetic. Each case maps a URL to its expected (host, path, rule, verdict).
CASES = {
    "https://WWW.Example.NET/en/A?x=/1#y": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
    "http://example.net?to=http://a.org/fr/": ("example.net", "", None, ALLOW),
    "http://net/": ("net", "/", "net/", BLOCK),
    "http://internet/": ("internet", "/", None, ALLOW),
    "ftp://É.example.com/de/\nx#": (
        "É.example.com",
        "/de/\nx",
        "example.com/de/",
        BLOCK,
    ),
    "://a.org/fr/" + "x" * 200_000: ("a.org", "/fr/" + "x" * 200_000, "org/fr/", ALLOW),
    "example.net/x": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def create_labelled_urls_df(spark, seed: int):
    rng, rows = random.Random(seed), []
    for _ in range(300):
        subdomain, page = corpus.generate_text(rng.random(), 2).rstrip(".").split()
        rows.append(
            (
                f"https://{subdomain}.example.{rng.choice(['org', 'com'])}/{page}/{rng.randrange(99)}",
                False,
            )
        )
        tracker_url = f"http://{rng.getrandbits(48):x}.example.com/c?id={rng.getrandbits(30)}&r={page}"
        rows.append(
            (
                rng.choice(
                    [
                        tracker_url,
                        f"https://{subdomain}.example.bad/{page}/{rng.randrange(99)}",
                    ]
                ),
                True,
            )
        )
    return create_local_dataframe(
        spark,
        [*rows, (None, None), (None, True), rows[0]],
        "url string, blocked boolean",
    )


def test_rules_match_on_host_and_path_regardless_of_other_columns(spark):
    pages_df = create_local_dataframe(
        spark, [[url] for url in [*CASES, None]], "url string"
    )
    pages_df = pages_df.select(
        "*",
        *(
            lit("other").alias(name)
            for name in (*corpus.CONFLICTING_COLUMN_NAMES, "features", "label")
        ),
    )
    untrained_filter = fit_url_filter(pages_df.withColumn("blocked", lit(None)))
    rows = untrained_filter.judge(pages_df, queries.URL_RULES).collect()
    assert len(rows) == len(CASES) + 1
    assert all(
        (row.host, row.path, row.rule, row.verdict, row.label)
        == (*CASES[row.url], "other")
        for row in rows
    )
    empty_df = pages_df.filter("false")
    assert (
        fit_url_filter(empty_df.withColumn("blocked", lit(True)))
        .judge(empty_df)
        .collect()
        == []
    )


def test_lexical_features_match_expected_values(spark):
    features = lexical_features(col("url"), url_host(), url_path())
    urls_df = create_local_dataframe(
        spark, [["http://a-1.a-1./x/yy.html?p=1&q&r=2#s?t"]], "url string"
    )
    actual = dict(zip(features, urls_df.select(*features.values()).first()))
    expected = {
        "length": 39,
        "host_length": 8,
        "path_length": 10,
        "query_length": 9,
        "host_depth": 2,
        "path_depth": 2,
    }
    expected |= {
        "digit_ratio": 4 / 39,
        "host_digit_ratio": 0.25,
        "host_entropy": 2,
        "host_hyphens": 2,
    }
    expected |= {"parameters": 3, "valued_parameters": 2, "extension_length": 4}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_tree_model_classifies_held_out_urls_by_lexical_features_and_suffix(
    spark, as_if_large
):
    url_filter = fit_url_filter(
        create_labelled_urls_df(spark, 1), max_training_rows=400, trees=5
    )
    rows = (
        url_filter.judge(create_labelled_urls_df(spark, 2))
        .filter("url IS NOT NULL")
        .collect()
    )
    assert sum((row.verdict == BLOCK) == row.blocked for row in rows) >= 0.97 * len(
        rows
    )
    edge_case_rows = url_filter.judge(
        create_local_dataframe(spark, [[url] for url in CASES], "url string")
    ).collect()
    assert all(0 <= row.block_probability <= 1 for row in edge_case_rows)


def test_query_applies_rules_and_falls_back_to_tree_model(spark, small_dir):
    rows = queries.url_filter(spark, small_dir).collect()
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    assert len(rows) == read_corpus(spark, small_dir, "pages").count()
    assert all(
        row.verdict
        == verdicts.get(row.rule, BLOCK if row.block_probability > 0.5 else ALLOW)
        for row in rows
    )
