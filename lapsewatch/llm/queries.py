"""Predefined corpus queries over a directory containing the Parquet tables ``documents`` and ``pages``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, sha2, size
from lapsewatch.llm.language import fit_language_filters
from lapsewatch.llm.licenses import fit_license_classifier
from lapsewatch.llm.minhash import MinHash
from lapsewatch.llm.mixing import cyclic_weights, plan_mix
from lapsewatch.llm.near_duplicates import near_duplicate_groups
from lapsewatch.llm.pieces import PieceModel
from lapsewatch.llm.quality import assess_quality
from lapsewatch.llm.tables import read_corpus
from lapsewatch.llm.token_counts import length_histogram
from lapsewatch.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_filter,
    longest_matching_rule,
    url_host,
    url_path,
)

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = expr("crc32(string(doc_id)) % 5 <=> 0")
    filters = fit_language_filters(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), filters.predict().alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on three-word shingles."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), MinHash(shingle_words=3, threshold=0.85)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count histogram, with totals, quantiles and the tokens left by truncating at each length."""
    return length_histogram(
        read_corpus(spark, data_dir), PieceModel.load().count("text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 1, 2, 3 and at most three epochs."""
    return plan_mix(
        read_corpus(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    ).report()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base signals, filtering decision, probability of being good and rule votes."""
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    report = assess_quality(read_corpus(spark, data_dir)).report()
    return report.select("doc_id", *signals, "base_failed", "kept", "quality", "votes")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with SHA-256 digests of the ids and the decoded text."""
    model = PieceModel.load()
    encoded = read_corpus(spark, data_dir).select(
        "doc_id", model.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(model.decode("ids"), 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document, with the evidence for the most likely one."""
    docs = read_corpus(spark, data_dir)
    return fit_license_classifier(docs).scan(docs)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to gradient-boosted trees trained on the rule-labelled URLs."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    blocked = (
        longest_matching_rule(URL_RULES, url_host(), url_path())["verdict"] == BLOCK
    )
    return (
        fit_url_filter(pages.withColumn("blocked", blocked))
        .judge(pages, URL_RULES)
        .drop("url")
    )
