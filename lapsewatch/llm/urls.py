"""URL filtering by explicit rules, falling back to gradient-boosted trees on lexical features."""

import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from lapsewatch.functions.draws import DEFAULT_SEED, random_fraction
from lapsewatch.llm.text import nested_literal, evaluate_once, text_or_empty
from lapsewatch.runtime import broadcast_if_small, checkpoint_table

ALLOW, BLOCK = "allow", "block"

# Statistics are computed for host suffixes of one and two domain labels.
SUFFIX_LABELS = (1, 2)

# Prior weight, in labelled URLs, for smoothing a suffix's block rate towards the overall rate.
SMOOTHING_URLS = 20
TRAINING_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str = "url") -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    host = regexp_extract(text_or_empty(url), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str = "url") -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return the longest matching rule as a struct with ``name`` and ``verdict``, or null. Block rules win ties."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    rule_array = nested_literal(
        [asdict(rule) | {"name": rule.host + rule.path} for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string, name: string>>",
    )

    def matches(rule: Column) -> Column:
        host_matches = (host == rule["host"]) | host.endswith(
            concat(lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    return get(F.filter(rule_array, matches), 0)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return a URL's lexical feature expressions, keyed by name."""

    def count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count(text, "[0-9]") / greatest(length(text), lit(1))

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count(host, "[^.]+"),
        "path_depth": count(path, "[^/]+"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count(query, "[^&]+"),
        "valued_parameters": count(query, "=[^&]+"),
        "host_hyphens": count(host, "-"),
        "extension_length": length(regexp_extract(path, r"\.([^./]*+)\z", 1)),
    }


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits; 0 for an empty text."""

    def compute_entropy(characters: Column) -> Column:
        def relative_frequency(character: Column) -> Column:
            return 1 - length(replace(text, character)) / size(characters)

        probabilities = transform(array_distinct(characters), relative_frequency)
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    return evaluate_once(regexp_extract_all(text, lit("(?s)."), 0), compute_entropy)


@dataclass(frozen=True)
class UrlFilter:
    """A URL classifier with host suffix statistics and a GBT model. ``trees`` is None if no URL was labelled."""

    suffixes: DataFrame
    block_rate: float
    trees: GBTClassificationModel | None = None

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` in every row.

        The longest matching rule takes precedence. If none matches, ``rule`` is null and the URL is
        blocked if its probability exceeds ``threshold``. A null URL is treated as empty, and without
        a trained model every probability is 0.
        """
        df = self.with_features(pages.select(struct("*").alias("row"), "url"))
        probability = vector_to_array(col("probability"))[1] if self.trees else lit(0.0)
        df = self.trees.transform(df) if self.trees else df
        df = df.withColumns(
            {
                "rule": longest_matching_rule(rules, col("host"), col("path")),
                "score": probability,
            }
        )
        prediction = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
        row = (
            col("row")
            .withField("host", col("host"))
            .withField("path", col("path"))
            .withField("rule", col("rule.name"))
            .withField("verdict", coalesce("rule.verdict", prediction))
            .withField("block_probability", col("score"))
        )
        return df.select(row.alias("row")).select("row.*")

    def with_features(self, urls: DataFrame) -> DataFrame:
        """Add ``host``, ``path`` and the ``features`` vector. Unseen suffixes default to the overall block rate."""
        df = urls.withColumns(
            {"url": text_or_empty("url"), "host": url_host(), "path": url_path()}
        )
        features = list(lexical_features(col("url"), col("host"), col("path")).values())
        for n_labels in SUFFIX_LABELS:
            suffix_stats = self.suffixes.filter(col("labels") == n_labels).drop(
                "labels"
            )
            df = df.withColumn("suffix", substring_index("host", ".", -n_labels))
            df = df.join(
                suffix_stats.toDF("suffix", f"share{n_labels}", f"rate{n_labels}"),
                "suffix",
                "left",
            )
            features += [
                coalesce(f"share{n_labels}", lit(0.0)),
                coalesce(f"rate{n_labels}", lit(self.block_rate)),
            ]
        return df.withColumn(
            "features",
            array_to_vector(array(*(value.cast("double") for value in features))),
        )


def fit_url_filter(
    urls: DataFrame,
    max_training_rows: int = 100_000,
    trees: int = 20,
    max_depth: int = 4,
    seed: int = DEFAULT_SEED,
) -> UrlFilter:
    """Fit a URL filter on the columns ``url`` and ``blocked``, which is null for unlabelled URLs.

    Each suffix's relative frequency and block rate are computed over all rows. The trees are
    fitted on a seeded sample of at most ``max_training_rows`` distinct labelled URLs.
    """
    urls = urls.select("url", col("blocked").cast("double").alias("label"))
    total, block_rate = urls.selectExpr("count(*)", "nvl(avg(label), 0)").first()
    suffixes = urls.select(
        "label",
        url_host().alias("host"),
        explode(lit(list(SUFFIX_LABELS))).alias("labels"),
    )
    smoothed_rate = (expr("nvl(sum(label), 0)") + SMOOTHING_URLS * block_rate) / (
        F.count("label") + SMOOTHING_URLS
    )
    suffixes = suffixes.groupBy(
        "labels", expr("substring_index(host, '.', -labels) AS suffix")
    )
    base_filter = UrlFilter(
        broadcast_if_small(suffixes.agg(F.count("*") / max(total, 1), smoothed_rate)),
        block_rate,
    )

    labelled = checkpoint_table(urls.filter("label IS NOT NULL").distinct())
    n_labelled = labelled.count()
    if not n_labelled:
        return base_filter
    with_random = labelled.withColumn(
        "draw", random_fraction("url sample", "url", "label", seed=seed)
    )
    sample = (
        with_random.filter(col("draw") < max_training_rows / n_labelled)
        .orderBy("draw")
        .limit(max_training_rows)
    )
    n_partitions = -(-min(n_labelled, max_training_rows) // TRAINING_ROWS_PER_TASK)
    train_df = base_filter.with_features(sample).select("draw", "label", "features")
    train_df = checkpoint_table(
        train_df.repartition(n_partitions).sortWithinPartitions("draw")
    )
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.2, seed=seed
    )
    return UrlFilter(base_filter.suffixes, block_rate, classifier.fit(train_df))
