"""Licence detection with a trained paragraph classifier, using only DataFrame operations.

A multinomial logistic regression on binary unigram and bigram features assigns each paragraph a
licence family or the unknown class. Its odds against the unknown class are calibrated on held-out
examples, and a prediction is accepted only if the paragraph also matches most of one of the family's notices.
Because a paragraph may state several licences, the n-grams of each family's notices are also classified separately.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_prepend,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    exists,
    exp,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    lower,
    min_by,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from lapsewatch.functions.draws import (
    DEFAULT_SEED,
    random_index,
    random_long,
    random_fraction,
)
from lapsewatch.llm.license_notices import HARD_NEGATIVES, NOTICE_PREFIXES, NOTICES
from lapsewatch.llm.tables import join_decisions
from lapsewatch.llm.text import (
    nested_literal,
    document_key,
    evaluate_once,
    normalized_words,
)
from lapsewatch.runtime import checkpoint_table

UNKNOWN = "unknown"

# Stop words are excluded as unigrams but kept within bigrams.
STOP_WORDS = frozenset(
    "a an and any are as at be by for in is it no not of on or the this to was with".split()
)

# Probability of keeping each word of a notice in a positive example and in a negative fragment, respectively.
KEPT_IN_EXAMPLE, KEPT_IN_SCRAP = 0.92, 0.25
HOLDOUT_FRACTION = 0.25


@dataclass(frozen=True)
class LicenseClassifier:
    """A fitted licence classifier. Model size depends only on the notices, not on the corpus.

    ``templates`` holds indices into ``grams`` for each family and notice. ``weights`` has one row per n-gram.
    Each row, like ``intercepts``, has one entry per family followed by one for the unknown class.
    """

    families: list[str]
    grams: list[str]
    templates: list[list[list[int]]]
    min_match: float
    weights: Sequence[Sequence[float]] = ()
    intercepts: Sequence[float] = ()
    slope: float = 1.0
    shift: float = 0.0

    def scan(
        self, docs: DataFrame, min_probability: float = 0.5, separator: str = "\n"
    ) -> DataFrame:
        """Return one row of detected licences per row of ``docs``, splitting paragraphs on the regex ``separator``.

        ``license`` is the family of the most probable confirmed paragraph (the first on ties), with
        its ``probability``, ``template_match`` and 0-based index ``paragraph``. ``licenses`` lists
        all confirmed families. A text with none, including a null text, gets ``UNKNOWN`` with nulls
        and an empty list.

        With the default separator, consecutive non-blank lines are also scanned as a single block, so a
        notice may wrap over any number of lines. A block takes the index of its first line.
        For ``license``, whole-paragraph matches rank first, then partial matches, then multiline blocks.
        """
        keys = ["key", "paragraph", "wrapped"]
        split_docs = docs.select(
            document_key().alias("key"), split("text", separator).alias("pieces")
        )
        paragraphs = split_docs.selectExpr(
            "key", "posexplode(pieces) AS (paragraph, text)", "false AS wrapped"
        )
        if separator == "\n":
            paragraphs = paragraphs.union(
                split_docs.select(
                    "key", inline(_multiline_paragraphs(col("pieces"))), lit(True)
                )
            )
        candidates = checkpoint_table(self._with_notice(paragraphs, keys))
        whole_predictions = self._judge(
            candidates.filter("NOT wrapped"), keys
        ).withColumn("whole", lit(True))
        partial_predictions = (
            self._judge(self._evidence(candidates, keys), [*keys, "named"])
            .filter("family = named")
            .drop("named")
        )
        predictions = checkpoint_table(
            whole_predictions.union(partial_predictions.withColumn("whole", lit(False)))
        )
        confirmed = predictions.filter(
            col("confirmed") & (col("probability") >= min_probability)
        )
        ranking_key = "struct(whole, NOT wrapped, probability, -paragraph, paragraph, family, template_match)"
        doc_licenses = confirmed.groupBy("key").agg(
            expr(f"max({ranking_key}) AS best"),
            sort_array(collect_set("family")).alias("licenses"),
        )
        return join_decisions(
            docs.select(document_key().alias("key")), col("key"), doc_licenses
        ).select(
            "key.doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("license"),
            "best.probability",
            "best.template_match",
            "best.paragraph",
            coalesce("licenses", array()).alias("licenses"),
        )

    def classify(self, paragraphs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Predict the most likely ``family`` for each value of ``keys`` whose ``text`` has an in-vocabulary n-gram.

        Also returns its calibrated ``probability``, the ``unknown`` probability, the uncalibrated log odds
        ``margin`` against unknown, its best ``template_match`` and whether that reaches ``min_match`` (``confirmed``).
        """
        return self._judge(self._present_grams(paragraphs, keys), keys)

    def _judge(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        weights = nested_literal(list(self.weights), "array<array<double>>")
        logits = aggregate(
            "present",
            nested_literal(list(self.intercepts), "array<double>"),
            lambda acc, ngram_index: zip_with(
                acc, weights[ngram_index], lambda total, weight: total + weight
            ),
        )
        num_families = len(self.families)
        df = df.withColumn("logits", logits)
        df = df.selectExpr(
            *keys,
            "present",
            f"logits[{num_families}] AS rest",
            f"slice(logits, 1, {num_families}) AS logits",
        )
        df = df.withColumn("top", array_max("logits")).selectExpr(
            "*",
            "int(array_position(logits, top)) - 1 AS number",
            "aggregate(logits, 0D, (total, logit) -> total + exp(logit - top)) AS spread",
        )
        df = df.withColumn("margin", expr("top + ln(spread) - rest")).withColumns(
            {
                "unknown": 1 / (1 + exp(self.slope * col("margin") + self.shift)),
                "template_match": _best_template_coverage(
                    nested_literal(self.templates, "array<array<array<int>>>")[
                        col("number")
                    ]
                ),
            }
        )
        return df.select(
            *keys,
            nested_literal(self.families, "array<string>")[col("number")].alias(
                "family"
            ),
            expr("(1 - unknown) / spread AS probability"),
            "unknown",
            "margin",
            "template_match",
            (col("template_match") >= self.min_match).alias("confirmed"),
        )

    def _present_grams(self, paragraphs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Collect each text's sorted n-gram indices as ``present``. Out-of-vocabulary words are never shuffled."""
        vocabulary = paragraphs.sparkSession.range(1).select(
            posexplode(nested_literal(self.grams, "array<string>"))
        )
        vocabulary = broadcast(
            vocabulary.select(xxhash64(split("col", " ")).alias("hash"), "pos")
        )
        df = paragraphs.select(*keys, _tokenize("text").alias("words")).selectExpr(
            "*", "posexplode_outer(words)"
        )
        # xxhash64 skips the null after the last word, so the final bigram just duplicates that word's unigram.
        df = df.selectExpr(
            *keys, "stack(2, xxhash64(col), xxhash64(col, get(words, pos + 1))) AS hash"
        )
        return (
            df.join(vocabulary, "hash")
            .groupBy(*keys)
            .agg(sort_array(collect_set("pos")).alias("present"))
        )

    def _with_notice(self, paragraphs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the ``keys`` and ``present`` n-grams of paragraphs that match at least one notice."""
        notices = flatten(nested_literal(self.templates, "array<array<array<int>>>"))
        min_template_size = min(
            len(template)
            for family_templates in self.templates
            for template in family_templates
        )
        has_enough_ngrams = F.size("present") >= int(self.min_match * min_template_size)
        return self._present_grams(paragraphs, keys).filter(
            has_enough_ngrams & (_best_template_coverage(notices) >= self.min_match)
        )

    def _evidence(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return a row per key and matched family (``named``), limiting ``present`` to its matching notices' n-grams.

        Related licences have similar wording, so a match is discarded if it shares a bigram with a
        better-matching notice from another family.
        """
        notice_records = [
            {
                "family": family,
                "grams": template,
                "pairs": [index for index in template if " " in self.grams[index]],
            }
            for family, templates in zip(self.families, self.templates)
            for template in templates
        ]
        notices = nested_literal(
            notice_records,
            "array<struct<family: string, grams: array<int>, pairs: array<int>>>",
        )
        scored_notices = transform(
            notices,
            lambda notice: notice.withField(
                "share", _best_template_coverage(array(notice["grams"]))
            ),
        )
        df = df.withColumn(
            "matches",
            F.filter(scored_notices, lambda notice: notice["share"] >= self.min_match),
        )

        def has_no_better_overlap(notice: Column) -> Column:
            other_family_matches = F.filter(
                "matches", lambda other: other["family"] != notice["family"]
            )
            better_matches = F.filter(
                other_family_matches, lambda other: other["share"] > notice["share"]
            )
            return ~exists(
                better_matches,
                lambda other: arrays_overlap(other["pairs"], notice["pairs"]),
            )

        df = df.select(
            *keys, "present", inline(F.filter("matches", has_no_better_overlap))
        )
        matched_ngrams = array_distinct(
            flatten(collect_set(array_intersect("grams", "present")))
        )
        return df.groupBy(*keys, col("family").alias("named")).agg(
            sort_array(matched_ngrams).alias("present")
        )


def fit_license_classifier(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_match: float = 0.8,
    sample_paragraphs: int = 3000,
    seed: int = DEFAULT_SEED,
) -> LicenseClassifier:
    """Train on ``notices`` with word dropout, using up to ``sample_paragraphs`` paragraphs of ``docs`` as negatives.

    A paragraph matches a notice if it contains at least a ``min_match`` fraction of the notice's unigrams and bigrams.
    ``docs`` may be empty, in which case the unknown class is learned only from hard negatives and notice fragments.
    """
    classifier = _init_classifier(docs.sparkSession, notices, min_match)
    unknown_label = len(notices)
    examples = checkpoint_table(
        _build_training_examples(
            _sample_paragraphs(docs, sample_paragraphs, seed), notices, seed
        ).repartition(1)
    )
    mislabelled = classifier._with_notice(
        examples.filter(col("label") == unknown_label), ["id"]
    ).select("id")
    examples = examples.join(
        broadcast(mislabelled), "id", "left_anti"
    ).sortWithinPartitions("id")
    examples = checkpoint_table(
        examples.withColumn(
            "held_out", random_fraction("held out", "id", seed=seed) < HOLDOUT_FRACTION
        )
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        classifier.grams, "grams", "features", binary=True
    )
    train_df = vectorizer.transform(
        examples.filter("NOT held_out").withColumn(
            "grams", _unigrams_and_bigrams(_tokenize("text"))
        )
    )
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    model = regression.fit(checkpoint_table(train_df.select("label", "features")))
    weights = model.coefficientMatrix.toArray().T.round(6).tolist()
    classifier = replace(
        classifier,
        weights=weights,
        intercepts=model.interceptVector.toArray().round(6).tolist(),
    )
    return _calibrate(classifier, examples.filter("held_out"))


def _calibrate(
    classifier: LicenseClassifier, holdout_df: DataFrame
) -> LicenseClassifier:
    """Fit Platt scaling to map the margin over the unknown class to the probability that a paragraph states any licence."""
    has_license = (col("label") < len(classifier.families)).cast("double")
    margins = classifier.classify(holdout_df, ["id", "label"])
    margins = margins.select(
        "id",
        has_license.alias("label"),
        array_to_vector(array("margin")).alias("features"),
    )
    margins = checkpoint_table(margins.repartition(1).sortWithinPartitions("id"))
    platt_model = LogisticRegression(regParam=1e-4, maxIter=20).fit(margins)
    return replace(
        classifier,
        slope=float(platt_model.coefficients[0]),
        shift=platt_model.intercept,
    )


def _init_classifier(
    spark: SparkSession, notices: Mapping[str, Sequence[str]], min_match: float
) -> LicenseClassifier:
    """Create an unfitted classifier with a vocabulary and templates built from the reference texts."""
    reference_texts = nested_literal(
        [*map(list, notices.values()), [*NOTICE_PREFIXES, *HARD_NEGATIVES]],
        "array<array<string>>",
    )
    ngrams_expr = transform(
        reference_texts,
        lambda texts: transform(
            texts, lambda text: _unigrams_and_bigrams(_tokenize(text))
        ),
    )
    (ngram_groups,) = spark.range(1).select(ngrams_expr).first()
    vocabulary = sorted(
        {ngram for group in ngram_groups for ngrams in group for ngram in ngrams}
        - STOP_WORDS
    )
    ngram_to_index = {ngram: index for index, ngram in enumerate(vocabulary)}
    templates = [
        [
            sorted(ngram_to_index[ngram] for ngram in {*ngrams} - STOP_WORDS)
            for ngrams in group
        ]
        for group in ngram_groups[:-1]
    ]
    return LicenseClassifier(list(notices), vocabulary, templates, min_match)


def _sample_paragraphs(docs: DataFrame, size: int, seed: int) -> DataFrame:
    """Return exactly ``size`` rows of ``id`` and ``prose``, a randomly sampled paragraph or null."""
    sampled_docs = docs.filter(
        random_fraction("prose", "doc_id", "text", seed=seed)
        < size / max(docs.count(), 1)
    )
    paragraphs = sampled_docs.select(explode(split("text", "\n")).alias("prose"))
    buckets = paragraphs.groupBy(
        random_index("slot", size, "prose", seed=seed).alias("id")
    )
    sample = buckets.agg(
        min_by("prose", random_long("winner", "prose", seed=seed)).alias("prose")
    )
    return docs.sparkSession.range(size).join(sample, "id", "left")


def _build_training_examples(
    sample: DataFrame, notices: Mapping[str, Sequence[str]], seed: int
) -> DataFrame:
    """Generate one positive and two unknown-class examples per sampled paragraph, as ``id``, ``label``, ``text``."""
    labelled_notices = [
        {"label": label, "text": text}
        for label, texts in enumerate(notices.values())
        for text in texts
    ]

    def random_choice(choices: list, element_type: str, salt: str) -> Column:
        index = random_index(salt, len(choices), "id", seed=seed).cast("int")
        return nested_literal(choices, f"array<{element_type}>")[index]

    def apply_word_dropout(keep_prob: float) -> Column:
        words = F.filter(
            _tokenize("notice.text"),
            lambda _, i: random_fraction(f"keep {keep_prob}", "id", i, seed=seed)
            < keep_prob,
        )
        return concat_ws(" ", words)

    df = sample.withColumns(
        {
            "notice": random_choice(
                labelled_notices, "struct<label: int, text: string>", "notice"
            ),
            "lead_in": random_choice(list(NOTICE_PREFIXES), "string", "lead-in"),
            "decoy": random_choice(list(HARD_NEGATIVES), "string", "decoy"),
            "context": when(
                random_fraction("context", "id", seed=seed) < 0.5, col("prose")
            ),
        }
    )
    texts = array(
        concat_ws(" ", "context", "lead_in", apply_word_dropout(KEPT_IN_EXAMPLE)),
        concat_ws(" ", "context", "lead_in", apply_word_dropout(KEPT_IN_SCRAP)),
        coalesce("context", "decoy"),
    )
    return df.select(
        "id", "notice.label", posexplode(texts).alias("kind", "text")
    ).selectExpr(
        "3 * id + kind AS id", f"if(kind = 0, label, {len(notices)}) AS label", "text"
    )


def _multiline_paragraphs(lines: Column) -> Column:
    """Return each block of two or more non-blank lines as its first line's index ``paragraph`` and its joined ``text``."""
    blank_indices = array_compact(
        transform(lines, lambda line, i: when(~line.rlike(r"\S"), i))
    )

    def join_lines_between(prev_blank: Column, next_blank: Column) -> Column:
        text = concat_ws(
            " ", F.slice(lines, prev_blank + 2, next_blank - prev_blank - 1)
        )
        return when(
            next_blank - prev_blank > 2,
            struct((prev_blank + 1).alias("paragraph"), text.alias("text")),
        )

    def build_paragraphs(boundaries: Column) -> Column:
        return zip_with(
            array_prepend(boundaries, -1),
            array_append(boundaries, F.size(lines)),
            join_lines_between,
        )

    return array_compact(evaluate_once(blank_indices, build_paragraphs))


def _tokenize(text: Column | str) -> Column:
    return normalized_words(F.replace(lower(text), lit("licence"), lit("license")))


def _unigrams_and_bigrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams of ``words``."""

    def add_bigrams(tokens: Column) -> Column:
        bigrams = transform(
            tokens, lambda word, i: concat_ws(" ", word, get(tokens, i + 1))
        )
        return array_union(tokens, bigrams)

    return evaluate_once(words, add_bigrams)


def _best_template_coverage(templates: Column) -> Column:
    """Return the highest fraction of any template's n-grams found in the ``present`` column."""
    return array_max(
        transform(
            templates,
            lambda template: try_divide(
                F.size(array_intersect(template, "present")), F.size(template)
            ),
        )
    )
