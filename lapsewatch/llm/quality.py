"""Quality filtering by weak supervision, using only DataFrame operations.

Each rule is a labelling function that votes good or bad, or abstains. A label model estimates each
rule's accuracy from the whole corpus. Documents are filtered on their posterior probability of
being good, so failing a single rule does not necessarily remove one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    size,
    sort_array,
    split,
)

from lapsewatch.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from lapsewatch.llm.tables import join_decisions
from lapsewatch.llm.text import document_key, text_or_empty, words
from lapsewatch.runtime import staged

# The label model is fitted on one count per vote pattern, so at most 3 ** MAX_RULES counts.
MAX_RULES = 12

# Regular expressions whose matches are counted in each text.
SIGNAL_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\p{IsAlphabetic}\s]",
    "n_capitals": r"\p{Lu}",
    "n_letterless_words": r"(?<!\S)[^\p{IsAlphabetic}\s]++(?!\S)",
    "n_mark_runs": r"[!?#*$%&|<>=~_+]{2,}+",
}
SENTENCE_ENDS = '.!?"…”»。！？।'


@dataclass(frozen=True)
class QualityRule:
    """Votes on ``measure``, a SQL expression over the signals. Abstains on null or if neither condition holds."""

    name: str
    measure: str
    good: str
    bad: str

    def vote(self) -> str:
        """Return the SQL expression for this rule's vote."""
        return (
            f"CASE WHEN ({self.measure}) {self.bad} THEN {BAD} "
            f"WHEN ({self.measure}) {self.good} THEN {GOOD} ELSE {ABSTAIN} END"
        )


RULES = (
    QualityRule("length", "n_words", good=">= 50", bad="< 20"),
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words)",
        good="BETWEEN 4 AND 7",
        bad="NOT BETWEEN 3 AND 10",
    ),
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", good="< 0.02", bad="> 0.1"
    ),
    QualityRule(
        "letters", "try_divide(n_non_letters, word_chars)", good="< 0.1", bad="> 0.25"
    ),
    QualityRule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        good="< 0.05",
        bad="> 0.2",
    ),
    QualityRule(
        "capitals", "try_divide(n_capitals, word_chars)", good="< 0.1", bad="> 0.4"
    ),
    QualityRule(
        "mark_runs", "try_divide(n_mark_runs, n_words)", good="< 0.01", bad="> 0.1"
    ),
    QualityRule(
        "ended_lines", "try_divide(n_ended_lines, n_lines)", good="> 0.9", bad="< 0.3"
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", good="< 0.1", bad="> 0.3"
    ),
    QualityRule(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        good="< 0.2",
        bad="> 0.4",
    ),
)

# Hard filter: texts this short or repetitive are rejected regardless of the votes.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class QualityAssessment:
    """The fitted label ``model`` and the filtering decisions (``verdicts``) by document key."""

    model: LabelModel
    verdicts: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, the signals, ``votes``, ``quality``, ``base_failed`` and ``kept`` per assessed row."""
        return self.verdicts.select("key.doc_id", "*").drop("key")

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows of the assessed ``docs`` that pass the quality filter, with all their columns."""
        rejected = self.verdicts.filter("NOT kept").select("key", "kept").distinct()
        return (
            join_decisions(docs, document_key(), rejected)
            .filter("kept IS NULL")
            .select("row.*")
        )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_quality: float = 0.5,
    base_failure: str = BASE_FAILURE,
) -> QualityAssessment:
    """Score documents, accepting those with P(good) >= ``min_quality`` that do not match ``base_failure``.

    Null and empty texts have all-zero signals and so fail the hard filter. Duplicate rows each count
    in the fit and get the same decision. The texts are read once and never shuffled.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules, not {len(rules)}")
    votes = F.array(*(expr(rule.vote()) for rule in rules))
    with_votes = staged(quality_signals(docs)).withColumn("votes", votes)
    pattern_counts = {
        tuple(pattern): count
        for pattern, count in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    scored = with_votes.withColumns(
        {"quality": model.probability(col("votes")), "base_failed": expr(base_failure)}
    )
    return QualityAssessment(
        model,
        scored.withColumn(
            "kept", ~col("base_failed") & (col("quality") >= min_quality)
        ),
    )


def quality_signals(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and bigint quality signals: the ``SIGNAL_PATTERNS`` counts and the following.

    * ``n_words`` and ``word_chars``: the number of words and of code points in them.
    * ``n_lines``, ``n_ended_lines`` and ``n_dup_lines``: lines that are non-blank, end a sentence or repeat an earlier one.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    # Pack each trigram's hash into the high bits and its position into the low bits, so equal trigrams sort together.
    packed_hash = (
        "shiftleft(bigint(hash(words[at], words[at + 1], words[at + 2])), 32) | at"
    )
    packed_hashes = f"if(size(words) < 3, array(), transform(sequence(0, size(words) - 3), at -> {packed_hash}))"
    hash_matches = _adjacent_duplicates_sql("tagged", "{} >> 32")
    trigram_struct = "struct(array(words[at], words[at + 1], words[at + 2]) AS run, at)"
    duplicates = _adjacent_duplicates_sql("suspects", "{}.run")
    tokenized = (
        docs.select(
            document_key().alias("key"),
            text_or_empty().alias("text"),
            words().alias("words"),
        )
        .withColumn(
            "lines", F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn("tagged", explode(F.array(expr(packed_hashes))))
        .withColumn("tagged", sort_array("tagged"))
        .withColumn(
            "suspects",
            expr(f"transform({hash_matches}, tag -> int(tag & {2**32 - 1}))"),
        )
        .withColumn(
            "suspects", expr(f"sort_array(transform(suspects, at -> {trigram_struct}))")
        )
    )

    def ends_sentence(line):
        return lit(SENTENCE_ENDS).contains(right(rtrim(line, lit(" \t\r")), lit(1)))

    signals = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_lines": size("lines"),
        "n_ended_lines": size(F.filter("lines", ends_sentence)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(
            f"size(array_distinct(flatten(transform({duplicates}.at, at -> sequence(at, at + 2)))))"
        ),
        **{
            name: regexp_count("text", lit(pattern))
            for name, pattern in SIGNAL_PATTERNS.items()
        },
    }
    return tokenized.select(
        "key", *(signal.cast("bigint").alias(name) for name, signal in signals.items())
    )


def _adjacent_duplicates_sql(array: str, key_template: str) -> str:
    """Build SQL for the elements of a sorted array whose key (``key_template``) equals an adjacent element's."""
    key, prev_key, next_key = map(
        key_template.format,
        ("item", f"get({array}, index - 1)", f"get({array}, index + 1)"),
    )
    return f"filter({array}, (item, index) -> ({key}) = ({prev_key}) OR ({key}) = ({next_key}))"
