"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewatch.runtime import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ka lo mi ren tu sha vel or ni ped gu tho bra ze wi fen".split()

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "key row line words count size draw component kept hashes gone epochs score rule host a.b".split()


def generate_text(
    seed: object, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate a line of ``num_words`` synthetic words ending in a period."""
    rng = random.Random(str(seed))
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(2, 3)))
            for _ in range(num_words)
        )
        + "."
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for idx in rng.sample(range(len(words)), num_edits):
        words[idx] = f"x{rng.randrange(10**5)}"
    return " ".join(words)


def table(spark: SparkSession, texts: dict | Iterable) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``. IDs start at 0 unless ``texts`` is a dict keyed by ID."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


LONG_TEXT = generate_text(
    "long", 70_000, [*SYLLABLES, *(syllable[::-1] + "q" for syllable in SYLLABLES)]
)
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \t\n\r\x0b\x0c", "en", "web", 6),
    (4, generate_text(4, 80), "en", "web", None),
    (4, generate_text(4, 80), "en", "web", None),
    (5, generate_text(4, 80), None, "books", -1),
    (6, generate_text(6, 70), "de", None, 1),
    (6, generate_text("same id", 90), "de", "", 1),
    (None, generate_text("no id", 60), "en", "web", 1),
    (None, generate_text(6, 70), "en", "Web", 1),
    (-7, "Ünï cödé 😀 \x00 ▁ İ ß\n12 34\n\n---", "de", "\U0001f600", 1),
    (2**62, LONG_TEXT, "en", "￮", 1),
]


def create_edge_case_df(spark: SparkSession) -> DataFrame:
    """Create documents with nulls in every column, blank and very long text, duplicate rows and IDs, and conflicting column names."""
    return create_local_dataframe(spark, EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA).select(
        "*", *(lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas"))
