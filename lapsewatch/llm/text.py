"""Shared column expressions for text handling, word tokenisation and document keys."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    from_json,
    lit,
    lower,
    split,
    struct,
    transform,
    xxhash64,
)

WORD_SEPARATOR_PATTERN = r"(?U)\P{Alnum}+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str = "text") -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return array_remove(split(text_or_empty(text), r"\s+"), "")


def normalized_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric words, discarding punctuation and whitespace."""
    return array_remove(split(lower(text_or_empty(text)), WORD_SEPARATOR_PATTERN), "")


def document_key() -> Column:
    """Build a document key from the id and text hash. As a struct, it joins and sorts even if the id is null."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("version")
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda reads it for every element."""
    return transform(array(value), func)[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a literal from nested lists and dictionaries, passing it to Spark in a single call."""
    return from_json(lit(json.dumps(value)), data_type)
