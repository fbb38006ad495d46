"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with at least ``doc_id`` and ``text``, and share these conventions:

* Null text is treated as an empty string, and texts are always processed in full, regardless of length.
* Documents use the composite key (``doc_id``, ``text``), so ids may be null or duplicated.
  Rows with the same key are one document, and get the same result unless an operator says otherwise.
* Other columns never affect the result, regardless of their names.
* Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
