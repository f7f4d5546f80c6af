"""Spark column expressions for tokenising, lowercasing and hashing text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"\S+"
"""A word is a run of non-whitespace characters. Spark's regex whitespace class covers ASCII only."""

DIGEST_BYTES = 16


def document_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of a regular expression."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the non-overlapping matches of a regular expression."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points in `text` that match a character class, such as `[a-z]`."""
    return (
        F.length(text) - F.length(F.regexp_replace(text, character_class + "+", ""))
    ).cast("long")


def digest(text: Column) -> Column:
    """Hash `text` to a 128-bit join key. The collision risk is negligible even for trillions of texts."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, DIGEST_BYTES)
