"""SQL expressions for detecting, recoding and imputing the supplier's "unknown" codes."""

from collections.abc import Iterable

from segmentkit.functions.sql import array_of

UNKNOWN_SCORE = 0
YES = "Y"
UNKNOWN = "U"


def recode_unknown(score: str, midpoint: int) -> str:
    """Return SQL that replaces an unknown score with the scale midpoint, preserving nulls.

    Scores start at 1 (most likely), so an unrecoded 0 would rank as more likely than any real score.
    """
    return f"if({score} = {UNKNOWN_SCORE}, {midpoint}, {score})"


def impute_score(score: str, midpoint: int) -> str:
    """Return SQL that imputes both unknown and null scores with the scale midpoint."""
    return f"if({score} <> {UNKNOWN_SCORE}, {score}, {midpoint})"


def flag_value(flag: str) -> str:
    """Return SQL that encodes a flag as a double: 1 for yes, 0 for unknown, 0.5 for null or an invalid code."""
    return f"CASE {flag} WHEN '{UNKNOWN}' THEN 0D WHEN '{YES}' THEN 1D ELSE 0.5D END"


def is_stray(flag: str) -> str:
    """Return SQL that checks whether a flag has a non-null value other than exactly Y or U."""
    return f"coalesce({flag} NOT IN ('{UNKNOWN}', '{YES}'), false)"


def score_vector(columns: Iterable[str], midpoint: int) -> str:
    """Return SQL that assembles score columns into an array, imputing missing values."""
    return array_of(columns, lambda score: impute_score(score, midpoint))


def flag_vector(columns: Iterable[str]) -> str:
    """Return SQL that encodes flag columns as an array of non-null doubles."""
    return array_of(columns, flag_value)


def all_unknown(columns: Iterable[str]) -> str:
    """Return SQL that checks whether all of the score columns are unknown or null."""
    return f"forall({array_of(columns)}, score -> score IS NULL OR score = {UNKNOWN_SCORE})"
