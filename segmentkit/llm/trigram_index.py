"""Character trigram inverted index, with Boolean queries derived from regular expressions.

A text can only match `api_?key` if it contains `api` and either `pik`, `ike` and `key`, or `pi_`, `i_k`,
`_ke` and `key`. Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and
queries are lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

import operator
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.rows import document_key
from segmentkit.llm.text import document_text

MAX_EXACT_STRINGS = 16
"""Maximum number of exact strings tracked per subpattern before falling back to a trigram query."""

PAGE_CHARACTERS = 16_384
_PAGE_PATTERN = rf"(?s)(?=(.{{3,{PAGE_CHARACTERS + 2}}}+)).{{1,{PAGE_CHARACTERS}}}+"


@dataclass(frozen=True)
class Query:
    """A Boolean AND (if `needs_all`) or OR of trigrams and subqueries."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds(self, trigrams: Column) -> Column:
        """Return a predicate that checks whether an array of trigrams satisfies the query."""
        conditions = (
            F.array_contains(trigrams, t) if isinstance(t, str) else t.holds(trigrams)
            for t in self.terms
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            F.lit(self.needs_all),
        )


MATCH_ALL = Query(needs_all=True, terms=())
"""Query that matches any text, used for patterns with no required trigrams."""


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(queries: Iterable[Query]) -> Query:
    branches = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in branches else Query(False, branches)


# Result of analysing a subpattern: the exact set of strings it matches, or a query that every match satisfies.
_MatchInfo = set[str] | Query


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(set().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyse_concatenation(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    required, exact_strings = [], {""}
    for part in parts:
        if isinstance(part, Query):
            required += [exact_strings, part]
            exact_strings = {""}
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            required.append(exact_strings)
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyse_node(opcode: object, value: object) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL if value < 128:
            return {chr(value).lower()}
        case syntax.RANGE if value[1] < 128:
            return _analyse_alternation(
                [{chr(code).lower()} for code in range(value[0], value[1] + 1)]
            )
        case syntax.IN:
            return _analyse_alternation([_analyse_node(*member) for member in value])
        case syntax.BRANCH:
            return _analyse_alternation([_analyse(branch) for branch in value[1]])
        case syntax.SUBPATTERN:
            return _analyse(value[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats = value[0]
            max_repeats = value[1]
            body = _analyse(value[2])
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_alternation([{""}, body])
            unroll_count = min(min_repeats, 3)
            return _analyse_concatenation(
                [body] * unroll_count + [MATCH_ALL] * (max_repeats > unroll_count)
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _analyse(nodes: Iterable[tuple]) -> _MatchInfo:
    return _analyse_concatenation(
        _analyse_node(opcode, value) for opcode, value in nodes
    )


# Nested character classes and \v, which Python accepts but interprets differently from Spark's Java engine.
_DIALECT_SPECIFIC_SYNTAX = re.compile(r"\[[^\]]*\[|\\v")


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or `MATCH_ALL` if no required trigrams can be derived."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_trigram_postings(docs: DataFrame) -> DataFrame:
    """Build the postings: one (`trigram`, `key`) row per distinct trigram in each page of a document.

    Texts are split into pages that overlap by two characters, which bounds memory use on long texts.
    When the result is searched directly, only the postings for the queried trigrams are shuffled.
    """
    pages = F.regexp_extract_all(F.lower(document_text()), F.lit(_PAGE_PATTERN), 1)
    trigrams = F.regexp_extract_all("page", F.lit("(?s)(?=(...))."), 1)
    pages_df = docs.select(document_key().alias("key"), "text").select(
        "key", F.explode(pages).alias("page")
    )
    return pages_df.select(
        F.explode(F.array_distinct(trigrams)).alias("trigram"), "key"
    )


def write_trigram_index(docs: DataFrame, path: str) -> None:
    """Write deduplicated postings to Parquet, sorted by trigram so that searches can skip most row groups."""
    build_trigram_postings(docs).distinct().orderBy("trigram", "key").write.parquet(
        path
    )


def search(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `key` that satisfies at least one query, with the matching query names in `satisfied`."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings_by_key = postings.filter(F.col("trigram").isin(query_trigrams)).groupBy(
        "key"
    )
    matched_names = [
        F.when(query.holds(F.col("found")), name) for name, query in queries.items()
    ]
    return (
        postings_by_key.agg(F.collect_set("trigram").alias("found"))
        .select(
            "key",
            F.array_compact(F.array(*matched_names).cast("array<string>")).alias(
                "satisfied"
            ),
        )
        .filter(F.size("satisfied") > 0)
    )
