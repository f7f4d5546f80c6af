"""Scan text for credentials, using a trigram index to select the candidate documents for each rule."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.arrays import bind, prefix_sums
from segmentkit.llm.rows import (
    left_join_findings,
    document_key,
    unique_column_name,
    with_columns_evaluated_once,
)
from segmentkit.llm.text import document_text, matches
from segmentkit.llm.trigram_index import (
    MATCH_ALL,
    search,
    build_trigram_postings,
    build_trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost, non-overlapping matches of a regex.

    `pattern` must not match the empty string. A match is dropped if its capture group `value_group`
    has fewer than `min_length` characters.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credential formats documented by their providers or in public standards.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----"),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer +[\w.~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)
DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


def _find_match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's match spans. Spark does not expose match offsets, so sum the match and gap lengths."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda s: F.length(s))

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(F.split(text, rule.pattern)), 1, F.size(match_lengths)
        )
        end_offsets = prefix_sums(
            F.zip_with(gap_lengths, match_lengths, lambda gap, length: gap + length)
        )
        value_lengths = get_lengths(
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.value_group)
        )
        spans = F.zip_with(
            end_offsets,
            match_lengths,
            lambda end, length: F.struct(
                (end - length).alias("start"),
                F.lit(rule_index).alias("rank"),
                end.alias("end"),
            ),
        )
        valid_spans = F.zip_with(
            spans,
            value_lengths,
            lambda span, length: F.when(length >= rule.min_length, span),
        )
        return F.when(F.size(match_lengths) > 0, F.array_compact(valid_spans))

    return bind(get_lengths(matches(text, rule.pattern)), build_spans)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add `secrets`, an array of (`kind`, `start`, `end`) findings with end-exclusive code point offsets.

    Each rule scans only the documents that match its trigram query; a rule with no required trigrams scans
    all of them. `postings` is an optional precomputed index of the same documents, and is built if omitted.

    Findings are sorted by start offset, with ties broken by the order of `rules`. Null or empty text has no
    findings, and long text is scanned in full. Every row gets the findings for its own text, including
    duplicate rows and rows with null or duplicate IDs. Other columns pass through, but an existing `secrets`
    column is overwritten. Empty input returns an empty DataFrame.
    """
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("Give at least one rule, and each its own kind")
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    candidate_col = unique_column_name(docs, "candidate_for")
    candidates = search(
        build_trigram_postings(docs) if postings is None else postings, indexed_queries
    )
    joined = left_join_findings(
        docs, document_key(), candidates.withColumnRenamed("satisfied", candidate_col)
    )

    spans_by_rule = [
        F.when(
            (
                F.array_contains(candidate_col, rule.kind)
                if rule.kind in indexed_queries
                else F.lit(True)
            ),
            _find_match_spans(document_text(), rule, rule_index),
        )
        for rule_index, rule in enumerate(rules)
    ]
    kinds = F.lit([rule.kind for rule in rules])
    secrets = F.transform(
        F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_rule)))),
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return with_columns_evaluated_once(joined, {"secrets": secrets}).drop(candidate_col)
