import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmentkit.llm.secret_scan import DEFAULT_RULES, SecretRule, scan_secrets
from segmentkit.llm.trigram_index import (
    MATCH_ALL,
    PAGE_CHARACTERS,
    search,
    build_trigram_postings,
    build_trigram_query,
    write_trigram_index,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    preserves_extra_columns,
    edge_case_rows,
    random_text,
    table,
)

# All credentials below are fake test data.
FAKE_SECRET_TEXTS = [
    "😀é password = 'not-a-real-one' and API_KEY:made.up.value, ApiKey=\"12345678\"",
    'token=token: abcdefghij, secret=short, PASSWD" :  ........',
    "AKIA" + "X" * 12 + " AKIA" + "X" * 11 + " akia" + "X" * 16,
    "0" * 31 + " " + "ab" * 16 + " token = " + "f0" * 20 + " " + "AB" * 16,
    "to\u212aen=abcdefghij pa\u017f\u017fword=abcdefghij",
    "-----BEGIN MADE UP PRIVATE KEY----- ghp_" + "x" * 36 + " xoxb-" + "x" * 12,
    "AIza" + "x" * 35 + " sk_live_" + "x" * 24 + " Bearer " + "x" * 24,
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx at ftp://nobody:madeup@example.org/",
]
ROWS = [
    *enumerate(FAKE_SECRET_TEXTS),
    (20, random_text(1, 50)),
    (21, " ".join(FAKE_SECRET_TEXTS * 2000)),
    (None, FAKE_SECRET_TEXTS[0]),
]
ROWS += [(2, FAKE_SECRET_TEXTS[2]), (2, "no secret here"), *edge_case_rows()]
ROWS += [
    (
        30 + offset,
        "😀x" * (PAGE_CHARACTERS // 2 - 3) + " " * offset + FAKE_SECRET_TEXTS[2][:16],
    )
    for offset in range(8)
]


def matches_query(text, query):
    term_matches = (
        term in text.lower() if isinstance(term, str) else matches_query(text, term)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_findings_match_brute_force(spark):
    rows = scan_secrets(table(spark, ROWS)).collect()
    expected = [
        (doc_id, brute_force.secrets(text, DEFAULT_RULES)) for doc_id, text in ROWS
    ]
    assert to_multiset((row.doc_id, row.secrets) for row in rows) == to_multiset(
        expected
    )
    assert {finding.kind for row in rows for finding in row.secrets} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert preserves_extra_columns(rows)


def test_stored_index_supports_new_rules_and_prunes_scanned_documents(spark, output):
    docs = table(spark, [(1, "ticket T-1234"), (2, "ticket T-5678"), (3, "nothing")])
    write_trigram_index(docs.filter("doc_id != 2"), output)
    rules = [SecretRule("ticket", r"ticket T-\d+"), SecretRule("digits", r"\d{4}")]
    rows = scan_secrets(docs, rules, spark.read.parquet(output)).collect()
    assert {
        row.doc_id: [tuple(finding) for finding in row.secrets] for row in rows
    } == {
        1: [("ticket", 0, 13), ("digits", 9, 13)],
        2: [("digits", 9, 13)],
        3: [],
    }


def test_only_documents_with_all_required_trigrams_are_candidates(spark):
    docs = table(
        spark, [(1, "my API_key"), (2, "rapid monkey"), (3, "apikey"), (4, "")]
    )
    assert (
        search(
            build_trigram_postings(docs), {"key": build_trigram_query("(?i)api_?key")}
        ).count()
        == 2
    )


def test_only_hex_rule_has_no_required_trigrams():
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["ab", "abc|d", "(abc)*", "a.c.e", r"\p{L}abc", "[a[bc]]def"]
)
def test_unindexable_patterns_fall_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", ".", "[a-c]", "é"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map(lambda pair: f"({pair[0]}|{pair[1]})"),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,3}"])).map(
            lambda p: f"({p[0]}){p[1]}"
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(PATTERNS, st.data())
def test_every_regex_match_satisfies_its_trigram_query(pattern, data):
    text = data.draw(
        st.from_regex(re.compile(pattern), fullmatch=True, alphabet="abcBé ")
    )
    assert matches_query(text, build_trigram_query(pattern))


def test_rejects_duplicate_rule_kinds(spark):
    with pytest.raises(ValueError, match="own kind"):
        scan_secrets(table(spark, []), [SecretRule("a", "abc"), SecretRule("a", "xyz")])


def test_empty_table_and_no_indexed_rule(spark):
    assert (
        scan_secrets(table(spark, []), [SecretRule("digits", r"\d+")]).collect() == []
    )
