import pytest

from segmentkit.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    FORM_POLICY,
    INSULT_POLICY,
    POLICIES,
    RULE_BITS,
    RULES,
    apply_policy,
    filter_by_quality,
    compute_quality_metrics,
    compute_rule_ablations,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    preserves_extra_columns,
    edge_case_rows,
    random_text,
    table,
)

CLEAN_TEXT = random_text("clean", 80)

# Synthetic low-quality texts, each keyed by the rule it is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": random_text("short", 49),
    "repeated_phrases": " ".join([random_text("loop", 30)] * 2),
    "repeated_lines": "\n".join(
        line for seed in range(5) for line in (random_text(seed, 20), "menu")
    ),
    "symbols": CLEAN_TEXT.replace(" ", "$ "),
    "odd_word_length": CLEAN_TEXT.replace("w", "w" * 20),
    "few_letters": CLEAN_TEXT.replace("w", "12345"),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "\n".join("- " + random_text(seed, 10) for seed in range(8)),
    "teasers": "\n".join(random_text(seed, 10) + "..." for seed in range(8)),
    "broken_encoding": CLEAN_TEXT.replace("w", "\ufffd"),
    "abusive": CLEAN_TEXT + " you Stupid idiot!",
    "abusive_stems": CLEAN_TEXT + " Grübz, grübzig grübzer!",
}
ROWS = [
    (0, CLEAN_TEXT),
    (1, random_text("just enough", 50)),
    (
        2,
        " ".join(
            [
                random_text("half", 15),
                random_text("other half", 30),
                random_text("half", 15),
            ]
        ),
    ),
    (3, random_text("very long", 200_000, vocabulary=150)),
    (4, "a a a a\n\n \na a a a\n \nb"),
    *enumerate(LOW_QUALITY_TEXTS.values(), start=10),
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def ledger(spark):
    return compute_quality_metrics(table(spark, ROWS), ["grübz"]).cache()


def test_metrics_match_brute_force(ledger):
    rows = ledger.collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.word_chars,
            r.n_symbols,
            r.n_dup_lines,
            r.n_repeat_words,
        )
        for r in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *brute_force.quality_measurements(text)) for doc_id, text in ROWS
    )
    assert preserves_extra_columns(rows)


def test_each_rule_sets_its_bit_and_clean_texts_set_none(ledger):
    bits = dict(ledger.select("text", "failure_bits").collect())
    assert set(LOW_QUALITY_TEXTS) == set(RULES)
    assert [
        name
        for name, text in LOW_QUALITY_TEXTS.items()
        if not bits[text] & RULE_BITS[name]
    ] == []
    assert [bits[text] for _, text in ROWS[:4]] == [0, 0, 0, 0]
    assert bits[None] == bits[""] == RULE_BITS["too_short"]


def test_policies_apply_without_text_column(ledger):
    def evaluate_policy(policy, rule):
        low_quality_df = ledger.filter(ledger.text == LOW_QUALITY_TEXTS[rule]).drop(
            "text"
        )
        return tuple(
            apply_policy(low_quality_df, policy)
            .select("policy_version", "kept", "failed_rules")
            .first()
        )

    assert evaluate_policy(BASE_POLICY, "shouting") == (1, True, [])
    assert evaluate_policy(FORM_POLICY, "shouting") == (2, False, ["shouting"])
    assert evaluate_policy(FORM_POLICY, "abusive") == (2, True, [])
    assert evaluate_policy(INSULT_POLICY, "abusive") == (3, False, ["abusive"])
    assert evaluate_policy(INSULT_POLICY, "abusive_stems") == (3, True, [])
    assert evaluate_policy(CURRENT_POLICY, "abusive_stems") == (
        4,
        False,
        ["abusive_stems"],
    )


def test_ablations_match_applying_each_policy_without_each_rule(ledger):
    metrics = ledger.select("failure_bits", "n_words").collect()
    ablations = {
        (row.policy_version, row.rule): row
        for row in compute_rule_ablations(ledger).collect()
    }
    for policy in POLICIES:
        baseline_word_counts = [
            n_words for bits, n_words in metrics if not bits & policy.mask
        ]
        for rule in policy.rules:
            ablated_word_counts = [
                n_words
                for bits, n_words in metrics
                if not bits & policy.mask & ~RULE_BITS[rule]
            ]
            row = ablations[policy.version, rule]
            assert (row.n_kept, row.n_kept + row.n_regained) == (
                len(baseline_word_counts),
                len(ablated_word_counts),
            )
            assert row.words_regained == sum(ablated_word_counts) - sum(
                baseline_word_counts
            )
            assert row.n_failing == sum(
                bool(bits & RULE_BITS[rule]) for bits, _ in metrics
            )


def test_filter_preserves_input_columns_named_like_metrics(spark):
    schema = "doc_id long, text string, n_words string, kept string"
    docs = table(spark, [(0, CLEAN_TEXT, "mine", "too"), (1, None, "x", "y")], schema)
    assert filter_by_quality(docs).collect() == docs.filter("doc_id = 0").collect()


def test_empty_table(spark):
    metrics_df = compute_quality_metrics(table(spark, []))
    assert (
        apply_policy(metrics_df).collect()
        == compute_rule_ablations(metrics_df).collect()
        == []
    )
