from collections import Counter

import pytest
from pyspark.sql import functions as F

from segmentkit.llm.mixing import MixtureLevel, Mixture, mix_sources, plan_budgets
from tests.llm.corpora import (
    to_multiset,
    preserves_extra_columns,
    edge_case_rows,
    random_text,
    table,
    words_of,
)

SCHEMA = "doc_id long, text string, domain string, lang string, source string"
LEVELS = (
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
)


def compute_budgets(spark, available_tokens, **mixture_options):
    rows = [
        (doc_id, "word " * tokens, *leaf)
        for doc_id, (leaf, tokens) in enumerate(available_tokens.items())
    ]
    plan = plan_budgets(table(spark, rows, SCHEMA), Mixture(LEVELS, **mixture_options))
    return {row.leaf[-1]: row.budget for row in plan.collect()}


def test_token_shortfall_is_redistributed_to_siblings_only(spark):
    available_tokens = {
        ("web", "en", "scarce"): 50,
        ("web", "en", "sibling"): 5000,
        ("web", "de", "cousin"): 5000,
        ("books", "en", "far"): 5000,
        ("spam", "en", "unwanted"): 5000,
    }
    budgets = compute_budgets(spark, available_tokens, total_tokens=1200, max_epochs=2)
    assert budgets == {"scarce": 100, "sibling": 500, "cousin": 300, "far": 300}


def test_exhausted_branch_propagates_shortfall_to_next_ancestor(spark):
    available_tokens = {
        ("web", "en", "a"): 50,
        ("web", "en", "b"): 100,
        ("web", "de", "c"): 400,
        ("books", "en", "d"): 5000,
    }
    assert compute_budgets(
        spark, available_tokens, total_tokens=1200, max_epochs=1
    ) == {"a": 50, "b": 100, "c": 400, "d": 650}


def test_each_leaf_samples_epochs_in_seeded_order_until_budget_is_met(spark):
    rows = [(i, random_text(i, 5 + i % 40), "web", "en", "hot") for i in range(3000)]
    rows += [
        (5000 + i, random_text(i, 300), "books", "de", f"s{i % 2}") for i in range(30)
    ]
    rows += [(*row, None, None, None) for row in edge_case_rows()] + [
        (6000, random_text(0, 50_000), "web", "fr", "long")
    ]
    docs = table(spark, rows, SCHEMA)
    mixture = Mixture(LEVELS, total_tokens=70_000, max_epochs=3)
    doc_hash = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    draws = F.array(*(mixture.draw(doc_hash, F.lit(epoch)) for epoch in range(3)))
    rows_with_draws = docs.select(
        "doc_id", "text", mixture.leaf().alias("path"), draws.alias("draws")
    ).collect()

    expected = []
    plan = plan_budgets(docs, mixture).collect()
    for leaf in plan:
        sampled_tokens, last_sort_key = 0, None
        leaf_rows = [
            row
            for row in rows_with_draws
            if row.path == leaf.leaf and words_of(row.text)
        ]
        for epoch in range(3):
            for row in sorted(leaf_rows, key=lambda row: row.draws[epoch]):
                if sampled_tokens < leaf.budget or last_sort_key == (
                    epoch,
                    row.draws[epoch],
                ):
                    sampled_tokens = sampled_tokens + len(words_of(row.text))
                    last_sort_key = (epoch, row.draws[epoch])
                    expected.append(
                        (row.doc_id, row.text, epoch, len(words_of(row.text)))
                    )

    mixed = mix_sources(docs.repartition(5), mixture).collect()
    assert to_multiset(
        (row.doc_id, row.text, row.epoch, row.n_tokens) for row in mixed
    ) == to_multiset(expected)
    assert sum(leaf.budget for leaf in plan) == pytest.approx(70_000, abs=len(plan))
    assert Counter(row.epoch for row in mixed if row.domain is None) == {
        0: 7,
        1: 7,
        2: 7,
    }
    assert {row.epoch for row in mixed if row.domain == "books"} == {0, 1}
    assert preserves_extra_columns(mixed)


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})
    with pytest.raises(ValueError, match="epoch"):
        Mixture(LEVELS, max_epochs=0)


def test_empty_table(spark):
    assert mix_sources(table(spark, [], SCHEMA), Mixture(LEVELS)).collect() == []
