import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmentkit.llm.cliques import find_clique_members
from segmentkit.llm.components import connected_components
from segmentkit.llm.jaccard_join import jaccard_join, deduplicate_by_component
from segmentkit.llm.prefix_tree import SetJoin
from segmentkit.llm.word_arrays import lengths_to_offsets
from segmentkit.sources.tables import local_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    preserves_extra_columns,
    edge_case_rows,
    random_text,
    table,
)


def corpus():
    texts = [apply_random_edits(random_text("crowd", 150), i, i % 4) for i in range(80)]
    texts += [
        apply_random_edits(random_text(i // 3, 40 + i // 3 * 9), i, i % 3)
        for i in range(60)
    ]
    texts += [f"{random_text('passage', 60)} {random_text(i, i)}" for i in range(1, 25)]
    texts += [random_text(i, 1 + i % 12, vocabulary=2) for i in range(60)]
    chain_words = random_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 8)]
    texts += [
        random_text("tie", 12),
        random_text("tie", 11),
        random_text("tie", 9),
        random_text("tie", 8),
        "One  Two",
        "one\ntwo",
        "É",
        "é",
    ]
    texts += [
        random_text("long", 60_000),
        apply_random_edits(random_text("long", 60_000), 0, 500),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), (None, random_text("crowd", 150)), *edge_case_rows()]


@pytest.mark.parametrize(
    ("words", "threshold", "block"), [(3, 0.9, 1 << 20), (5, 0.8, 5000)]
)
def test_components_and_degrees_match_brute_force(spark, words, threshold, block):
    rows = corpus()
    actual = jaccard_join(table(spark, rows), words, threshold, block).collect()
    assert to_multiset(actual) == to_multiset(
        brute_force.jaccard_components(rows, words, threshold)
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    """With two sets per block, comparing all block pairs would take over a million tasks."""
    text, count = random_text("crowd", 100), 3000
    above_threshold = f"{text} {random_text('tail', 8)}"
    below_threshold = f"{text} {random_text('tail', 16)}"
    rows = enumerate(
        [*(f"{text} copy{i}" for i in range(count)), above_threshold, below_threshold]
    )
    actual = jaccard_join(
        table(spark, list(rows)), 3, 0.9, block_shingles=1024
    ).collect()
    expected = dict.fromkeys(range(count), (0, count)) | {
        count: (0, count + 1),
        count + 1: (0, 1),
    }
    assert {row.doc_id: (row.component_id, row.n_links) for row in actual} == expected


def test_all_clique_pairs_meet_threshold_and_bound_is_tight(spark):
    sets = [
        (
            {*range(n_missing, 40), *range(100, 100 + n_extra)}
            if trim_start
            else {*range(40 - n_missing), *range(200, 200 + n_extra)}
        )
        for n_missing in range(7)
        for n_extra in range(7)
        for trim_start in (False, True)
    ]
    rows = [(node, 0, sorted(shingles)) for node, shingles in enumerate(sets)] + [
        (-1, 1, [1]),
        (-2, 1, [2]),
    ]
    members_df = find_clique_members(
        local_rows(spark, "node long, clique long, grams array<long>", rows),
        Fraction(4, 5),
    )
    nodes = [row.node for row in members_df.collect()]
    pairs = combinations([sets[node] for node in nodes], 2)
    assert min(nodes) == 0
    assert min(
        Fraction(len(left & right), len(left | right)) for left, right in pairs
    ) == Fraction(4, 5)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 9), min_size=1),
            st.sets(st.integers(-3, -1), max_size=1),
        ),
        min_size=1,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_pruning_is_lossless_and_pairs_with_shared_tags_are_excluded(
    tagged_sets, threshold
):
    elements = np.array(
        [element for values, tags in tagged_sets for element in values | tags]
    )
    join = SetJoin(
        elements,
        lengths_to_offsets([len(values | tags) for values, tags in tagged_sets]),
        threshold,
    )
    set_ids = np.arange(len(tagged_sets))
    assert sorted(
        (i, j) for i, neighbours in join.links(set_ids, set_ids) for j in neighbours
    ) == [
        (i, j)
        for i, (left, left_tags) in enumerate(tagged_sets)
        for j, (right, right_tags) in enumerate(tagged_sets)
        if i != j and not left_tags & right_tags
        if len(left & right) >= threshold * len(left | right)
    ]


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    actual = dict(
        connected_components(local_rows(spark, "a long, b long", edges)).collect()
    )
    assert actual == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        range(101, 200), 100
    )


def test_long_path_forms_single_component(spark):
    roots_df = connected_components(
        spark.range(5000).selectExpr("id", "id + 1 AS next")
    )
    assert [tuple(row) for row in roots_df.groupBy("root").count().collect()] == [
        (0, 5000)
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    text = random_text("group", 200)
    rows = [
        (7, text),
        (5, apply_random_edits(text, 0, 1)),
        (5, apply_random_edits(text, 0, 1)),
        (None, text),
        *edge_case_rows(),
    ]
    actual = deduplicate_by_component(table(spark, rows)).collect()
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(
        {rows[1], *edge_case_rows()}
    )
    assert preserves_extra_columns(actual)


def test_empty_table(spark):
    assert jaccard_join(table(spark, [])).collect() == []
