import pytest

from segmentkit.llm.substring_dedup import dedup_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    preserves_extra_columns,
    edge_case_rows,
    random_text,
    table,
    words_of,
)

PASSAGE = random_text("passage", 70)


def corpus():
    words = PASSAGE.split()
    texts = [
        f"{random_text(start, 9)} {' '.join(words[start : start + 30 + start % 9])}"
        for start in range(30)
    ]
    texts += [
        f"{random_text(seed % 5, 4)} {random_text('core', 31)} {random_text(-seed % 3, 3)}"
        for seed in range(12)
    ]
    texts += [
        apply_random_edits(random_text("near", 300), seed, 4) for seed in range(6)
    ]
    texts += [random_text(seed, 60, vocabulary=2) for seed in range(20)]
    texts += [
        random_text("just", 35),
        random_text("just", 35).replace(" ", "\n"),
        random_text("not", 34),
        random_text("not", 34),
    ]
    texts += [
        "la " * 36,
        "di " * 35,
        PASSAGE.upper(),
        f"{random_text('self', 40)} and {random_text('self', 40)}",
    ]
    return [
        *enumerate(texts),
        (800, f"{random_text('long', 60_000)} {PASSAGE}"),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("window", [35, 9])
def test_remaining_words_match_brute_force(spark, window):
    rows = corpus()
    actual = dedup_substrings(table(spark, rows), window).collect()
    remaining_words = brute_force.remove_repeated_passages(
        [text for _, text in rows], window
    )
    expected = [
        (doc_id, len(words_of(text)), words)
        for (doc_id, text), words in zip(rows, remaining_words)
    ]
    assert to_multiset(
        (row.doc_id, row.n_words, words_of(row.text)) for row in actual
    ) == to_multiset(expected)
    assert all(row.n_removed == row.n_words - len(words_of(row.text)) for row in actual)
    assert preserves_extra_columns(actual)


def test_removes_maximal_repeats_and_preserves_surrounding_whitespace(spark):
    docs = table(
        spark,
        [
            (1, f"Title\n\n{PASSAGE}\nthe\tend\n"),
            (2, PASSAGE),
            (3, " as  it was "),
            (4, None),
        ],
    )
    actual = {
        row.doc_id: (row.text, [tuple(span) for span in row.repeats])
        for row in dedup_substrings(docs).collect()
    }
    assert actual == {
        1: ("Title\n\nthe\tend\n", [(1, 71)]),
        2: ("", [(0, 70)]),
        3: (" as  it was ", []),
        4: (None, []),
    }


def test_empty_table(spark):
    assert dedup_substrings(table(spark, [])).collect() == []
