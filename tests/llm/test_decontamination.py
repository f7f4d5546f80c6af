import time

import pytest
from pyspark.sql import functions as F

from segmentkit.llm.decontamination import drop_contaminated, mark_contamination, winnow
from segmentkit.operators import sizing
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    preserves_extra_columns,
    edge_case_rows,
    random_text,
    table,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = random_text("question", 30)


def part(text, start, length):
    return " ".join(text.split()[start : start + length])


BENCHMARK = [
    (1, QUESTION),
    (1, QUESTION),
    (10, part(QUESTION, 5, 12) + " " + random_text("more", 5)),
    (None, random_text("no item id", 12)),
    (3, None),
    (4, "?!"),
    *((20 + length, random_text(f"short {length}", length)) for length in range(1, 10)),
    (40, random_text("few letters", 60, vocabulary=2)),
]
ROWS = [
    *(
        (
            start,
            f"{random_text(start, 7)} {part(QUESTION, start, 10)} {random_text(-start, 3)}",
        )
        for start in range(21)
    ),
    (30, part(QUESTION, 3, 9)),
    (31, QUESTION.upper().replace(" ", ",\n")),
    *((100 + i, f"so {text} it goes") for i, (_, text) in enumerate(BENCHMARK)),
    *((200 + i, part(text or "", 1, 99)) for i, (_, text) in enumerate(BENCHMARK)),
    *((300 + i, random_text(i, 40, vocabulary=2)) for i in range(20)),
    (400, f"{random_text('long', 60_000)} {QUESTION}"),
    (None, QUESTION),
    (401, QUESTION),
    (401, QUESTION),
    (401, "clean"),
    *edge_case_rows(),
]


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (5, 2)])
def test_hits_match_brute_force(spark, window, gram):
    rows = mark_contamination(
        table(spark, ROWS), table(spark, BENCHMARK, BENCHMARK_SCHEMA), window, gram
    ).collect()
    expected = brute_force.contamination([text for _, text in ROWS], BENCHMARK, window)
    actual = [(row.doc_id, (row.n_words, row.n_hit, row.item_ids)) for row in rows]
    assert to_multiset(actual) == to_multiset(
        zip((doc_id for doc_id, _ in ROWS), expected)
    )
    assert all(row.contaminated == (row.n_hit > 0) for row in rows)
    assert preserves_extra_columns(rows)


def test_merges_hits_into_spans_and_drops_only_contaminated_rows(spark):
    docs = table(
        spark,
        [(1, f"a b {QUESTION} c {part(QUESTION, 0, 10)}"), (1, "clean"), (None, None)],
    )
    benchmark = table(spark, BENCHMARK[:1], BENCHMARK_SCHEMA)
    contaminated_df = mark_contamination(docs, benchmark).filter("contaminated")
    assert [
        [tuple(span) for span in row.hit_spans] for row in contaminated_df.collect()
    ] == [[(2, 32), (33, 43)]]
    actual = drop_contaminated(docs, benchmark).collect()
    assert to_multiset(row.text for row in actual) == to_multiset(
        ["clean", None]
    ) and preserves_extra_columns(actual)


def test_result_is_unchanged_when_inputs_exceed_broadcast_threshold(
    spark, monkeypatch, with_setting
):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 1)
    with_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = table(spark, [(1, QUESTION), (1, QUESTION), (2, None)])
    marked_df = mark_contamination(docs, table(spark, BENCHMARK[:1], BENCHMARK_SCHEMA))
    assert to_multiset(
        (row.doc_id, row.n_hit) for row in marked_df.collect()
    ) == to_multiset([(1, 30), (1, 30), (2, 0)])
    assert "Broadcast" not in marked_df._jdf.queryExecution().executedPlan().toString()


def test_empty_tables(spark):
    assert (
        mark_contamination(
            table(spark, []), table(spark, BENCHMARK[:1], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    row = mark_contamination(
        table(spark, [(1, QUESTION)]), table(spark, [], BENCHMARK_SCHEMA)
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
        30,
        0,
        [],
        False,
    )


def test_tokenisation_and_case_folding_match_brute_force(spark):
    texts = [
        f"Ab{chr(code_point)}cD" for code_point in [*range(256), 0x130, 0x2003, 0x1F600]
    ]
    items = [(1, "ab cd"), (2, "abzcd"), (3, "ab\u00e9cd")]
    marked_df = mark_contamination(
        table(spark, list(enumerate(texts))), table(spark, items, BENCHMARK_SCHEMA)
    ).orderBy("doc_id")
    actual = [(row.n_words, row.n_hit, row.item_ids) for row in marked_df.collect()]
    assert actual == list(brute_force.contamination(texts, items, 10))


def test_winnow_runtime_per_word_is_similar_for_long_and_short_documents(spark):
    def time_winnow(n_docs, length):
        words_df = spark.range(n_docs, numPartitions=1).selectExpr(
            f"explode(array(split(array_join(sequence(id, id + {length}), ' '), ' '))) AS words"
        )
        start = time.perf_counter()
        words_df.select(F.size(winnow(F.col("words"), 10, 6))).collect()
        return time.perf_counter() - start

    baseline_seconds = time_winnow(2000, 100)
    assert time_winnow(1, 200_000) < 5 * baseline_seconds + 5
