import os
import random

import pyarrow as pa
import pytest

from segmentkit.llm import queries
from segmentkit.llm.line_dedup import (
    dedup_lines,
    find_repeated_runs,
    find_repeated_line_ids,
)
from segmentkit.llm.suffix_array import build_suffix_array
from segmentkit.sources.tables import local_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    preserves_extra_columns,
    edge_case_rows,
    random_text,
    table,
    write_table,
)

BANNER = "Accept all cookies to continue"


def random_lines(seed):
    rng = random.Random(seed)
    choices = [
        "a",
        "b",
        "c",
        "d",
        "e",
        "f",
        "g",
        "a ",
        "",
        " \r",
        BANNER,
        random_text(seed, 5),
    ]
    return "\n".join(rng.choices(choices, k=rng.randrange(1, 14)))


ROWS = [
    *((i, random_lines(i)) for i in range(60)),
    (70, "\n".join(f"line {i}" for i in range(20_000)) + "\n" + BANNER),
    (71, "same\n" * 9),
    (None, f"{random_text('first of all', 9)}\nend"),
    (72, f"{random_text('first of all', 9)}\n\nother end"),
    (73, f"{random_text('tied', 9)}\nx"),
    (73, f"{random_text('tied', 9)}\ny"),
    *edge_case_rows(),
]


def test_suffix_array_and_lcp_match_brute_force(spark):
    rng = random.Random(1)
    sequences = [rng.choices(range(2), k=rng.randrange(1, 25)) for _ in range(12)]
    sequences += [sequences[0], [1, *sequences[1], 0], [0] * 14]
    rows = [
        (bytes([n]), n, pos, symbol, False)
        for n, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    symbols_df = local_rows(
        spark, "key binary, doc_id long, at int, symbol int, counts_alone boolean", rows
    )
    entries = build_suffix_array(symbols_df).entries.orderBy("index").collect()

    suffixes = sorted(
        {tuple(seq[pos:]) for seq in sequences for pos in range(len(seq))}
    )
    assert [
        tuple(sequences[row.first.doc_id][row.first.at :]) for row in entries
    ] == suffixes
    assert [row["index"] for row in entries] == list(range(len(suffixes)))
    assert [row.lcp for row in entries] == [
        len(os.path.commonprefix(pair)) for pair in zip([(), *suffixes], suffixes)
    ]


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_deduplicated_texts_match_brute_force(spark, min_lines):
    rows = dedup_lines(table(spark, ROWS), min_lines, long_line=20).collect()
    expected = brute_force.remove_repeated_lines(ROWS, min_lines, long_line=20)
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        (row[0], expected[row]) for row in ROWS
    )
    assert sum((row.text or "").count(BANNER) for row in rows) == 1
    assert preserves_extra_columns(rows)


def test_deduplicates_long_run_of_identical_lines(spark):
    row = dedup_lines(table(spark, [(1, "\n".join([BANNER] * 20_000))])).first()
    assert (row.text, row.n_removed_lines) == (BANNER, 19_999)


def test_reports_maximal_runs_with_source_position(spark):
    docs = table(spark, [(2, "x\na\nb\nc\ny\na"), (1, "a\nb\nc\nz")])
    runs_df = find_repeated_runs(docs).select(
        "doc_id", "start", "end", "source_doc_id", "source_start"
    )
    assert [tuple(row) for row in runs_df.collect()] == [(2, 1, 4, 1, 0)]


def test_query_keeps_only_first_occurrence_of_short_footer(spark, tmp_path):
    rows = [
        (doc_id, f"{random_text(doc_id, 9)}\n{'Read more' if doc_id < 60 else 'Share'}")
        for doc_id in range(62)
    ]
    write_table(
        tmp_path, "documents", {"doc_id": pa.int64(), "text": pa.string()}, rows
    )
    actual = {
        row.doc_id: row.text
        for row in queries.line_dedup(spark, str(tmp_path)).collect()
    }
    assert actual == {
        doc_id: text if doc_id in (0, 60) else random_text(doc_id, 9)
        for doc_id, text in rows
    }


def test_empty_table(spark):
    assert dedup_lines(table(spark, [])).collect() == []


def test_high_frequency_line_triggers_skew_join(spark, with_setting):
    with_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with_setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    with_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    docs = spark.range(5000, numPartitions=8).selectExpr(
        "id AS doc_id", "'One line in every text' AS text"
    )
    occurrences_df = find_repeated_line_ids(docs)
    assert len(occurrences_df.collect()) == 5000
    assert "skew=true" in occurrences_df._jdf.queryExecution().executedPlan().toString()
