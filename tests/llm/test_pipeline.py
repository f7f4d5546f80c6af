from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    apply_random_edits,
    preserves_extra_columns,
    edge_case_rows,
    random_text,
    table,
    write_table,
)

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
EXTRA_COLUMNS = [
    *CONFLICTING_COLUMNS,
    "n_words",
    "kept",
    "n_removed_lines",
    "removed_runs",
    "n_links",
]
SCHEMA = "doc_id long, text string, lang string, source string"

BANNER = "Accept all cookies to continue reading"
BENCHMARK_ITEM = random_text("item", 20)
TEXTS = {
    1: f"{BANNER}\n{random_text(1, 200)}",
    2: f"{BANNER}\n{random_text(2, 200)}",
    3: f"{BANNER}\n{random_text(1, 200)}",
    4: apply_random_edits(random_text(2, 200), 0, 2),
    5: f"{random_text(5, 80)} {BENCHMARK_ITEM}",
    6: random_text(6, 20),
    7: random_text(7, 30_000),
    8: None,
}


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rows = [
        (doc_id, text, "en", f"src{doc_id}", len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    rows += [(None, random_text("nameless", 60), None, None, None)] * 2
    write_table(
        tmp_path,
        "documents",
        COLUMNS | dict.fromkeys(EXTRA_COLUMNS, pa.string()),
        [(*row, *EXTRA_COLUMNS) for row in rows],
    )
    write_table(
        tmp_path,
        "benchmark",
        {"item_id": pa.int64(), "text": pa.string()},
        [(0, BENCHMARK_ITEM)],
    )

    mixture_df = corpus_pipeline.run(spark, str(tmp_path))
    output_dir = Path(mixture_df.inputFiles()[0].removeprefix("file:")).parents[1]
    *filtered, mixed = (
        pq.read_table(output_dir / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    )
    assert [to_multiset(row["doc_id"] for row in stage) for stage in filtered] == [
        to_multiset([1, 2, 3, 4, 5, 7, None, None]),
        to_multiset([1, 2, 4, 5, 7, None, None]),
        to_multiset([1, 2, 5, 7, None]),
        to_multiset([1, 2, 7, None]),
    ]
    assert all(
        list(row) == [*COLUMNS, *EXTRA_COLUMNS] for stage in filtered for row in stage
    )
    assert all(row[name] == name for row in mixed for name in EXTRA_COLUMNS)
    expected_texts = {1: TEXTS[1], 2: random_text(2, 200), 7: TEXTS[7]}
    assert {row["doc_id"]: (row["text"], row["n_chars"]) for row in mixed} == {
        **{doc_id: (text, len(text)) for doc_id, text in expected_texts.items()},
        None: (random_text("nameless", 60), None),
    }


def test_repeated_short_header_is_kept_only_in_first_document(spark, model_dir):
    rows = [
        (doc_id, f"Advertisement\n{random_text(doc_id, 9)}") for doc_id in range(60)
    ]
    deduplicated = corpus_pipeline.delete_repeated_lines(
        spark, table(spark, rows), model_dir
    ).collect()
    assert {row.doc_id: row.text for row in deduplicated} == {
        0: rows[0][1],
        **{n: random_text(n, 9) for n in range(1, 60)},
    }


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.delete_repeated_lines, corpus_pipeline.drop_benchmark_leaks],
)
def test_intermediate_stages_preserve_edge_case_rows(spark, model_dir, stage):
    actual = stage(spark, table(spark, edge_case_rows()), model_dir).collect()
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(
        edge_case_rows()
    ) and preserves_extra_columns(actual)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_table(spark, model_dir, stage):
    assert stage(spark, table(spark, [], SCHEMA), model_dir).collect() == []
