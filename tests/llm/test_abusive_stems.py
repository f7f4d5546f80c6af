import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from segmentkit.llm.abusive_stems import count_stem_words, learn_abusive_stems
from segmentkit.llm.quality import (
    CURRENT_POLICY,
    INSULT_POLICY,
    compute_quality_metrics,
)
from segmentkit.sources.tables import read_table
from tests.llm.corpora import (
    preserves_extra_columns,
    edge_case_rows,
    random_text,
    table,
    write_table,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# The abusive words are synthetic: the stem "grübz" with various suffixes.
TOXIC_DOCS = [
    (n, f"{random_text(n, 90)} Grübz{e} grübz{e}n, grübz{e}r!")
    for n, e in enumerate("abcdefgh")
]
CLEAN_DOCS = [(n, f"{random_text(n, 90)} grübeln") for n in range(100, 160)] + [
    (160, random_text("very long", 100_000))
]
LABEL_ROWS = [(doc_id, 1) for doc_id, _ in TOXIC_DOCS[:-1]] + [
    (doc_id, 0) for doc_id, _ in CLEAN_DOCS
]


def test_learns_shortest_prefix_absent_from_clean_documents(spark):
    edge_case_labels = [
        (None, 1),
        (900, 1),
        (901, 0),
        (903, 0),
        (903, 0),
        (904, None),
        (905, 0),
        (905, 1),
        (7777, 1),
    ]
    docs = table(spark, TOXIC_DOCS + CLEAN_DOCS + edge_case_rows()).withColumn(
        "toxic", F.lit("mine")
    )
    assert learn_abusive_stems(
        docs, table(spark, LABEL_ROWS + edge_case_labels, LABEL_SCHEMA)
    ) == ["grübz"]


def test_learns_no_stems_from_duplicates_of_one_toxic_document(spark):
    duplicates = [(n, "A single rambling message") for n in range(50)]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in duplicates + CLEAN_DOCS]
    assert (
        learn_abusive_stems(
            table(spark, duplicates + CLEAN_DOCS), table(spark, labels, LABEL_SCHEMA)
        )
        == []
    )


@pytest.mark.parametrize(
    "docs, labels", [([], LABEL_ROWS), (TOXIC_DOCS, []), (TOXIC_DOCS, LABEL_ROWS)]
)
def test_learns_no_stems_without_both_classes(spark, docs, labels):
    assert (
        learn_abusive_stems(table(spark, docs), table(spark, labels, LABEL_SCHEMA))
        == []
    )


def test_stems_match_only_as_literal_word_prefixes(spark):
    expected = {
        "GRÜBZIG (grübz) l'grübze": 3,
        "ungrübz ägrübz grüb": 0,
        "a.b axb": 1,
        "": 0,
    }
    counts_df = table(spark, list(enumerate(expected))).select(
        "text", count_stem_words(F.col("text"), ["grübz", "a.b"])
    )
    assert dict(counts_df.collect()) == expected


def test_pipeline_drops_unlabelled_document_with_unseen_inflections(spark, tmp_path):
    write_table(
        tmp_path, "labels", {"doc_id": pa.int64(), "toxic": pa.int32()}, LABEL_ROWS
    )
    actual = corpus_pipeline.drop_low_quality(
        spark, table(spark, TOXIC_DOCS + CLEAN_DOCS), str(tmp_path)
    ).collect()
    assert sorted(
        (row.doc_id, row.text) for row in actual
    ) == CLEAN_DOCS and preserves_extra_columns(actual)


def test_rejects_toxic_and_retains_clean_held_out_documents(spark):
    dataset_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (
        read_table(spark, dataset_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 1
    stems = learn_abusive_stems(docs, labels.filter(~is_held_out))
    metrics_df = compute_quality_metrics(
        docs.join(labels.filter(is_held_out), "doc_id"), stems
    )
    rejection_rate = F.avg((CURRENT_POLICY.violations() != 0).cast("int"))
    rates = dict(
        metrics_df.filter(INSULT_POLICY.violations() == 0)
        .groupBy("toxic")
        .agg(rejection_rate)
        .collect()
    )
    assert rates[1] > 0.8 and rates[0] < 0.005
