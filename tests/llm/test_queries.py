"""Compare flat query results on the provided tables with brute-force reference implementations."""

import hashlib
import re
import zlib

import pyarrow.parquet as pq
import pytest

from segmentkit.llm import queries
from segmentkit.llm.secret_scan import BASE_RULES
from segmentkit.sources.tables import table_path
from tests.llm import brute_force
from tests.llm.corpora import words_of


def read(data_dir, table_name, *columns):
    return sorted(
        zip(
            *pq.read_table(table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(model_dir):
    return read(model_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def texts(docs):
    return [text for _, text in docs]


@pytest.fixture
def result(spark, model_dir, docs):
    def run_document_query(query, columns):
        rows = sorted(
            query(spark, model_dir).select("doc_id", *columns.split()).collect()
        )
        assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in docs]
        return [row[1:] for row in rows]

    return run_document_query


def test_secret_scan(result, texts):
    expected_spans = [brute_force.secrets(text, BASE_RULES) for text in texts]
    assert any(expected_spans)
    assert result(queries.secret_scan, "n_assign n_access n_hex base_sha256") == [
        (
            *(sum(kind == rule.kind for kind, _, _ in spans) for rule in BASE_RULES),
            sha256(",".join(":".join(map(str, span)) for span in spans)),
        )
        for spans in expected_spans
    ]


def test_ngram_jaccard_join(result, docs):
    expected = [row[1:] for row in brute_force.jaccard_components(docs, 3, 0.9)]
    assert (
        result(queries.ngram_jaccard_join, "n_shingles component_id n_links")
        == expected
    )


def test_substring_dedup(result, texts):
    words_before_and_after = zip(
        map(words_of, texts), brute_force.remove_repeated_passages(texts, 35)
    )
    expected = [
        (len(words), len(words) - len(remaining), sha256(" ".join(remaining)))
        for words, remaining in words_before_and_after
    ]
    assert result(queries.substring_dedup, "n_words n_removed kept_sha256") == expected


def test_language_model_scores(result, docs, texts):
    holdout_mask = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs]
    expected = list(
        brute_force.add_one_scores(
            texts, [text for text, held_out in zip(texts, holdout_mask) if not held_out]
        )
    )
    train_tokens = sum(
        row[0] for row, held_out in zip(expected, holdout_mask) if not held_out
    )
    rows = result(
        queries.language_model_scores,
        "held_out train_tokens n_tokens n_known base_score score",
    )
    assert [row[:5] for row in rows] == [
        pytest.approx((held_out, train_tokens, *row))
        for held_out, row in zip(holdout_mask, expected)
    ]
    assert (
        sum(score - base_score for held_out, *_, base_score, score in rows if held_out)
        > 0
    )


def test_benchmark_decontamination(result, model_dir, texts):
    expected = brute_force.contamination(
        texts, read(model_dir, "benchmark", "item_id", "text"), 10
    )
    assert result(
        queries.benchmark_decontamination,
        "n_words n_hit n_items items_sha256 contaminated",
    ) == [
        (
            n_words,
            n_hit,
            len(items),
            sha256(",".join(sorted(map(str, items)))),
            n_hit > 0,
        )
        for n_words, n_hit, items in expected
    ]


def test_line_dedup(result, docs):
    expected_texts = brute_force.remove_repeated_lines(docs, min_lines=1, long_line=20)
    assert result(queries.line_dedup, "text") == [
        (expected_texts[row],) for row in docs
    ]


def test_quality_rules(result, texts):
    rows = result(
        queries.quality_rules,
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    )
    expected_metrics = map(brute_force.quality_measurements, texts)
    assert [row[:6] for row in rows] == [
        (*row, row[0] < 50 or 2 * row[4] > row[0]) for row in expected_metrics
    ]
    assert not any(failed and kept for *_, failed, kept in rows)


def test_url_filter(spark, model_dir):
    rows = queries.url_filter(spark, model_dir).collect()
    pages = read(model_dir, "pages", "page_id", "url")
    assert sorted(row[:3] for row in rows) == [
        (page_id, *re.search("://([^/?#]*)([^?#]*)", url).groups())
        for page_id, url in pages
    ]
    assert {row.verdict for row in rows} == {"allow", "block"}
