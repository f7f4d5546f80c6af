"""Exact substring deduplication using seed-and-extend matching.

1. Winnowing assigns each window of words an anchor: its n-gram with the minimum hash. Identical windows
   have the same anchor, and only about a tenth of all positions are anchors.
2. Each occurrence of a repeated anchor is a seed. It is joined to a single partner, the anchor's first
   seed, so the number of pairs is linear in the number of occurrences rather than quadratic.
3. Each pair is extended in both directions across the windows that selected the anchor. Matches from
   neighbouring seeds overlap and are merged into maximal repeats.
4. Two seeds may have a longer match with each other than with their partner, so the few windows left
   unmatched by extension are compared with each other. This makes the result exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.arrays import (
    POSITION_MASK,
    common_prefix_length,
    covered_length,
    merge_spans,
    empty_spans,
    remove_spans,
    index_range,
    span,
)
from segmentkit.llm.rows import (
    left_join_findings,
    join_distinct_texts,
    prepare_join_side,
    find_duplicates_by,
    with_columns_evaluated_once,
)
from segmentkit.llm.text import (
    WORD_PATTERN,
    count_matches,
    digest,
    document_text,
    matches,
)
from segmentkit.llm.word_arrays import (
    Words,
    to_list_array,
    hash_ngrams,
    iter_text_chunks,
)
from segmentkit.sources.workspace import checkpoint

WINDOW_WORDS = 35

_WORD_AND_SPACE = WORD_PATTERN + r"\s*"


@dataclass(frozen=True)
class _Anchors:
    """Anchors in position order: hash, word offset in the batch, and the word range their windows cover."""

    hashes: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _winnow(words: Words, window: int) -> _Anchors:
    ngram_size = max(window // 2, 1)
    hashes = hash_ngrams(words.hashes(), ngram_size)
    window_minima = _sliding_minimum(
        hashes & ~POSITION_MASK | np.arange(len(hashes)), window - ngram_size + 1
    )
    text_ids = words.text_numbers()
    starts = np.flatnonzero(text_ids[: len(window_minima)] == text_ids[window - 1 :])
    positions = window_minima[starts] & POSITION_MASK
    is_first = np.diff(positions, prepend=-1) != 0
    is_last = np.diff(positions, append=-1) != 0
    return _Anchors(
        hashes[positions[is_first]],
        positions[is_first],
        starts[is_first],
        starts[is_last] + window,
    )


def _compute_text_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Compute and checkpoint the anchors of each distinct text with at least `window` words.

    The output columns are `key`, `number`, `copies`, `size` and `anchors`.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"])
            anchors = _winnow(words, window)
            anchor_lists = to_list_array(
                anchors.hashes, np.searchsorted(anchors.at, words.bounds)
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "size": np.diff(words.bounds),
                    "anchors": anchor_lists,
                }
            )

    text_anchors = texts.mapInArrow(
        extract_anchors, "key binary, size long, anchors array<long>"
    )
    deduplicated = (
        text_anchors.filter(F.col("size") >= window)
        .groupBy("key", "size")
        .agg(F.count("*").alias("copies"), F.first("anchors").alias("anchors"))
    )
    return checkpoint(
        deduplicated.withColumn("number", F.monotonically_increasing_id())
    )


def _find_seeds(texts: DataFrame, text_anchors: DataFrame, window: int) -> DataFrame:
    """Return each occurrence of a repeated `anchor`, with its context split there into `before` and `onward`."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"])
            anchors = _winnow(words, window)
            is_repeated = np.isin(
                anchors.hashes, chunk["repeated"].flatten().to_numpy()
            )
            positions = anchors.at[is_repeated]
            row_indices = np.searchsorted(words.bounds, positions, side="right") - 1
            yield pa.record_batch(
                {
                    "anchor": anchors.hashes[is_repeated],
                    "number": chunk["number"].take(row_indices),
                    "at": positions - words.bounds[row_indices],
                    "before": words.passages(anchors.start[is_repeated], positions),
                    "onward": words.passages(positions, anchors.end[is_repeated]),
                }
            )

    postings = text_anchors.select("number", F.explode("anchors").alias("anchor"))
    repeated_anchors = find_duplicates_by(postings, "anchor")
    repeated_by_text = repeated_anchors.groupBy("number").agg(
        F.collect_set("anchor").alias("repeated")
    )
    candidates = join_distinct_texts(
        texts,
        checkpoint(
            repeated_by_text.join(text_anchors.select("number", "key"), "number")
        ),
    )
    schema = "anchor long, number long, at long, before string, onward string"
    return checkpoint(candidates.mapInArrow(extract_contexts, schema))


def _extend_seeds(seeds: DataFrame, window: int) -> DataFrame:
    """Return each seed's match lengths with its partner (`back` and `ahead`) and its `unmatched` windows."""

    def split_words(column: str) -> Column:
        return F.array_remove(F.split(column, " "), "")

    partners = seeds.groupBy("anchor").agg(
        F.min(F.struct("number", "at", "before", "onward")).alias("partner")
    )
    pairs = seeds.join(checkpoint(partners), "anchor").filter(
        "number != partner.number OR at != partner.at"
    )
    extended = with_columns_evaluated_once(
        pairs,
        {
            "back": common_prefix_length(
                F.reverse(split_words("before")),
                F.reverse(split_words("partner.before")),
            ),
            "ahead": common_prefix_length(
                split_words("onward"), split_words("partner.onward")
            ),
            "lead": F.size(split_words("before")),
            "words": F.concat(split_words("before"), split_words("onward")),
        },
    )
    back, ahead, offset, words = map(F.col, ("back", "ahead", "lead", "words"))
    unmatched_starts = F.filter(
        index_range(F.size(words) - (window - 1)),
        lambda start: (start < offset - back) | (start + window > offset + ahead),
    )
    unmatched = F.transform(
        unmatched_starts,
        lambda start: F.struct(
            (F.col("at") - offset + start).alias("start"),
            digest(F.array_join(F.slice(words, start + 1, window), " ")).alias(
                "passage"
            ),
        ),
    )
    partner_position = F.struct("partner.number", "partner.at").alias("partner")
    return checkpoint(
        extended.select(
            "number",
            "at",
            partner_position,
            "back",
            "ahead",
            unmatched.alias("unmatched"),
        )
    )


def _find_maximal_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Return the merged duplicate spans (`repeats`) for each `key` that has any."""
    text_anchors = _compute_text_anchors(texts, window)
    extended = _extend_seeds(_find_seeds(texts, text_anchors, window), window)
    matched = (
        extended.filter(F.col("back") + F.col("ahead") >= window)
        .selectExpr(
            "back",
            "ahead",
            "stack(2, number, at, partner.number, partner.at) AS (number, at)",
        )
        .selectExpr("number", "at - back AS start", "at + ahead AS end")
    )
    unmatched = extended.select("number", F.inline("unmatched"))
    duplicate_windows = unmatched.join(
        prepare_join_side(unmatched.groupBy("passage").count().filter("count > 1")),
        "passage",
    )
    duplicate_texts = text_anchors.filter("copies > 1").select(
        "number", F.lit(0), "size"
    )
    spans = matched.union(
        duplicate_windows.select("number", "start", F.col("start") + window)
    ).union(duplicate_texts)
    merged_spans = merge_spans(F.collect_set(span(F.col("start"), F.col("end"))))
    repeats_by_text = spans.groupBy("number").agg(merged_spans.alias("repeats"))
    return repeats_by_text.join(text_anchors.select("number", "key"), "number").drop(
        "number"
    )


def dedup_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from `text` every substring of at least `window` words that occurs more than once in the corpus.

    Duplicates are detected on the original input, and all occurrences are removed, including those within
    a single document. Adds `repeats` (the maximal word spans removed), `n_removed` (their total length) and
    `n_words` (the original word count). Remaining words keep their trailing whitespace.

    IDs are ignored, so they may be null or non-unique. Duplicate rows count as separate occurrences. Null,
    empty and short texts are unchanged, and long texts are searched in full. Other columns pass through
    unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    text = document_text()
    repeats = _find_maximal_repeats(
        docs.select(digest(text).alias("key"), text.alias("text")), window
    )
    spans = F.coalesce("repeats", empty_spans())
    deduplicated_text = F.array_join(
        remove_spans(matches(text, _WORD_AND_SPACE), F.col("repeats")), ""
    )
    return left_join_findings(docs, digest(text), repeats).withColumns(
        {
            "text": F.when(F.size(spans) > 0, deduplicated_text).otherwise(
                F.col("text")
            ),
            "repeats": spans,
            "n_words": count_matches(text, WORD_PATTERN),
            "n_removed": covered_length(spans),
        }
    )
