"""Deduplicate runs of lines across the corpus using a suffix array over line ids.

A run qualifies if it has at least `min_lines` lines, or is a single line of at least `long_line`
characters. A lone `}` or "Yes." is therefore kept unless it is part of a longer repeated run. Lines must
match exactly. Blank lines aren't counted or compared; they are kept or removed with the preceding line.

With `min_lines=1`, every duplicate line is removed, including short headers and footers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.llm.arrays import (
    covered_length,
    merge_spans,
    empty_spans,
    remove_spans,
    span,
)
from segmentkit.llm.rows import (
    left_join_findings,
    document_key,
    find_duplicates_by,
    with_columns_evaluated_once,
)
from segmentkit.llm.suffix_array import build_suffix_array
from segmentkit.llm.text import WORD_PATTERN, digest, document_text
from segmentkit.sources.workspace import checkpoint

MIN_LINES = 2
LONG_LINE = 20

_BREAK_BEFORE_WORDS = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\n])"


def _lines() -> Column:
    """Split the text into lines, keeping blank lines attached to the preceding line."""
    return F.split(document_text(), _BREAK_BEFORE_WORDS)


def find_repeated_line_ids(docs: DataFrame, long_line: int = LONG_LINE) -> DataFrame:
    """Return the positions of lines that occur more than once; only these can be part of a repeated run.

    Repartitions by document key before dropping duplicate rows. If that step reused the join's
    partitioning, adaptive query execution couldn't split the skewed partition of a very common line.
    """
    line = F.substring_index("line", "\n", 1)
    keyed_docs = docs.select(document_key().alias("key"), "doc_id", "text")
    lines = keyed_docs.select(
        "key", "doc_id", F.posexplode(_lines()).alias("at", "line")
    ).filter(line.rlike(WORD_PATTERN))
    is_long_line = (F.length(line) >= long_line).alias("counts_alone")
    line_ids = checkpoint(
        lines.select("key", "doc_id", "at", digest(line).alias("symbol"), is_long_line)
    )
    return (
        find_duplicates_by(line_ids, "symbol")
        .drop("count")
        .repartition("key")
        .distinct()
    )


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line: int = LONG_LINE
) -> DataFrame:
    """Find the duplicate occurrences of repeated runs, excluding those contained in another.

    Lines `start` to `end` of the document (`key`, `doc_id`) first occur in `source_doc_id`, starting at
    line `source_start`.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    duplicates = build_suffix_array(
        checkpoint(find_repeated_line_ids(docs, long_line))
    ).later_copies(min_lines)
    runs = duplicates.selectExpr(
        "key",
        "doc_id",
        "at AS start",
        "at + run AS end",
        "source.doc_id AS source_doc_id",
        "source.at AS source_start",
    )
    doc_window = Window.partitionBy("key").orderBy("start", F.desc("end"))
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    max_previous_end = F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    return (
        runs.withColumn("reached", max_previous_end)
        .filter("end > reached")
        .drop("reached")
    )


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line: int = LONG_LINE
) -> DataFrame:
    """Remove duplicate runs of lines from `text`, and add `removed_runs` and `n_removed_lines`.

    The first occurrence by `doc_id` and then line position is kept; duplicates within a document are also
    removed. Null ids sort last, and a digest of the text breaks ties between equal ids. Rows with the same
    id and text are treated as one document and get the same result. Null, empty and blank texts are
    unchanged, long texts are indexed in full, and a text with every line removed becomes empty. Other
    columns are preserved unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    runs = find_repeated_runs(docs, min_lines, long_line)
    merged_spans = merge_spans(F.collect_list(span(F.col("start"), F.col("end"))))
    docs_with_runs = left_join_findings(
        docs,
        document_key(),
        runs.groupBy("key").agg(merged_spans.alias("removed_runs")),
    )
    deduped_text = F.array_join(remove_spans(_lines(), F.col("removed_runs")), "\n")
    spans = F.coalesce("removed_runs", empty_spans())
    return with_columns_evaluated_once(
        docs_with_runs,
        {
            "text": F.when(F.size(spans) > 0, deduped_text).otherwise(F.col("text")),
            "removed_runs": spans,
            "n_removed_lines": covered_length(spans),
        },
    )
