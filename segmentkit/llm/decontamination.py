"""Detect benchmark passages in training documents by winnowing.

Each window of `window` words is fingerprinted by its minimum-hash n-gram (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Identical windows select the same n-gram, so joining documents and benchmark
items on fingerprint has no false negatives. Each candidate match is then extended over the surrounding
words, which makes the result exact: hashes are only used to generate candidates.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.arrays import (
    POSITION_MASK,
    bind,
    common_prefix_length,
    covered_length,
    merge_spans,
    empty_spans,
    index_range,
    span,
)
from segmentkit.llm.rows import (
    left_join_findings,
    document_key,
    prepare_join_side,
    with_columns_evaluated_once,
)
from segmentkit.llm.text import count_matches, document_text

WINDOW_WORDS = 10
NGRAM_SIZE = 6

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

TOKEN_PATTERN = (
    "[^" + "".join(rf"\x{ord(character):02X}" for character in _SEPARATORS) + "]+"
)
"""Matches a run of ASCII letters, digits and non-ASCII characters, so punctuation can't prevent a match.

Separators are listed individually because such a class needs a single lookup, while ranges are tried in turn.
"""


def _tokenise_text() -> Column:
    """Split the text into tokens matching `TOKEN_PATTERN`, with ASCII letters lowercased."""
    normalised = F.translate(
        document_text(),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalised, " "), "")


def winnow(words: Column, window_size: int, gram: int) -> Column:
    """Return the distinct positions of each sliding window's minimum-hash n-gram, taking the leftmost on ties."""

    def get_elements(items: Column, start: Column, length: int) -> list[Column]:
        # Inside a lambda, `slice` copies the whole array, which would be quadratic in the text length.
        return [items[start], *(items[start + offset] for offset in range(1, length))]

    def pack_hash_and_position(pos: Column) -> Column:
        return (
            F.xxhash64(*get_elements(words, pos, gram)).bitwiseAND(~POSITION_MASK) + pos
        )

    def get_window_minima(hashes: Column) -> Column:
        if window_size == gram:
            return hashes
        starts = index_range(F.size(words) - (window_size - 1))
        return F.transform(
            starts,
            lambda start: F.least(*get_elements(hashes, start, window_size - gram + 1)),
        )

    selected = F.array_distinct(
        bind(
            F.transform(
                index_range(F.size(words) - (gram - 1)), pack_hash_and_position
            ),
            get_window_minima,
        )
    )
    return F.transform(
        selected, lambda packed: packed.bitwiseAND(POSITION_MASK).cast("int")
    )


def _build_fingerprints(
    texts: DataFrame, window_sizes: Sequence[int], window: int, gram: int
) -> DataFrame:
    """Return one row per window size and selected n-gram of `words`, with up to a window of context each way."""
    words, pos = F.col("words"), F.col("at")
    selections = [
        F.struct(
            F.lit(window_size).alias("stretch"),
            winnow(words, window_size, min(gram, window_size)).alias("chosen"),
        )
        for window_size in window_sizes
    ]
    ngram_size = F.least(F.lit(gram), "stretch")
    lookback = F.least(pos, window - ngram_size)
    exploded = texts.select("*", F.inline(F.array(*selections))).withColumn(
        "at", F.explode("chosen")
    )
    return exploded.withColumns(
        {
            "fingerprint": F.xxhash64("stretch", F.slice(words, pos + 1, ngram_size)),
            "backward": F.reverse(F.slice(words, pos - lookback + 1, lookback)),
            "forward": F.slice(words, pos + 1, window),
        }
    ).drop("words", "chosen")


def find_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_SIZE,
) -> DataFrame:
    """Return the `key`, word-level `hit_spans` and sorted `item_ids` of each contaminated document.

    An item shorter than `window` must match in full. Such items are winnowed with smaller windows,
    rounded down to powers of two so that documents are fingerprinted for only a few window sizes.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    min_match_len = F.least(F.size("words"), F.lit(window))
    item_window = F.when(min_match_len == window, window).otherwise(
        F.pow(2, F.length(F.bin(min_match_len)) - 1)
    )
    items = (
        with_columns_evaluated_once(
            benchmark.select("item_id", "text").distinct(), {"words": _tokenise_text()}
        )
        .filter(min_match_len > 0)
        .select(
            "item_id",
            "words",
            min_match_len.alias("needed"),
            item_window.cast("int").alias("own_stretch"),
        )
    )
    window_sizes = items.agg(F.sort_array(F.collect_set("own_stretch"))).first()[0] or [
        window
    ]
    item_fingerprints = _build_fingerprints(items, window_sizes, window, gram).filter(
        "stretch = own_stretch"
    )
    texts = with_columns_evaluated_once(
        docs.select("doc_id", "text"),
        {"key": document_key(), "words": _tokenise_text()},
    )
    doc_fingerprints = _build_fingerprints(
        texts.select("key", "words"), window_sizes, window, gram
    )

    backward_len = common_prefix_length(F.col("doc.backward"), F.col("item.backward"))
    forward_len = common_prefix_length(F.col("doc.forward"), F.col("item.forward"))
    candidates = doc_fingerprints.alias("doc").join(
        prepare_join_side(item_fingerprints).alias("item"), "fingerprint"
    )
    extended = with_columns_evaluated_once(
        candidates,
        {"hit": span(F.col("doc.at") - backward_len, F.col("doc.at") + forward_len)},
    )
    hits = extended.filter("hit.end - hit.start >= needed")
    hits_by_doc = hits.groupBy("key").agg(
        F.collect_set("hit").alias("hit_spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return hits_by_doc.withColumn("hit_spans", merge_spans(F.col("hit_spans")))


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_SIZE,
) -> DataFrame:
    """Add `n_words`, `hit_spans`, `n_hit`, `item_ids` and `contaminated` columns to `docs`.

    `benchmark` has columns `item_id` and `text`. A word is a hit if it is part of a match of `window`
    consecutive words of an item, or of an entire shorter item, ignoring punctuation and ASCII case.
    `gram` affects performance only.

    Null and empty texts in either input have no words, and long texts are not truncated. An item with a
    null id produces hits but isn't listed in `item_ids`; a duplicate id is listed once. Duplicate rows,
    and rows with a null or duplicate `doc_id`, each get the result for their own text. Other columns
    pass through unless an output column has the same name. Empty `docs` yields no rows, and an empty
    `benchmark` yields no hits.
    """
    contaminated = find_contaminated_documents(docs, benchmark, window, gram)
    with_word_counts = docs.withColumn(
        "n_words", count_matches(document_text(), TOKEN_PATTERN)
    )
    spans = F.coalesce("hit_spans", empty_spans())
    return left_join_findings(
        with_word_counts, document_key(), contaminated
    ).withColumns(
        {
            "hit_spans": spans,
            "item_ids": F.coalesce("item_ids", F.array()),
            "n_hit": covered_length(spans),
            "contaminated": F.size(spans) > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_SIZE,
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag, leaving all columns unchanged."""
    contaminated_keys = prepare_join_side(
        find_contaminated_documents(docs, benchmark, window, gram).select("key")
    )
    return docs.join(
        contaminated_keys, document_key() == contaminated_keys["key"], "left_anti"
    )
