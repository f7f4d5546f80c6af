"""Learn the blocklist for the `abusive_stems` quality rule from documents labelled toxic or clean.

A fixed blocklist covers only one language. Stems (word prefixes) that are far more frequent in toxic documents
work for any language with labels, and also match inflected forms that are absent from the labelled data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.draws import DEFAULT_SEED
from segmentkit.llm.rows import (
    bounded_sample,
    prepare_join_side,
    with_columns_evaluated_once,
)
from segmentkit.llm.text import count_matches, document_text, matches
from segmentkit.sources.workspace import checkpoint

MAX_LABELS = 10_000
MAX_STEMS = 256
STEM_LENGTHS = range(4, 9)

MIN_OCCURRENCES = 5
"""Minimum occurrences of a stem in toxic documents, counting each distinct word once per document."""

MIN_LIFT = 20
"""Minimum ratio of a stem's frequency in toxic documents to its frequency in clean ones."""

MAX_CLEAN_RATE = 0.0005
"""Maximum mean fraction of a clean document's words matched by all selected stems combined."""

_WORD_COUNT_FLOOR = 100
"""Lower bound on the word count used for rates, so a few short documents can't inflate a stem's frequency."""

_LETTER = r"[\p{L}\p{M}]"


def count_stem_words(text: Column, stems: Sequence[str]) -> Column:
    """Count the words (runs of letters) that start with any of the lowercase stems, ignoring the text's case."""
    if not stems:
        return F.lit(0).cast("long")
    stem_pattern = "|".join(
        "".join(rf"\x{{{ord(char):x}}}" for char in stem) for stem in stems
    )
    return count_matches(F.lower(text), f"(?<!{_LETTER})(?:{stem_pattern})")


def _compute_stem_rates(
    examples_df: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Compute each stem's count in toxic texts (`uses`) and its mean relative frequency in toxic and clean texts."""
    is_toxic = F.col("toxic")
    word_weight = F.col("share")
    words_df = with_columns_evaluated_once(
        examples_df, {"words": matches(F.lower("text"), _LETTER + "+")}
    )
    weighted_df = words_df.select(
        "toxic",
        "words",
        (1 / F.greatest(F.size("words"), F.lit(_WORD_COUNT_FLOOR))).alias("share"),
    )
    metrics = {
        "uses": is_toxic.cast("long"),
        "toxic_rate": F.when(is_toxic, word_weight / n_toxic).otherwise(0),
        "clean_rate": F.when(~is_toxic, word_weight / n_clean).otherwise(0),
    }
    word_stats_df = (
        weighted_df.select(
            "toxic", "share", F.explode(F.array_distinct("words")).alias("word")
        )
        .groupBy("word")
        .agg(*(F.sum(expr).alias(name) for name, expr in metrics.items()))
    )
    stems = [
        F.when(F.length("word") >= length, F.substring("word", 1, length))
        for length in STEM_LENGTHS
    ]
    return (
        word_stats_df.withColumn("stem", F.explode(F.array_compact(F.array(*stems))))
        .groupBy("stem")
        .agg(*(F.round(F.sum(name), 12).alias(name) for name in metrics))
    )


def learn_abusive_stems(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    seed: int = DEFAULT_SEED,
) -> list[str]:
    """Learn up to `MAX_STEMS` word prefixes that indicate toxic text, given `labels` with `doc_id` and `toxic`.

    Fits on the full texts of a sample of at most `max_labels` labels. Null labels, null ids and labels
    with no matching document are ignored, and duplicate texts count once. Null or empty text has no
    words, and other columns are ignored. Returns an empty list unless both classes are present.
    """
    valid_labels_df = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    sampled_labels_df = prepare_join_side(
        bounded_sample(valid_labels_df, "doc_id", max_labels, seed)
    )
    texts_df = docs.select("doc_id", document_text().alias("text"))
    examples_df = checkpoint(
        texts_df.join(sampled_labels_df, "doc_id").select("toxic", "text").distinct()
    )
    counts = dict(examples_df.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return []

    smoothing = 1 / (_WORD_COUNT_FLOOR * counts[False])
    margin = F.col("toxic_rate") - MIN_LIFT * (F.col("clean_rate") + smoothing)
    candidates_df = _compute_stem_rates(
        examples_df, counts[True], counts[False]
    ).filter((F.col("uses") >= MIN_OCCURRENCES) & (margin > 0))
    selected_stems: dict[str, float] = {}
    for row in candidates_df.orderBy(margin.desc(), "stem").limit(MAX_STEMS).collect():
        uncovered_stems = {
            stem: rate
            for stem, rate in selected_stems.items()
            if not stem.startswith(row.stem)
        }
        if (
            not row.stem.startswith(tuple(selected_stems))
            and sum(uncovered_stems.values()) + row.clean_rate <= MAX_CLEAN_RATE
        ):
            selected_stems = uncovered_stems | {row.stem: row.clean_rate}
    return sorted(selected_stems)
