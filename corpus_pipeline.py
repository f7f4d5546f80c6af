"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes (spark, docs, sf_dir) and returns the retained documents. Each result is written to shared
storage as Parquet and read back, so losing an executor recomputes at most part of one stage.

All stages handle nulls in any column, texts of any length, duplicate rows and empty input, and pass through
extra columns with any name. Only the last stage adds columns, overwriting existing ones with the same name.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.functions.sql import quoted
from segmentkit.llm.decontamination import drop_contaminated
from segmentkit.llm.jaccard_join import deduplicate_by_component
from segmentkit.llm.line_dedup import dedup_lines
from segmentkit.llm.quality import filter_by_quality
from segmentkit.llm.recipe import learn_stems_from_labels, mix_by_recipe
from segmentkit.llm.text import WORD_PATTERN
from segmentkit.sources.tables import read_table
from segmentkit.sources.workspace import new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the current quality policy, including those with null or empty text.

    If the data directory has a `labels` table, the policy also uses abusive stems learned from it.
    """
    return filter_by_quality(docs, abusive_stems=learn_stems_from_labels(docs, sf_dir))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines of any length, keeping the first occurrence, and drop documents this leaves without words.

    `n_chars` is recomputed where the text changed. Other rows pass through unchanged, even if they have no text.
    """
    metadata = F.struct(*(quoted(name) for name in docs.columns if name != "text"))
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", metadata.alias("rest")), min_lines=1
    )
    is_modified = F.col("n_removed_lines") > 0
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(~is_modified | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group (Jaccard threshold 0.8 on five-word shingles).

    Exact duplicate rows are reduced to one. Rows without words are never grouped and are all retained.
    """
    return deduplicate_by_component(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents with words into the standard mixture, one row per use, adding `domain`, `n_tokens`, `epoch`."""
    return mix_by_recipe(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", delete_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory and return the materialised mixture."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = posixpath.join(scratch_dir, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
