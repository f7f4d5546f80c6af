"""Queries that run the corpus operators on the tables in a data directory and return flat summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.decontamination import mark_contamination
from segmentkit.llm.jaccard_join import jaccard_join
from segmentkit.llm.language_model import fit_language_model, score_documents
from segmentkit.llm.licence_scan import (
    fit_licence_classifier,
    scan_licences,
    build_template_examples,
)
from segmentkit.llm.line_dedup import dedup_lines
from segmentkit.llm.quality import (
    BASE_POLICY,
    apply_policy,
    compute_quality_metrics,
    compute_rule_ablations,
)
from segmentkit.llm.recipe import learn_stems_from_labels, mix_by_recipe
from segmentkit.llm.secret_scan import BASE_RULES, scan_secrets
from segmentkit.llm.substring_dedup import dedup_substrings
from segmentkit.llm.text import WORD_PATTERN, document_text, matches
from segmentkit.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)
from segmentkit.sources.tables import read_table

CRAWL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _format_struct_array(items: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between elements."""
    return F.array_join(
        F.transform(items, lambda item: F.concat_ws(":", *(item[f] for f in fields))),
        ",",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base secret rule, a hash of those matches, and all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            _format_struct_array(filter_by_kind(*base_kinds), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_struct_array(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and links, using a word-trigram Jaccard threshold of 0.9."""
    return jaccard_join(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely licence family, all confirmed families, and all candidate notices."""
    docs = _read_documents(spark, data_dir)
    return scan_licences(
        docs, fit_licence_classifier(build_template_examples(docs))
    ).select(
        "doc_id",
        "licence",
        F.array_join("families", ",").alias("families"),
        F.array_max(
            F.filter("notices", lambda notice: notice["confirmed"])["probability"]
        ).alias("probability"),
        _format_struct_array(
            F.col("notices"), "family", "start", "end", "confirmed"
        ).alias("notices"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removed duplicate spans (35+ words), word counts, and a hash of the remaining words."""
    return dedup_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(matches(document_text(), WORD_PATTERN), " "), 256).alias(
            "kept_sha256"
        ),
        _format_struct_array(F.col("repeats"), "start", "end").alias("repeats"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by crawl rule, falling back to a tree model trained on host keyword labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, fit_url_model(label_by_host_words(pages)), CRAWL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with about 1/7 of the documents held out."""
    docs = _read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching benchmark items."""
    flagged = mark_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and epoch in the standard mixture, with its stratum and token count."""
    mixed = mix_by_recipe(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines seen earlier in the corpus, with no minimum length, and report the removed runs per document."""
    return dedup_lines(_read_documents(spark, data_dir), min_lines=1).select(
        "doc_id",
        "n_removed_lines",
        _format_struct_array(F.col("removed_runs"), "start", "end").alias(
            "removed_runs"
        ),
        "text",
    )


def _load_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _read_documents(spark, data_dir)
    return compute_quality_metrics(docs, learn_stems_from_labels(docs, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, failure bitmask and result under the current policy."""
    return apply_policy(_load_quality_metrics(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (BASE_POLICY.violations() != 0).alias("base_failed"),
        "kept",
        "failure_bits",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents and words that removing the rule would recover."""
    ablations = compute_rule_ablations(_load_quality_metrics(spark, data_dir))
    return ablations.withColumn("implied_rules", F.array_join("implied_rules", ","))
