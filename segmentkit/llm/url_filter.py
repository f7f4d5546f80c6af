"""URL filtering with explicit allow/block rules and a gradient-boosted tree classifier as the fallback.

The trees are trained with MLlib and compiled to a single SQL expression, so inference needs no ML vectors.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.draws import DEFAULT_SEED
from segmentkit.functions.sql import double_literal
from segmentkit.llm.rows import (
    left_join_findings,
    bounded_sample,
    unique_column_name,
    with_columns_evaluated_once,
)
from segmentkit.llm.text import matches
from segmentkit.llm.url_features import (
    host_suffix,
    lexical_features,
    url_host,
    url_path,
)
from segmentkit.sources.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 20_000
TREES = 20
TREE_DEPTH = 3

_PRIOR_URLS = 20
"""Pseudocount used to smooth each suffix's block rate towards the overall rate."""

# Hostname keywords that indicate gambling, pharmacy, adult, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "ads adserver adult bet bets betting casino escort jackpot lottery pills poker porn slots spam "
    "viagra warez xxx"
).split()


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )

    @property
    def name(self) -> str:
        """The rule as it is reported, such as `example.org/es/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a predicate that checks whether the rule matches a URL."""
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class SuffixStatistics:
    """Relative frequency and smoothed block rate of each host suffix (`key`) in the labelled URLs."""

    table: DataFrame
    block_rate: float

    @classmethod
    def of(cls, labelled_df: DataFrame) -> "SuffixStatistics":
        """Compute the statistics from all (`url`, `blocked`) rows."""
        by_suffix = labelled_df.groupBy(host_suffix(url_host()).alias("key"))
        counts_df = checkpoint(
            by_suffix.agg(
                F.count("*").alias("urls"), F.count_if("blocked").alias("blocked")
            )
        )
        url_count, blocked_count = counts_df.agg(
            F.sum("urls"), F.sum("blocked")
        ).first()
        rate = blocked_count / url_count if url_count else 0.0
        smoothed = (F.col("blocked") + _PRIOR_URLS * rate) / (
            F.col("urls") + _PRIOR_URLS
        )
        return cls(
            counts_df.select(
                "key",
                F.array(F.col("urls") / (url_count or 1), smoothed).alias("figures"),
            ),
            rate,
        )

    def with_features(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `host`, `path` and `output_col`, an array of lexical features and suffix statistics."""
        parsed_df = with_columns_evaluated_once(
            df, {"host": url_host(), "path": url_path()}
        )
        joined_df = left_join_findings(
            parsed_df,
            host_suffix(F.col("host")),
            self.table.withColumnRenamed("figures", output_col),
        )
        lexical = F.array(
            *lexical_features(F.col("host"), F.col("path")).values()
        ).cast("array<double>")
        return with_columns_evaluated_once(
            joined_df,
            {
                output_col: F.concat(
                    lexical, F.coalesce(output_col, F.lit([0.0, self.block_rate]))
                )
            },
        )


@dataclass(frozen=True)
class UrlModel:
    """Suffix statistics and a SQL template for the block probability, where `{0}` is the feature array."""

    suffixes: SuffixStatistics
    probability_sql: str


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree of an MLlib debug string, which lists nodes depth-first, to SQL."""
    line = next(lines)
    if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
        left_sql = _tree_to_sql(lines)
        _ = next(lines)
        right_sql = _tree_to_sql(lines)
        return f"if({{0}}[{split[1]}] <= {double_literal(split[2])}, {left_sql}, {right_sql})"
    return double_literal(line.split("Predict:")[1])


def probability_sql(model: GBTClassificationModel) -> str:
    """Build a SQL template for the model's probability of class 1, where `{0}` is the feature array."""
    margin = " + ".join(
        f"{double_literal(weight)} * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights, strict=True)
    )
    return f"1 / (1 + exp(-2 * ({margin})))"


def label_by_host_words(
    df: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Generate weak (`url`, `blocked`) labels for an unlabelled crawl by matching host tokens to `keywords`."""
    return df.select(
        "url",
        F.arrays_overlap(matches(url_host(), "[a-z]+"), F.lit(list(keywords))).alias(
            "blocked"
        ),
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = TREES,
    seed: int = DEFAULT_SEED,
) -> UrlModel:
    """Fit trees on at most `max_examples` distinct (`url`, `blocked`) rows; suffix statistics use all rows.

    Rows with nulls are dropped. If only one class is present, the model always predicts that class.
    If no rows remain, it allows every URL.
    """
    valid_df = labelled_df.select("url", "blocked").dropna()
    suffix_stats = SuffixStatistics.of(valid_df)
    if suffix_stats.block_rate in (0, 1):
        return UrlModel(suffix_stats, double_literal(suffix_stats.block_rate))
    sample_df = suffix_stats.with_features(
        bounded_sample(valid_df, "url", max_examples, seed), "features"
    )
    train_df = sample_df.select(
        array_to_vector("features").alias("features"), F.col("blocked").cast("double")
    )
    classifier = GBTClassifier(
        labelCol="blocked", maxIter=trees, maxDepth=TREE_DEPTH, stepSize=0.3, seed=seed
    )
    return UrlModel(suffix_stats, probability_sql(classifier.fit(checkpoint(train_df))))


def _best_matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    rules_by_priority = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_matches = [
        F.when(rule.fits(host, path), F.lit([rule.name, rule.verdict]))
        for rule in rules_by_priority
    ]
    return F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, the applied `rule`, `block_probability` and `verdict`.

    The longest matching rule takes precedence; ties go to the longer host, then to a block rule.
    If no rule matches, a URL is blocked when its probability exceeds `threshold`.

    Rows are classified independently, so duplicates get the same verdict. A null URL is treated as empty.
    Any URL without `://` has an empty host and path and falls back to the model. URLs are not truncated.
    Other columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    features_col = unique_column_name(df, "features")
    matched_rule = _best_matching_rule(rules, F.col("host"), F.col("path"))
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        model.suffixes.with_features(df, features_col)
        .withColumn(
            "block_probability", F.expr(model.probability_sql.format(features_col))
        )
        .withColumns(
            {
                "rule": matched_rule[0],
                "verdict": F.coalesce(matched_rule[1], model_verdict),
            }
        )
        .drop(features_col)
    )
