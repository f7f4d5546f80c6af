"""Resample a corpus to target weights over a hierarchy such as domain, language, source.

A token budget is allocated top-down by weight. Each node is capped at the capacity of its leaves and the
excess is redistributed to its siblings, so a shortfall propagates up only when a whole branch is exhausted.
Each leaf then samples its documents in seeded random order, epoch by epoch, until its budget is met.

The sampling order is never materialised. A leaf's sample is defined by its number of full epochs and a
hash cutoff, so texts aren't shuffled and a leaf that holds most of the corpus doesn't cause task skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.functions.draws import DEFAULT_SEED
from segmentkit.functions.sql import quoted
from segmentkit.llm.arrays import index_range
from segmentkit.llm.rows import (
    left_join_findings,
    prepare_join_side,
    unique_column_name,
)
from segmentkit.llm.text import WORD_PATTERN, count_matches, document_text
from segmentkit.sources.workspace import checkpoint

_SEARCH_SHIFTS = (54, 44, 0)
"""The cutoff search uses the leading 10 bits of the sampling hash, then 20, then all 64."""


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a column and the weights of its values relative to their siblings.

    Unlisted values, including null, default to `other_weight`. A weight of 0 excludes the branch.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0

    def __post_init__(self):
        if not all(
            weight >= 0 for weight in (*self.weights.values(), self.other_weight)
        ):
            raise ValueError(f"The weights of {self.column} must not be negative")

    def weight_of(self, value: Column) -> Column:
        """Return the weight for a value of this level's column."""
        cases = [
            F.when(value == name, float(weight))
            for name, weight in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(self.other_weight)))


@dataclass(frozen=True)
class Mixture:
    """Mixture configuration: levels from root to leaf, token budget and maximum epochs per document.

    Tokens are counted as words. `total_tokens` defaults to the size of the corpus.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not self.levels or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "A mixture needs a level, an epoch and a budget that isn't negative"
            )

    def leaf(self) -> Column:
        """Return a document's path in the hierarchy."""
        return F.array(
            *(F.col(quoted(level.column)).cast("string") for level in self.levels)
        )

    def draw(self, doc_hash: Column, epoch: Column) -> Column:
        """Return the seeded hash that determines a document's sampling order within an epoch."""
        return F.xxhash64(F.lit(self.seed), epoch.cast("long"), doc_hash)


def _document_hash() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), document_text())


def _sizes(docs: DataFrame, mixture: Mixture) -> DataFrame:
    n_tokens = count_matches(document_text(), WORD_PATTERN)
    return docs.select(
        mixture.leaf().alias("leaf"),
        _document_hash().alias("identity"),
        n_tokens.alias("tokens"),
    )


def _allocate_sibling_budget() -> Column:
    """Allocate the parent's `budget` among siblings in proportion to `weight`, capped at `capacity`.

    Siblings saturate in ascending order of capacity per unit weight. Treating each as the first unsaturated
    sibling gives a candidate rate of tokens per unit weight for the rest; the true rate is the maximum.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "node"
    )
    preceding_capacity = F.sum("capacity").over(
        sibling_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("capacity")
    reverse_window = Window.partitionBy("parent").orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("node")
    )
    remaining_weight = F.sum("weight").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rate = F.max((F.col("budget") - preceding_capacity) / remaining_weight).over(
        Window.partitionBy("parent")
    )
    return F.least(F.col("capacity").cast("double"), rate * F.col("weight"))


def _compute_leaf_budgets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    leaves = checkpoint(doc_sizes.groupBy("leaf").agg(F.sum("tokens").alias("supply")))
    total_tokens = mixture.total_tokens
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("supply")).first()[0] or 0
    leaves = leaves.filter("supply > 0")
    for depth, level in enumerate(mixture.levels):
        leaves = leaves.filter(level.weight_of(F.col("leaf")[depth]) > 0)

    budgets = None
    for depth, level in enumerate(mixture.levels):
        nodes = (
            leaves.groupBy(F.slice("leaf", 1, depth + 1).alias("node"))
            .agg(F.sum("supply").alias("supply"))
            .withColumn("capacity", F.col("supply") * mixture.max_epochs)
            .withColumn("weight", level.weight_of(F.col("node")[depth]))
            .withColumn("parent", F.slice("node", 1, depth))
        )
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(float(total_tokens)))
        else:
            nodes = nodes.join(
                budgets.select(F.col("node").alias("parent"), "budget"), "parent"
            )
        budgets = nodes.select(
            "node", "supply", _allocate_sibling_budget().alias("budget")
        )
    return budgets.select(
        F.col("node").alias("leaf"),
        "supply",
        F.round("budget").cast("long").alias("budget"),
    )


def plan_budgets(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the available tokens (`supply`) and `budget` for each `leaf` with non-zero tokens and weight."""
    return _compute_leaf_budgets(_sizes(docs, mixture), mixture)


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, mixture: Mixture
) -> DataFrame:
    """Find the sampling hash of the document that fills each leaf's budget in its final, partial epoch.

    Each pass sums tokens by the leading bits of the hash and keeps the bin in which the budget is reached.
    """
    sampling_hash = mixture.draw(F.col("identity"), F.col("epochs"))
    cumulative_window = (
        Window.partitionBy("leaf")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    search_state = budgets.select(
        "leaf", "epochs", F.expr("budget % supply").alias("missing")
    ).filter("missing > 0")
    in_cutoff_bin = F.lit(True)
    for shift in _SEARCH_SHIFTS:
        bins = (
            doc_sizes.join(prepare_join_side(search_state), "leaf")
            .filter(in_cutoff_bin)
            .groupBy(
                "leaf",
                "epochs",
                "missing",
                F.shiftright(sampling_hash, shift).alias("bin"),
            )
            .agg(F.sum("tokens").alias("tokens"))
        )
        search_state = (
            bins.withColumn(
                "missing",
                F.col("missing")
                - F.sum("tokens").over(cumulative_window)
                + F.col("tokens"),
            )
            .filter("missing > 0 AND missing <= tokens")
            .select("leaf", "epochs", "missing", F.col("bin").alias("cut_off"))
        )
        in_cutoff_bin = F.shiftright(sampling_hash, shift) == F.col("cut_off")
    return search_state.select("leaf", "cut_off")


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per sampled document and epoch, adding a zero-based `epoch` and `n_tokens`.

    Documents are never truncated, so a leaf may exceed its budget by less than its last document's length.
    If the budget exceeds the total capacity of the leaves, every document is sampled `max_epochs` times.

    Null is a distinct value at every level, and null ids are sampled like any other. Null and empty texts
    are never sampled. Duplicate rows each count towards the budget; they share a hash and are sampled
    together. Other columns are preserved unless an output column has the same name. Empty input returns
    an empty DataFrame.
    """
    doc_sizes = checkpoint(_sizes(docs, mixture))
    budgets = checkpoint(
        _compute_leaf_budgets(doc_sizes, mixture).withColumn(
            "epochs", F.expr("budget div supply")
        )
    )
    plan_col = unique_column_name(docs, "prefix")
    sampling_plan = budgets.join(
        _find_sampling_cutoffs(doc_sizes, budgets, mixture), "leaf", "left"
    ).select(F.col("leaf").alias("key"), F.struct("epochs", "cut_off").alias(plan_col))
    full_epochs = F.col(plan_col)["epochs"]
    cutoff = F.col(plan_col)["cut_off"]
    n_copies = F.when(
        mixture.draw(_document_hash(), full_epochs) <= cutoff, full_epochs + 1
    ).otherwise(full_epochs)
    return (
        left_join_findings(docs, mixture.leaf(), sampling_plan)
        .withColumn("n_tokens", count_matches(document_text(), WORD_PATTERN))
        .withColumn(
            "epoch",
            F.explode(index_range(F.when(F.col("n_tokens") > 0, n_copies).cast("int"))),
        )
        .drop(plan_col)
    )
