"""A generalised suffix array built by distributed prefix doubling, with longest common prefix (LCP) intervals.

Suffixes are ranked by their first symbol, then by rank pairs representing 2, 4, 8... symbols
(Manber and Myers, 1990). A suffix is resolved once longer prefixes cannot distinguish it further. A
contiguous segment is pruned when all its suffixes are resolved, so later passes process only long repeats.
A suffix's `path` is its sequence of ranks until it is resolved; sorting by path gives lexicographic order.

Identical suffixes share one entry and only distinct ranks are sorted, which avoids skew from frequent symbols.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.llm.arrays import common_prefix_length
from segmentkit.llm.rows import document_order
from segmentkit.sources.workspace import checkpoint, checkpoint_to_parquet

_SUFFIX_COLUMNS = ("key", "doc_id", "at", "end", "counts_alone")
_END_SENTINEL = -1
_ROW_BITS = 33
"""The number of low bits in `monotonically_increasing_id` that hold the row number within a partition."""


def _assign_ordered_ids(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add a `number` that increases in sort order. Sort keys must be unique so task retries are deterministic."""
    return df.orderBy(*sort_cols).withColumn("number", F.monotonically_increasing_id())


def _rank(suffixes: DataFrame, prefix_cols: list[str], depth: int) -> DataFrame:
    """Rank suffixes by `prefix_cols`, which represent their first `depth` symbols."""
    may_split = (F.count("*") > 1) & (F.max(F.col("end") - F.col("at")) > depth)
    ranks = _assign_ordered_ids(
        suffixes.groupBy(*prefix_cols).agg(may_split.alias("may_split")), *prefix_cols
    )
    ranked = suffixes.join(ranks, prefix_cols).select(
        *_SUFFIX_COLUMNS,
        F.col("number").alias("rank"),
        F.concat("path", F.array("number")).alias("path"),
        (F.col("path").isNotNull() & F.col("may_split")).alias("open"),
    )
    return checkpoint_to_parquet(ranked, "suffix-ranks")


def _rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Return every suffix with its final rank path.

    A resolved suffix is carried through later passes with a null path while other suffixes need its rank.
    """
    position_window = Window.partitionBy("key").orderBy("at")
    suffixes = (
        symbols.withColumn(
            "stretch", F.col("at") - F.row_number().over(position_window)
        )
        .withColumn("end", F.max("at").over(Window.partitionBy("key", "stretch")) + 1)
        .withColumn("path", F.array().cast("array<long>"))
    )
    segment_window = Window.partitionBy("key", "end").orderBy("at")
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    passes = [_rank(suffixes, ["symbol"], 1)]
    depth = 1
    while not passes[-1].filter("open").isEmpty():
        rank_pairs = passes[-1].withColumns(
            {
                "ahead": F.lead("rank", depth, _END_SENTINEL).over(segment_window),
                "needed": F.max("open").over(full_segment_window),
                "path": F.when(F.col("open"), F.col("path")),
            }
        )
        depth *= 2
        passes.append(_rank(rank_pairs.filter("needed"), ["rank", "ahead"], depth))
    resolved = reduce(DataFrame.union, passes).filter("path IS NOT NULL AND NOT open")
    return checkpoint(
        resolved.select(*_SUFFIX_COLUMNS, "path").repartition("key", "at")
    )


def _with_block_offset(
    entries: DataFrame, value: Column, *group_cols: str
) -> DataFrame:
    """Add `before_block`, the sum of `value` over preceding blocks. Totals have one row per partition and group."""
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = entries.groupBy(*group_cols, "block").agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *group_cols,
        "block",
        F.zeroifnull(F.sum("total").over(preceding_blocks)).alias("before_block"),
    )
    return entries.join(F.broadcast(offsets), [*group_cols, "block"])


def _refine_lcp(entries: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Refine each `lcp` from its highest set bit to its exact value by binary lifting over the rank paths."""
    max_lcp = entries.agg(F.max("lcp")).first()[0] or 0
    paths = suffixes.select("key", "at", F.col("path").alias("ranks"))
    pairs = entries.filter("lcp > 1")
    for level in reversed(range(max_lcp.bit_length() - 1)):
        for side in ("first", "previous"):
            after_prefix = pairs.withColumns(
                {"key": F.col(f"{side}.key"), "at": F.col(f"{side}.at") + F.col("lcp")}
            )
            pairs = after_prefix.join(paths, ["key", "at"], "left")
            pairs = pairs.withColumn(f"{side}_rank", F.get("ranks", level)).drop(
                "key", "at", "ranks"
            )
        step = F.when(
            F.col("first_rank") == F.col("previous_rank"), 2**level
        ).otherwise(0)
        pairs = pairs.withColumn("lcp", F.col("lcp") + step).select(*entries.columns)
    return checkpoint(entries.filter("lcp <= 1").union(pairs).drop("previous"))


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array: `suffixes` maps each position to its `path`; `entries` has one row per distinct suffix.

    Each entry holds its `path`, its `index` in sorted order, its `length`, the position of its `first`
    occurrence, and `lcp`, the length of its longest common prefix with the previous entry.
    """

    suffixes: DataFrame
    entries: DataFrame

    def later_copies(self, min_length: int) -> DataFrame:
        """Return all but the first occurrence in each LCP interval as `key`, `doc_id`, `at`, `run`, `source`.

        An interval is a maximal range of entries sharing a prefix of `min_length` symbols, or a first symbol
        flagged `counts_alone`. `run` is its common prefix length, and `source` is its earliest occurrence.
        """
        depths = F.array_distinct(
            F.array(F.lit(min_length), F.when(F.col("counts_alone"), 1))
        )
        members = self.entries.withColumn("depth", F.explode(depths)).filter(
            "length >= depth"
        )
        start_flag = (F.col("lcp") < F.col("depth")).cast("long")
        running_window = Window.partitionBy("depth", "block").orderBy("index")
        interval_id = F.struct(
            "depth", F.col("before_block") + F.sum(start_flag).over(running_window)
        )
        members = checkpoint(
            _with_block_offset(members, start_flag, "depth").withColumn(
                "interval", interval_id
            )
        )
        intervals = members.groupBy("interval").agg(
            F.min(
                F.when(start_flag == 1, F.col("length")).otherwise(F.col("lcp"))
            ).alias("run"),
            F.min("first").alias("source"),
        )
        return (
            self.suffixes.join(
                members.select("path", "interval").join(
                    checkpoint(intervals), "interval"
                ),
                "path",
            )
            .filter(document_order("at") != F.col("source"))
            .select("key", "doc_id", "at", "run", "source")
        )


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Build a suffix array from one row per position: `key`, `doc_id`, `at`, a sortable `symbol`, `counts_alone`.

    A gap in a document's `at` values terminates the preceding suffixes, so symbols that occur once can be omitted.
    """
    suffixes = _rank_suffixes(symbols)
    distinct_suffixes = suffixes.groupBy("path").agg(
        F.min(document_order("at")).alias("first"),
        F.min(F.col("end") - F.col("at")).alias("length"),
        F.min("counts_alone").alias("counts_alone"),
    )
    ordered = checkpoint(
        _assign_ordered_ids(distinct_suffixes, "path").withColumn(
            "block", F.shiftright("number", _ROW_BITS)
        )
    )
    indexed = (
        _with_block_offset(ordered, F.lit(1))
        .withColumn("index", F.col("before_block") + F.col("number") % 2**_ROW_BITS)
        .drop("before_block", "number")
    )
    predecessors = indexed.selectExpr(
        "index + 1 AS index", "path AS previous_path", "first AS previous"
    )
    n_shared_ranks = common_prefix_length(F.col("path"), F.col("previous_path"))
    highest_bit = (
        F.when(n_shared_ranks > 0, F.pow(2, n_shared_ranks - 1))
        .otherwise(0)
        .cast("int")
    )
    entries = (
        indexed.join(predecessors, "index", "left")
        .withColumn("lcp", highest_bit)
        .drop("previous_path")
    )
    return SuffixArray(suffixes, _refine_lcp(checkpoint(entries), suffixes))
