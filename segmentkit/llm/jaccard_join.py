"""Exact self-join of documents on the Jaccard similarity of their word n-grams, using prefix trees.

1. Identical n-gram sets are deduplicated.
2. N-grams are ordered globally, with rare ones early. Two similar sets must share an n-gram in their
   prefixes (their first few n-grams), so a set with no shared prefix n-gram has no match.
3. Sets that share a prefix n-gram are assigned to the same tree, identified by their minimum node id.
   Each set is therefore shuffled once per tree rather than once per n-gram.
4. A tree too large for one task is split into blocks, and each pair of blocks (a tile) is a separate task.
   Tasks return link counts and a spanning forest rather than the matching pairs.
5. The sets near the centre of such a tree provably form a clique. Their links are counted by aggregation,
   and their blocks are only compared with non-clique blocks, so a huge near-duplicate group takes linear time.

N-grams are ordered by hash band, then frequency, then hash. A prefix nearly always falls within the first
band, so only a fraction of the n-grams must be counted to determine all prefixes exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.functions.sql import quoted
from segmentkit.llm.arrays import index_range
from segmentkit.llm.cliques import build_clique_edges, find_clique_members
from segmentkit.llm.components import connected_components
from segmentkit.llm.prefix_tree import SetJoin
from segmentkit.llm.rows import (
    join_distinct_texts,
    document_key,
    document_order,
    prepare_join_side,
    find_duplicates_by,
)
from segmentkit.llm.text import document_text
from segmentkit.llm.word_arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    hash_ngrams,
    iter_text_chunks,
)
from segmentkit.sources.workspace import checkpoint

SHINGLE_WORDS = 5
THRESHOLD = 0.8

BLOCK_SHINGLES = 1 << 20
"""The approximate number of n-grams per block of a tree."""

_MIN_SET_WEIGHT = 512
"""Small sets count as this many n-grams, which also bounds the number of sets in a block."""


@dataclass(frozen=True)
class _Similarity:
    shingle_words: int
    threshold: Fraction

    @cached_property
    def band_width(self) -> int:
        """The number of hash values per band, somewhat above a prefix's share so rare n-grams can be preferred."""
        return int(
            (2**63 - 1)
            * min((1 - self.threshold) * Fraction(3, 2) + Fraction(1, 20), 1)
        )

    def band(self, gram_expr: str) -> Column:
        return F.expr(f"{gram_expr} div {self.band_width}")

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct n-gram hashes. A text shorter than n words is a single n-gram."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        grams = hash_ngrams(hashes, self.shingle_words)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                doc_grams = np.sort(grams[start : end - self.shingle_words + 1])
                yield doc_grams[
                    np.concatenate([[True], doc_grams[1:] != doc_grams[:-1]])
                ]
            else:
                yield hash_ngrams(hashes[start:end], max(end - start, 1))

    def sketch(self, grams: np.ndarray) -> tuple[bytes | None, int, np.ndarray, int]:
        """Return a set's digest, its size, its n-grams in the bands its prefix spans, and its prefix length."""
        if not len(grams):
            return None, 0, grams, 0
        prefix_len = len(grams) - math.ceil(self.threshold * len(grams)) + 1
        bands = grams // self.band_width
        return (
            xxhash.xxh3_128_digest(grams),
            len(grams),
            grams[bands <= bands[prefix_len - 1]],
            prefix_len,
        )


def _to_ngram_lists(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(sets), lengths_to_offsets([len(grams) for grams in sets])
    )


def _build_sketches(texts: DataFrame, similarity: _Similarity) -> DataFrame:
    """Return one checkpointed row per document, with the `sketch` of its n-gram set and a unique `node` id."""

    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sketches = map(similarity.sketch, similarity.shingle_sets(chunk["text"]))
            digests, sizes, leading_grams, prefix_lens = map(list, zip(*sketches))
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "doc_id": chunk["doc_id"],
                    "digest": pa.array(digests, pa.binary()),
                    "n_shingles": sizes,
                    "leading": _to_ngram_lists(leading_grams),
                    "prefix": prefix_lens,
                }
            )

    schema = "key binary, doc_id long, digest binary, n_shingles long, leading array<long>, prefix long"
    return checkpoint(
        texts.mapInArrow(sketch_texts, schema).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )


def _find_shared_prefixes(sketches: DataFrame, similarity: _Similarity) -> DataFrame:
    """Return (`node`, `gram`) for every prefix n-gram that occurs in more than one set.

    A prefix is a set's leading n-grams, excluding the `spare` most frequent ones in the last band.
    """
    postings = sketches.select("node", F.explode("leading").alias("gram"))
    shared_postings = find_duplicates_by(postings, "gram")
    prefix_limits = sketches.select(
        "node",
        (F.size("leading") - F.col("prefix")).alias("spare"),
        similarity.band("array_max(leading)").alias("last_band"),
    )
    band = similarity.band("gram")
    desc_window = Window.partitionBy("node").orderBy(
        band.desc(), F.desc("count"), F.desc("gram")
    )
    ranked = shared_postings.withColumn(
        "from_end", F.row_number().over(desc_window)
    ).join(prefix_limits, "node")
    in_prefix = (band < F.col("last_band")) | (F.col("from_end") > F.col("spare"))
    return checkpoint(ranked.filter(in_prefix).select("node", "gram"))


def _find_tree_members(prefixes: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one checkpointed row per candidate set and `tree`, with the `weight` the set adds to the tree."""
    tree_ids = prefixes.groupBy("gram").agg(
        F.min("node").alias("tree"), F.count("*").alias("members")
    )
    memberships = (
        prefixes.join(prepare_join_side(tree_ids.filter("members > 1")), "gram")
        .select("node", "tree")
        .distinct()
    )
    weight = F.greatest("n_shingles", F.lit(_MIN_SET_WEIGHT)).alias("weight")
    return checkpoint(
        memberships.join(sets.select("node", "first.key", "copies", weight), "node")
    )


def _attach_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Replace each candidate's `key` with `grams`, the full n-gram set of its text."""

    def shingle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            grams = _to_ngram_lists(list(similarity.shingle_sets(chunk["text"])))
            yield chunk.drop_columns("text").append_column("grams", grams)

    with_text = join_distinct_texts(texts, candidates).drop("key")
    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in with_text.dtypes if name != "text"
    ]
    return with_text.mapInArrow(
        shingle_texts, ", ".join([*passthrough_fields, "grams array<long>"])
    )


def _find_cliques(
    texts: DataFrame, members: DataFrame, similarity: _Similarity, block_shingles: int
) -> DataFrame:
    """Return (`node`, `copies`, `clique`) for sets near the centre of their largest tree, if it exceeds a block."""
    large_trees = (
        members.groupBy("tree")
        .agg(F.sum("weight").alias("total"))
        .filter(F.col("total") > block_shingles)
    )
    candidates = (
        members.join(prepare_join_side(large_trees), "tree")
        .groupBy("node", "key", "copies")
        .agg(F.max(F.struct("total", "tree"))["tree"].alias("clique"))
    )
    sets = checkpoint(_attach_shingle_sets(texts, checkpoint(candidates), similarity))
    return checkpoint(find_clique_members(sets, similarity.threshold))


def _assign_blocks(
    members: DataFrame, cliques: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each set that still needs comparing to a `block` in each of its `trees`.

    `meets` is the number of blocks it is compared with. A tree's largest clique is its core, and the other
    sets are its rim. Rim blocks are numbered first and compared with all blocks; core blocks are compared
    only with rim blocks.
    """

    def count_blocks(weight: Column, n_sets: Column) -> Column:
        return F.least(F.ceil(weight / block_shingles), n_sets).cast("int")

    with_clique = checkpoint(
        members.join(cliques.select("node", "clique"), "node", "left")
    )
    clique_stats = with_clique.groupBy("tree", "clique").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("sets")
    )
    core = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("weight", "sets", "clique"))
    )
    core_weight = F.zeroifnull(core["weight"])
    n_core_sets = F.zeroifnull(core["sets"])
    layouts = clique_stats.groupBy("tree").agg(
        core["clique"].alias("core"),
        count_blocks(core_weight, n_core_sets).alias("core_blocks"),
        count_blocks(F.sum("weight") - core_weight, F.sum("sets") - n_core_sets).alias(
            "rim_blocks"
        ),
    )
    in_core = F.col("clique") == F.col("core")
    node_hash = F.xxhash64("node")
    rim_blocks = F.col("rim_blocks")
    assigned = with_clique.join(prepare_join_side(layouts), "tree").withColumns(
        {
            "block": F.when(
                in_core, rim_blocks + F.pmod(node_hash, "core_blocks")
            ).otherwise(F.pmod(node_hash, rim_blocks)),
            "meets": F.when(in_core, rim_blocks).otherwise(
                rim_blocks + F.col("core_blocks")
            ),
        }
    )
    trees = F.collect_list(F.struct("tree", "block", "meets")).alias("trees")
    return checkpoint(
        assigned.filter("meets > 0")
        .groupBy("node", "key", "copies", "clique")
        .agg(trees)
    )


def _replicate_to_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each candidate's full set to every block pair (`low`, `high`) it participates in.

    Shared tags prevent links from being double-counted. Sets that share several trees are joined in the
    one with the lowest id, which is encoded as an odd tag in the others. Clique ids are encoded as even tags.
    """
    lower_tree_ids = F.filter("trees.tree", lambda tree_id: tree_id < F.col("tree"))
    tree_tags = F.transform(lower_tree_ids, lambda tree_id: -1 - 2 * tree_id)
    clique_tag = F.array_compact(F.array(-2 - 2 * F.col("clique")))
    return (
        candidates.select("*", F.inline("trees"))
        .withColumn("other_block", F.explode(index_range(F.col("meets"))))
        .select(
            "tree",
            F.least("block", "other_block").alias("low"),
            F.greatest("block", "other_block").alias("high"),
            "block",
            "node",
            "copies",
            F.concat(tree_tags, clique_tag, "grams").alias("elements"),
        )
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set's count of matching documents in the tile and a representative of its component."""
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    offsets = lengths_to_offsets(pc.list_value_length(tile["elements"]).to_numpy())
    set_join = SetJoin(pc.list_flatten(tile["elements"]).to_numpy(), offsets, threshold)
    link_counts = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    for index, matches in set_join.links(
        np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    ):
        neighbours = matches[matches > index] if low == high else matches
        link_counts[index] += copies[neighbours].sum()
        link_counts[neighbours] += copies[index]
        merge_mask = np.zeros(len(nodes), bool)
        merge_mask[labels[neighbours]] = True
        labels[merge_mask[labels]] = labels[index]
    return pa.table(
        {"node": nodes, "linked": nodes[labels], "links": link_counts}
    ).filter(link_counts > 0)


def _group_documents(
    docs: DataFrame, shingle_words: int, threshold: float, block_shingles: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    similarity = _Similarity(shingle_words, Fraction(threshold).limit_denominator())
    texts = docs.select(
        document_key().alias("key"),
        F.col("doc_id").cast("long"),
        document_text().alias("text"),
    )
    sketches = _build_sketches(texts, similarity)
    sets = checkpoint(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            F.min(document_order()).alias("first"),
        )
    )
    prefixes = _find_shared_prefixes(
        sketches.join(prepare_join_side(sets.select("node")), "node", "left_semi"),
        similarity,
    )
    members = _find_tree_members(prefixes, sets)
    cliques = _find_cliques(texts, members, similarity, block_shingles)
    tiles = _replicate_to_tiles(
        _attach_shingle_sets(
            texts, _assign_blocks(members, cliques, block_shingles), similarity
        )
    )
    tile_edges = tiles.groupBy("tree", "low", "high").applyInArrow(
        lambda tile: _join_tile(tile, similarity.threshold),
        "node long, linked long, links long",
    )
    edges = checkpoint(tile_edges.union(build_clique_edges(cliques)))

    components = checkpoint(
        sets.join(connected_components(edges.select("node", "linked")), "node", "left")
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .selectExpr(
            "digest",
            "first",
            "nvl(root, node) AS root",
            "copies - 1 + nvl(links, 0) AS n_links",
        )
    )
    grouped = components.join(
        checkpoint(components.groupBy("root").agg(F.min("first").alias("head"))), "root"
    )
    return (
        sketches.drop("leading")
        .join(grouped, "digest", "left")
        .selectExpr(
            "key",
            "doc_id",
            "n_shingles",
            "nvl(head.doc_id, doc_id) AS component_id",
            "nvl(n_links, 0) AS n_links",
            "key = nvl(head.key, key) AS is_head",
        )
    )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    Two rows are linked if the Jaccard similarity of their n-gram sets, ignoring ASCII case, is at least
    `threshold`. `component_id` is the minimum `doc_id` in the connected component. N-grams are compared
    by 63-bit hashes. `block_shingles` controls task size and does not affect the result.

    Null and empty texts have no n-grams or links, a text shorter than n words is a single n-gram, and
    long texts are not truncated. Duplicate rows link like any identical texts; a shared id alone creates
    no link. `component_id` is null only if every id in the component is null. Other columns are ignored.
    Empty input yields an empty result.
    """
    return _group_documents(docs, shingle_words, threshold, block_shingles).drop(
        "key", "is_head"
    )


def deduplicate_by_component(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the first row of each `jaccard_join` component, leaving all columns unchanged.

    Among rows with the same id and text, the one whose JSON representation sorts first is kept.
    """
    grouped = _group_documents(docs, shingle_words, threshold, BLOCK_SHINGLES)
    linked_counts = grouped.filter("n_links > 0").groupBy("key", "is_head").count()
    duplicates = checkpoint(linked_counts.filter("NOT is_head OR count > 1"))
    duplicate_keys = prepare_join_side(duplicates.select("key"))
    tied_keys = prepare_join_side(duplicates.filter("is_head").select("key"))
    row = F.struct(*map(quoted, docs.columns))
    deduplicated = (
        docs.join(tied_keys, document_key() == tied_keys["key"], "left_semi")
        .groupBy(document_key())
        .agg(F.min_by(row, F.to_json(row)).alias("document"))
    )
    return docs.join(
        duplicate_keys, document_key() == duplicate_keys["key"], "left_anti"
    ).union(deduplicated.select("document.*"))
