"""Prefix tree for a Jaccard similarity join over a bounded number of sets within a single task."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

PROBE_CELLS = 32 << 20
"""Maximum cells in the element-by-probe membership matrix; additional probes need another traversal."""


@dataclass
class _Node:
    """A compressed path of elements shared by all sets in a subtree, with bounds for pruning the subtree."""

    edge: np.ndarray
    smallest_size: int
    longest_rest: int
    ending: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


def _build_tree(
    paths: Sequence[np.ndarray], sizes: np.ndarray, indexed_ids: list[int]
) -> _Node:
    roots: list[_Node] = []
    stack = [
        (
            roots,
            sorted(
                indexed_ids, key=lambda set_id: paths[set_id].astype(">u4").tobytes()
            ),
            0,
        )
    ]
    while stack:
        siblings, members, depth = stack.pop()
        first = paths[members[0]]
        last = paths[members[-1]]
        min_length = min(len(first), len(last))
        mismatches = np.flatnonzero(first[depth:min_length] != last[depth:min_length])
        split_depth = depth + mismatches[0] if len(mismatches) else min_length
        node = _Node(
            first[depth:split_depth],
            sizes[members].min(),
            max(len(paths[m]) for m in members) - split_depth,
        )
        siblings.append(node)
        branches = defaultdict(list)
        for member in members:
            path = paths[member]
            (
                branches[path[split_depth]] if len(path) > split_depth else node.ending
            ).append(member)
        stack += [(node.children, branch, split_depth) for branch in branches.values()]
    return roots[0]


class SetJoin:
    """Similarity join over sets of non-negative integers, flattened into `elements` and delimited by `offsets`.

    Negative elements are tags rather than set members: two sets that share a tag are never matched.

    All sets are encoded in one global order, tags first and then elements by descending frequency, so
    similar sets share a path prefix. An element unique to one set contributes only to that set's size.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        distinct, inverse_indices, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        order = np.lexsort((-counts, distinct >= 0, counts == 1))
        ranks = np.argsort(order).astype(np.int32)[inverse_indices]
        self._shared = np.count_nonzero(counts > 1)
        self._tags = np.count_nonzero((counts > 1) & (distinct < 0))
        self._paths = [
            np.sort(set_ranks[set_ranks < self._shared])
            for set_ranks in np.split(ranks, offsets[1:-1])
        ]
        self._sizes = np.add.reduceat(elements >= 0, offsets[:-1], dtype=np.int64)
        self._threshold = threshold

    def links(
        self, indexed_ids: np.ndarray, probe_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed set ids with the probe ids that meet the similarity threshold, excluding self-matches."""
        if len(indexed_ids):
            root = _build_tree(self._paths, self._sizes, indexed_ids.tolist())
            batch_size = max(PROBE_CELLS // max(self._shared, 1), 1)
            for start in range(0, len(probe_ids), batch_size):
                yield from self._walk(root, probe_ids[start : start + batch_size])

    def _suffices(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return self._threshold.denominator * overlap >= self._threshold.numerator * (
            size_sum - overlap
        )

    def _walk(
        self, root: _Node, probe_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the tree for all probes at once, reusing each edge's overlap across its subtree."""
        paths = [self._paths[probe_id] for probe_id in probe_ids]
        sizes = self._sizes[probe_ids]
        lengths = [len(path) for path in paths]
        probe_indices = np.repeat(np.arange(len(probe_ids)), lengths)
        elements = np.concatenate(paths)
        membership = np.zeros((self._shared, len(probe_ids)), np.uint8)
        membership[elements, probe_indices] = 1
        flat_indices = probe_indices * self._shared + elements
        path_ends = np.cumsum(lengths)

        stack = [(root, np.arange(len(probe_ids)), np.zeros(len(probe_ids), np.int64))]
        while stack:
            node, candidates, overlap = stack.pop()
            n_tags = np.searchsorted(node.edge, self._tags)
            if n_tags:
                no_shared_tag = ~membership[node.edge[:n_tags]].any(axis=0)[candidates]
                candidates, overlap = candidates[no_shared_tag], overlap[no_shared_tag]
            if not len(candidates):
                continue
            overlap = (
                overlap
                + membership[node.edge[n_tags:]].sum(axis=0, dtype=np.uint32)[
                    candidates
                ]
            )
            for set_id in node.ending:
                matched_ids = probe_ids[
                    candidates[
                        self._suffices(overlap, sizes[candidates] + self._sizes[set_id])
                    ]
                ]
                yield set_id, matched_ids[matched_ids != set_id]
            if node.children:
                next_rank = node.edge[-1] + 1 if len(node.edge) else 0
                n_remaining = path_ends[candidates] - np.searchsorted(
                    flat_indices, candidates * self._shared + next_rank
                )
                max_overlap = overlap + np.minimum(n_remaining, node.longest_rest)
                can_match = self._suffices(
                    max_overlap, sizes[candidates] + node.smallest_size
                )
                if can_match.any():
                    candidates, overlap = candidates[can_match], overlap[can_match]
                    stack += [(child, candidates, overlap) for child in node.children]
