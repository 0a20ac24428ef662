"""An FP-tree of documents with branch-and-bound top-k search.

Each document is a path of its terms in descending frequency order, so documents with the same
frequent terms share nodes (Han, Pei and Yin, 2000). Each node stores the maximum frequency of every
term and the minimum norm in its subtree, which give an upper bound on the score of any document in
it. A leaf is a single document, so its bound is its exact score.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from dealsync.llm.buffers import Texts, expand_counts, flag_run_starts

# Nodes popped from the search stack per step. Batching amortizes the NumPy call overhead.
_NODES_PER_STEP = 48

# Maximum term frequencies are keyed by packed (depth, term, node); term and node each get this
# many bits.
_KEY_BITS = 28


class Query(NamedTuple):
    """Distinct query terms, each with the total weight of its occurrences."""

    terms: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class Postings:
    """Term ``terms[i]`` (a frequency rank) occurs ``tfs[i]`` times in document ``docs[i]``."""

    docs: np.ndarray
    terms: np.ndarray
    tfs: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Postings":
        return Postings(self.docs[index], self.terms[index], self.tfs[index])


class TopK:
    """Tracks the ``size`` highest positive scores, breaking ties by smallest id."""

    def __init__(self, size: int) -> None:
        self._size = size
        self.scores = self.ids = np.empty(0, np.int64)

    def admits(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the scores that would enter the current top k."""
        if len(self.scores) < self._size:
            return scores > 0
        return (scores > self.scores[-1]) | (
            (scores == self.scores[-1]) & (ids < self.ids[-1])
        )

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.append(self.scores, scores)
        ids = np.append(self.ids, ids)
        top_idx = np.lexsort((ids, -scores))[: self._size]
        self.scores, self.ids = scores[top_idx], ids[top_idx]


def bm25_saturation(tfs: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return BM25's tf / (tf + 1.2 * norm / 100) in millionths.

    The result increases with tf and decreases with norm.
    """
    return 1_000_000_000 * tfs // (1000 * tfs + 12 * norms)


class DocumentTrie:
    """A trie of documents, each with an id, a positive norm and at least one posting.

    When sorted by path, a subtree's documents are contiguous, so each node is a range of documents.
    A node with more than half of its parent's documents would have nearly the same bound, so it is
    replaced by its children. This keeps the depth and the maxima stored per posting logarithmic.
    """

    def __init__(self, ids: np.ndarray, norms: np.ndarray, postings: Postings) -> None:
        path_order, prefix_lengths = _sort_paths(postings, len(ids))
        ids, norms = ids[path_order], norms[path_order]
        postings = Postings(
            np.argsort(path_order)[postings.docs], postings.terms, postings.tfs
        )
        postings = postings[np.argsort(postings.terms << _KEY_BITS | postings.docs)]

        levels, n_nodes, ranges = [], 0, [(0, len(ids))]
        while ranges:
            starts, ends = np.array(ranges).T
            node_idx, position = expand_counts(ends - starts)
            docs = starts[node_idx] + position
            node_offsets = np.flatnonzero(position == 0)
            node_keys = (
                (len(levels) << 2 * _KEY_BITS) + n_nodes + np.arange(len(ranges))
            )
            key_by_doc = np.full(len(ids), -1)
            key_by_doc[docs] = node_keys[node_idx]
            postings = postings[key_by_doc[postings.docs] >= 0]
            child_ranges = [_split_subtrees(prefix_lengths, *span) for span in ranges]
            levels.append(
                (
                    node_keys,
                    np.minimum.reduceat(ids[docs], node_offsets),
                    np.minimum.reduceat(norms[docs], node_offsets),
                    np.array([len(children) for children in child_ranges]),
                    *_max_by_key(
                        postings.terms << _KEY_BITS | key_by_doc[postings.docs],
                        postings.tfs,
                    ),
                )
            )
            n_nodes += len(ranges)
            ranges = [span for children in child_ranges for span in children]

        *node_arrays, self._keys, self._max_tfs = map(np.concatenate, zip(*levels))
        self._node_keys, self._min_ids, self._min_norms, self._n_children = node_arrays
        self._first_child = np.cumsum(self._n_children) - self._n_children + 1

    def search(self, query: Query, top_k: TopK) -> int:
        """Update ``top_k`` in place by depth-first search, visiting the highest bounds first.

        A subtree is pruned if its upper bound and minimum id would not enter the top k. Returns
        the number of nodes whose bounds were evaluated.
        """
        root = np.zeros(1, np.int64)
        stack = [(root, self._bounds(root, query))]
        n_evaluated = 1
        while stack:
            nodes, bounds = stack.pop()
            competitive = top_k.admits(bounds, self._min_ids[nodes])
            nodes = nodes[competitive]
            bounds = bounds[competitive]
            if (is_leaf := self._n_children[nodes] == 0).any():
                top_k.add(bounds[is_leaf], self._min_ids[nodes[is_leaf]])
            if is_leaf.all():
                continue
            parent_idx, child_idx = expand_counts(self._n_children[nodes])
            children = np.sort(self._first_child[nodes[parent_idx]] + child_idx)
            bounds = self._bounds(children, query)
            n_evaluated += len(children)
            competitive = np.flatnonzero(top_k.admits(bounds, self._min_ids[children]))
            best_first = competitive[np.argsort(-bounds[competitive])]
            for start in reversed(range(0, len(best_first), _NODES_PER_STEP)):
                batch = best_first[start : start + _NODES_PER_STEP]
                stack.append((children[batch], bounds[batch]))
        return n_evaluated

    def _bounds(self, nodes: np.ndarray, query: Query) -> np.ndarray:
        lookup_keys = query.terms[:, None] << _KEY_BITS | self._node_keys[nodes]
        idx = np.minimum(np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1)
        tfs = np.where(self._keys[idx] == lookup_keys, self._max_tfs[idx], np.int64(0))
        return query.weights @ bm25_saturation(tfs, self._min_norms[nodes])


def _sort_paths(postings: Postings, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document indices sorted by path and each adjacent pair's common prefix length."""
    terms = np.sort(postings.docs << _KEY_BITS | postings.terms) & (
        (1 << _KEY_BITS) - 1
    )
    lengths = np.bincount(postings.docs, minlength=n_docs)
    offsets = np.append(0, np.cumsum(lengths))
    # Big-endian encoding makes lexicographic byte order match numeric order.
    paths = Texts(terms.astype(">u4").view(np.uint8), 4 * offsets).to_arrow()
    order = pc.sort_indices(paths).to_numpy().astype(np.int64)

    prefix_lengths = np.minimum(lengths[order[:-1]], lengths[order[1:]])
    pair, depth = expand_counts(prefix_lengths)
    differs = (
        terms[offsets[order[pair]] + depth] != terms[offsets[order[pair + 1]] + depth]
    )
    np.minimum.at(prefix_lengths, pair[differs], depth[differs])
    return order, prefix_lengths


def _split_subtrees(
    prefix_lengths: np.ndarray, start: int, end: int
) -> list[tuple[int, int]]:
    """Return the maximal subtrees with at most half of the range's documents, in sorted order."""
    subtrees = []
    pending = [(start, end)] if end - start > 1 else []
    while pending:
        low, high = pending.pop()
        if 2 * (high - low) <= end - start:
            subtrees.append((low, high))
        else:
            depths = prefix_lengths[low : high - 1]
            split_points = np.flatnonzero(depths == depths.min()) + (low + 1)
            pending += pairwise([low, *split_points.tolist(), high])
    return sorted(subtrees)


def _max_by_key(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    group_starts = np.flatnonzero(flag_run_starts(sorted_keys))
    return sorted_keys[group_starts], np.maximum.reduceat(values, group_starts)
