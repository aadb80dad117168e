"""Block-max WAND over one shard of an inverted index, vectorized across a batch of queries.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). All
posting lists share the same block boundaries, so a query's cursors advance a block at a time and
each step is an array operation. A query's threshold is its k-th best score so far. For each block:

1. If the sum of its cursors' block maxima is below the threshold, the query skips the block.
2. Otherwise its pivots are the documents whose matching terms' block maxima reach the threshold.
3. Exact scores are computed only if the query has pivots, and are used to raise the threshold.
"""

from collections import Counter
from functools import cached_property
from typing import NamedTuple

import numpy as np

from cartlight.llm.arrays import (
    lookup_sorted,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_starts,
)

# Round scores so that identical documents tie regardless of floating-point summation order.
SCORE_DECIMALS = 6

# A posting list with at least this many postings in a block is faster to sum as a dense row.
_DENSE_POSTINGS_THRESHOLD = 12


class Bm25(NamedTuple):
    """BM25 parameters and the mean document length across all shards."""

    k1: float
    b: float
    mean_length: float

    def impact(self, term_counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each posting's score per unit of query weight.

        The score increases with term frequency and decreases with document length.
        """
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        return term_counts * (self.k1 + 1.0) / (term_counts + length_norm)


class Postings(NamedTuple):
    """Concatenated posting lists, sorted by term.

    `terms[i]` has `sizes[i]` consecutive entries in `owners` (document or query indices) and
    `values`.
    """

    terms: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    values: np.ndarray

    @classmethod
    def invert(
        cls, terms: np.ndarray, owners: np.ndarray, values: np.ndarray
    ) -> "Postings":
        """Build posting lists from owner-sorted occurrences, summing values per term and owner."""
        order = np.argsort(terms, kind="stable")
        terms, owners = terms[order], owners[order]
        posting_starts = find_run_starts(terms, owners)
        list_starts = find_run_starts(terms[posting_starts])
        sizes = np.diff(list_starts, append=len(posting_starts))
        totals = np.add.reduceat(values[order], posting_starts)
        return cls(
            terms[posting_starts[list_starts]], sizes, owners[posting_starts], totals
        )


class _Cursors(NamedTuple):
    """The query index, posting list index and weight of each query term present in a block."""

    queries: np.ndarray
    lists: np.ndarray
    weights: np.ndarray

    def of(self, query_mask: np.ndarray) -> "_Cursors":
        """Filter to the cursors of the selected queries and reindex those queries from zero."""
        selected = np.flatnonzero(query_mask[self.queries])
        new_indices = np.cumsum(query_mask) - 1
        return _Cursors(
            new_indices[self.queries[selected]],
            self.lists[selected],
            self.weights[selected],
        )


class _PostingValues:
    """One value per posting in a block, for computing weighted sums per query and document."""

    def __init__(self, postings: Postings, values: np.ndarray, documents: int):
        self._postings = postings
        self._numbers = values
        self._width = documents
        self._offsets = sizes_to_offsets(postings.sizes)
        dense_lists = np.flatnonzero(postings.sizes >= _DENSE_POSTINGS_THRESHOLD)
        self._dense_row = np.full(len(postings.sizes), -1)
        self._dense_row[dense_lists] = np.arange(len(dense_lists))
        self._dense = np.zeros((len(dense_lists), documents))
        positions = concat_ranges(
            self._offsets[dense_lists], postings.sizes[dense_lists]
        )
        self._dense[
            sizes_to_parent_indices(postings.sizes[dense_lists]),
            postings.owners[positions],
        ] = values[positions]

    def sums(
        self, cursors: _Cursors, num_queries: int, documents: np.ndarray | slice
    ) -> np.ndarray:
        dense_rows = self._dense_row[cursors.lists]
        dense_idx = np.flatnonzero(dense_rows >= 0)
        sparse_idx = np.flatnonzero(dense_rows < 0)
        weights = np.zeros((num_queries, len(self._dense)))
        weights[cursors.queries[dense_idx], dense_rows[dense_idx]] = cursors.weights[
            dense_idx
        ]

        sizes = self._postings.sizes[cursors.lists[sparse_idx]]
        positions = concat_ranges(self._offsets[cursors.lists[sparse_idx]], sizes)
        flat_idx = (
            np.repeat(cursors.queries[sparse_idx] * self._width, sizes)
            + self._postings.owners[positions]
        )
        weighted_values = (
            np.repeat(cursors.weights[sparse_idx], sizes) * self._numbers[positions]
        )
        sparse_sums = np.bincount(
            flat_idx, weighted_values, num_queries * self._width
        ).reshape(num_queries, self._width)
        return sparse_sums[:, documents] + weights @ self._dense[:, documents]


class PostingBlock:
    """A block of consecutive documents, with term-count postings and each list's block maximum."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        lengths: np.ndarray,
        postings: Postings,
        max_counts: np.ndarray,
        bm25: Bm25,
    ):
        self.doc_ids, self.postings = doc_ids, postings
        self.maxima = bm25.impact(max_counts, lengths.min())
        self._lengths, self._bm25 = lengths, bm25

    @cached_property
    def ceilings(self) -> _PostingValues:
        return _PostingValues(
            self.postings, self.maxima.repeat(self.postings.sizes), len(self.doc_ids)
        )

    @cached_property
    def impacts(self) -> _PostingValues:
        impacts = self._bm25.impact(
            self.postings.values, self._lengths[self.postings.owners]
        )
        return _PostingValues(self.postings, impacts, len(self.doc_ids))


class WandTraversal:
    """Tracks the top `k` documents per query. `tally` counts blocks reached, entered and scored."""

    def __init__(self, query_ids: np.ndarray, weights: Postings, k: int):
        self.tally = Counter()
        self._query_ids = query_ids
        self._weights = weights
        self._k = k
        self._offsets = sizes_to_offsets(weights.sizes)
        self._scores = np.full((len(query_ids), k), -1.0)
        self._doc_ids = np.zeros((len(query_ids), k), np.int64)

    def visit(self, block: PostingBlock) -> None:
        """Advance all queries' cursors through one block and update their top-k results."""
        list_idx, query_term_idx = lookup_sorted(
            block.postings.terms, self._weights.terms
        )
        sizes = self._weights.sizes[query_term_idx]
        positions = concat_ranges(self._offsets[query_term_idx], sizes)
        cursors = _Cursors(
            self._weights.owners[positions],
            list_idx.repeat(sizes),
            self._weights.values[positions],
        )

        # Do not prune an upper bound equal to the threshold, since ties go to the lower doc id.
        thresholds = np.maximum(
            self._scores[:, -1] * (1 - 1e-12) - 10.0**-SCORE_DECIMALS, 0
        )
        upper_bounds = cursors.weights * block.maxima[cursors.lists]
        is_active = (
            np.bincount(cursors.queries, upper_bounds, len(thresholds)) > thresholds
        )
        queries = np.flatnonzero(is_active)
        cursors = cursors.of(is_active)
        self.tally.update(reached=len(is_active), entered=len(queries))
        if not len(queries):
            return

        pivots = (
            block.ceilings.sums(cursors, len(queries), slice(None))
            > thresholds[queries, None]
        )
        has_pivot = pivots.any(axis=1)
        documents = np.flatnonzero(pivots.any(axis=0))
        queries = queries[has_pivot]
        cursors = cursors.of(has_pivot)
        self.tally.update(scored=len(queries))
        if len(queries):
            scores = block.impacts.sums(cursors, len(queries), documents)
            rows, columns = np.nonzero(scores > thresholds[queries, None])
            self._offer(
                queries[rows], block.doc_ids[documents[columns]], scores[rows, columns]
            )

    def hits(self) -> dict[str, np.ndarray]:
        """Return the current top-k results as `query_id`, `doc_id` and `score` columns."""
        rows, ranks = np.nonzero(self._scores >= 0)
        return {
            "query_id": self._query_ids[rows],
            "doc_id": self._doc_ids[rows, ranks],
            "score": self._scores[rows, ranks],
        }

    def _offer(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_queries = queries[find_run_starts(queries)]
        queries = np.concatenate([unique_queries.repeat(self._k), queries])
        doc_ids = np.concatenate([self._doc_ids[unique_queries].ravel(), doc_ids])
        scores = np.concatenate(
            [self._scores[unique_queries].ravel(), scores.round(SCORE_DECIMALS)]
        )
        order = np.lexsort((doc_ids, -scores, queries))
        top_k = order[find_run_starts(queries[order])[:, None] + np.arange(self._k)]
        self._doc_ids[unique_queries], self._scores[unique_queries] = (
            doc_ids[top_k],
            scores[top_k],
        )
