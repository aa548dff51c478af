"""Inverted multi-index for exact top-k inner product search within score windows.

The index structure and multi-sequence traversal follow Babenko and Lempitsky, "The inverted
multi-index" (CVPR 2012). The dimensions are split into two subspaces, each with its own codebook,
and a row is assigned to the cell given by its nearest centroid in each. By Cauchy-Schwarz, a query
subvector's score for a row is within ``|subvector| * radius`` of its score for the row's centroid.
A heap yields cells in descending order of the sum of the two upper bounds, and a query terminates
early once that sum is too low to change the results in any of its windows.
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, takewhile

import numpy as np

from wavemart.llm.vectors import OVERFLOW, inner_products

NO_SCORE = np.iinfo(np.int64).min

_KMEANS_ITERATIONS = 12
_QUERY_BATCH_SIZE = 1024
_ROW_BATCH_SIZE = 1024

# Relative tolerance used to widen the bounds; far larger than float64 rounding error.
_EPSILON = 1e-9


def split_subvectors(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(matrix, 2, axis=1)


def fit_codebooks(sample: np.ndarray, max_centroids: int) -> list[np.ndarray]:
    """Fit up to ``max_centroids`` centroids per subspace with k-means (Lloyd's algorithm).

    Centroids are initialized from distinct sample points.
    """
    codebooks = []
    for points in split_subvectors(sample):
        centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
            :max_centroids
        ]
        for _ in range(_KMEANS_ITERATIONS):
            codes = nearest_centroids(points, centroids)
            for code in np.unique(codes):
                centroids[code] = points[codes == code].mean(axis=0)
        codebooks.append(centroids)
    return codebooks


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def multi_sequence(first: Sequence[float], second: Sequence[float]) -> Iterator[tuple]:
    """Yield ``(sum, i, j)`` for every pair from two descending lists, highest sum first."""
    heap = [(-(first[0] + second[0]), 0, 0)]
    while heap:
        negated_sum, i, j = heapq.heappop(heap)
        yield -negated_sum, i, j
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))
        if j + 1 < len(second):
            heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))


class WindowedTopK:
    """Running top-``k`` rows for each query and each of its score windows ``[low, high]``.

    Results are ordered by descending score, then ascending id. Empty slots hold ``NO_SCORE``.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.scores = np.full((*low.shape, k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def needed(self, queries: np.ndarray) -> np.ndarray:
        """Return the minimum score that could change each query's result, or infinity if none."""
        low, high = self.low[queries], self.high[queries]
        thresholds = np.maximum(low, self.scores[queries, :, -1])
        return np.where(low <= high, thresholds, np.inf).min(axis=1)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidate scores into the top-k of the given queries. ``ids`` must be ascending."""
        thresholds = np.maximum(self.low[queries], self.scores[queries, :, -1])
        in_range = (scores[:, None] >= thresholds[..., None]) & (
            scores[:, None] <= self.high[queries, :, None]
        )
        query_idx, window_idx = np.nonzero(in_range.any(axis=2))
        if not len(query_idx):
            return
        update_idx = (queries[query_idx], window_idx)
        pair_idx = np.arange(len(query_idx))
        remaining_scores = np.where(
            in_range[query_idx, window_idx], scores[query_idx], NO_SCORE
        )
        top_scores = [self.scores[update_idx]]
        top_ids = [self.ids[update_idx]]
        for _ in range(min(self.k, len(ids))):
            best_idx = remaining_scores.argmax(axis=1)
            top_scores.append(remaining_scores[pair_idx, best_idx, None])
            top_ids.append(ids[best_idx, None])
            remaining_scores[pair_idx, best_idx] = NO_SCORE
        top_scores = np.hstack(top_scores)
        top_ids = np.hstack(top_ids)
        order = np.lexsort((top_ids, ~top_scores))[:, : self.k]
        self.scores[update_idx] = np.take_along_axis(top_scores, order, axis=1)
        self.ids[update_idx] = np.take_along_axis(top_ids, order, axis=1)


class InvertedLists:
    """An index shard that groups rows by their pair of ``codes``. ``ids`` must be ascending."""

    def __init__(
        self,
        codebooks: Sequence[np.ndarray],
        codes: Sequence[np.ndarray],
        vectors: np.ndarray,
        ids: np.ndarray,
    ):
        self.vectors, self.ids = vectors, ids
        self.centroids = []
        self.radii = []
        cell_coords = []
        for codebook, subspace_codes, points in zip(
            codebooks, codes, split_subvectors(vectors)
        ):
            used_codes, local_codes = np.unique(subspace_codes, return_inverse=True)
            radii = np.zeros(len(used_codes))
            np.maximum.at(
                radii,
                local_codes,
                np.linalg.norm(points - codebook[subspace_codes], axis=1),
            )
            self.centroids.append(codebook[used_codes])
            self.radii.append(radii)
            cell_coords.append(local_codes)
        self.shape = tuple(map(len, self.radii))
        cells = np.ravel_multi_index(cell_coords, self.shape)
        self.order = np.argsort(cells, kind="stable")
        self.starts = np.searchsorted(
            cells[self.order], np.arange(np.prod(self.shape) + 1)
        )

    def search(
        self, queries: np.ndarray, windows: WindowedTopK, is_eligible: Callable
    ) -> int:
        """Update ``windows`` with every row that could qualify; return the number of pairs scored.

        ``is_eligible`` takes query indices and row indices and returns a boolean matrix. The number
        of cells each query probes doubles every round, and all queries that probe the same cell in
        a round are scored together.
        """
        num_scored = 0
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_indices = np.arange(
                batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(queries))
            )
            for cell, cell_queries in self._visits(
                queries[query_indices], query_indices, windows
            ):
                cell_rows = self.order[self.starts[cell] : self.starts[cell + 1]]
                for start in range(0, len(cell_rows), _ROW_BATCH_SIZE):
                    rows = cell_rows[start : start + _ROW_BATCH_SIZE]
                    scores = inner_products(queries[cell_queries], self.vectors[rows])
                    scores[~is_eligible(cell_queries, rows)] = NO_SCORE
                    windows.offer(cell_queries, scores, self.ids[rows])
                    num_scored += scores.size
        return num_scored

    def _visits(
        self, queries: np.ndarray, query_indices: np.ndarray, windows: WindowedTopK
    ) -> Iterator:
        """Yield ``(cell, query indices)`` pairs to probe until every query's result is final."""
        (lower_a, upper_a, codes_a), (lower_b, upper_b, codes_b) = map(
            _subspace_bounds, split_subvectors(queries), self.centroids, self.radii
        )
        cell_iters = dict(
            enumerate(map(multi_sequence, upper_a.tolist(), upper_b.tolist()))
        )
        max_scores = windows.high[query_indices].max(axis=1)
        num_probes = 1
        while cell_iters:
            thresholds = windows.needed(query_indices).tolist()
            probes = []
            for query in list(cell_iters):
                cells = list(
                    _cells_above_threshold(
                        islice(cell_iters[query], num_probes), thresholds[query]
                    )
                )
                probes += [(query, i, j) for _, i, j in cells]
                if len(cells) < num_probes:
                    del cell_iters[query]
            query, i, j = np.array(probes, np.int64).reshape(-1, 3).T
            cell_ids = np.ravel_multi_index(
                (codes_a[query, i], codes_b[query, j]), self.shape
            )
            # Prune cells whose lower bound is above all of the query's windows.
            lower_bounds = np.minimum(lower_a[query, i] + lower_b[query, j], OVERFLOW)
            probe_idx = np.flatnonzero(lower_bounds <= max_scores[query])
            probe_idx = probe_idx[np.argsort(cell_ids[probe_idx], kind="stable")]
            cells, starts = np.unique(cell_ids[probe_idx], return_index=True)
            yield from zip(cells, np.split(query_indices[query[probe_idx]], starts[1:]))
            num_probes *= 2


def _cells_above_threshold(cells: Iterator[tuple], threshold: float) -> Iterator[tuple]:
    return takewhile(lambda cell: max(cell[0], -OVERFLOW) >= threshold, cells)


def _subspace_bounds(
    queries: np.ndarray, centroids: np.ndarray, radii: np.ndarray
) -> tuple:
    """Return each query's lower bounds, upper bounds and centroid indices for one subspace.

    All three are sorted by descending upper bound.
    """
    padded_radii = radii + _EPSILON * (radii + np.linalg.norm(centroids, axis=1))
    centroid_scores, margins = queries @ centroids.T, np.outer(
        np.linalg.norm(queries, axis=1), padded_radii
    )
    order = np.argsort(-(centroid_scores + margins), axis=1)
    centroid_scores, margins = (
        np.take_along_axis(arr, order, axis=1) for arr in (centroid_scores, margins)
    )
    return centroid_scores - margins, centroid_scores + margins, order
