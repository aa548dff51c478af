"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

Follows Cao and Wang, "Efficient top-k query calculation in distributed networks" (PODC 2004). The
dimensions are split into slices. Each slice produces a list of partial scores per query, and a
row's score is its sum over the lists. Rows are materialized once, and queries are broadcast to them
in blocks.

1. Every task selects the top entries of each list. Partial scores can be negative, so these rows
   are scored in full; a query's k-th best score among them is a safe cutoff.
2. The cutoffs are broadcast, and each list selects the entries that reach a uniform threshold, the
   cutoff divided by the number of lists. A row cannot reach the cutoff if no list selects it or if
   its upper bound is below the cutoff, so it is pruned.
3. The remaining rows are scored exactly within their partitions, and each task emits only those at
   or above the cutoff.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wavemart.llm.tables import MAX_BROADCAST_BYTES, store
from wavemart.llm.vectors import (
    OVERFLOW,
    as_matrix,
    checked_score,
    inner_products,
    paired_dot_products,
    search_in_blocks,
)

SHARD_ROWS = 8192

# Extra candidates are cheap and raise the cutoff, which speeds up the second phase.
CANDIDATES_PER_RESULT = 4

_QUERY_BATCH_SIZE = 128
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    slices: int = 2,
    block_bytes: int = MAX_BROADCAST_BYTES,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top rows per query.

    Both inputs must come from :func:`wavemart.llm.vectors.quantize`. A query never matches the row
    with its own id. Ties go to the smaller id, and shorter vectors are zero-padded. If either input
    is empty, so is the result. Vectors may be of any size, but a score in the result that overflows
    64 bits raises an error.
    """
    if k < 1 or slices < 1:
        raise ValueError("A search needs at least one result and one slice")
    # Among duplicate vectors, only the smallest ids can reach the top k, so drop the rest.
    corpus = store(
        _top_n_per_group(vectors, "vector", "vec_id", k + 1).drop("rank"), "rows"
    )
    queries = queries.selectExpr("vec_id AS query_id", "vector")
    width = corpus.selectExpr("greatest(max(size(vector)), 1)").first()[0]

    def run_phase(phase_queries: DataFrame, pick: Callable) -> DataFrame:
        scan = partial(_search_shards, width=width, slices=slices, pick=pick, k=k)
        merge = partial(
            _top_n_per_group, group="query_id", order="score DESC, vec_id", count=k
        )
        return search_in_blocks(
            phase_queries, corpus, scan, _RESULT_SCHEMA, merge, shard_rows, block_bytes
        )

    initial_queries = queries.selectExpr("*", f"{-OVERFLOW}L AS cutoff")
    initial_top_k = run_phase(
        initial_queries,
        partial(_select_initial_candidates, depth=CANDIDATES_PER_RESULT * k),
    )
    cutoffs = initial_top_k.filter(f"rank = {k}").selectExpr(
        "query_id", "score AS cutoff"
    )
    queries_with_cutoffs = queries.join(cutoffs, "query_id", "left").selectExpr(
        "query_id", "vector", f"coalesce(cutoff, {-OVERFLOW}L) AS cutoff"
    )
    results = run_phase(store(queries_with_cutoffs, "cutoffs"), _select_by_upper_bound)
    return results.selectExpr(
        "query_id", "rank", "vec_id", f"{checked_score('score')} AS score"
    )


def _top_n_per_group(table: DataFrame, group: str, order: str, count: int) -> DataFrame:
    """Keep each group's top rows. Spark also limits before the shuffle, so tasks send few per group."""
    rank = f"row_number() OVER (PARTITION BY {group} ORDER BY {order}) AS rank"
    return table.selectExpr("*", rank).filter(f"rank <= {count}")


def _search_shards(
    queries: pa.Table,
    shards: Iterator[pa.Table],
    width: int,
    slices: int,
    pick: Callable,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` among the candidates that ``pick`` selects in this partition."""
    query_matrix = as_matrix(queries["vector"], width)
    query_ids = queries["query_id"].to_numpy()
    cutoffs = queries["cutoff"].to_numpy()
    batch_starts = range(0, len(queries), _QUERY_BATCH_SIZE)
    top_k_by_batch = dict.fromkeys(batch_starts, np.empty((3, 0), np.int64))
    for shard in shards:
        shard_matrix, vec_ids = (
            as_matrix(shard["vector"], width),
            shard["vec_id"].to_numpy(),
        )
        for start in batch_starts:
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            sliced = (
                np.array_split(matrix, slices, axis=1)
                for matrix in (query_matrix[batch], shard_matrix)
            )
            is_candidate = pick(
                list(map(inner_products, *sliced)), cutoffs[batch, None]
            )
            query_idx, row_idx = np.nonzero(
                is_candidate & (query_ids[batch, None] != vec_ids)
            )
            scores = paired_dot_products(
                query_matrix[batch], shard_matrix, query_idx, row_idx
            )
            query_idx = query_idx + start
            entries = np.stack([query_ids[query_idx], vec_ids[row_idx], scores])[
                :, scores >= cutoffs[query_idx]
            ]
            top_k_by_batch[start] = _top_k_per_query(
                np.hstack([top_k_by_batch[start], entries]), k
            )
    yield pa.record_batch(
        list(np.hstack(list(top_k_by_batch.values()))), ["query_id", "vec_id", "score"]
    )


def _select_initial_candidates(
    lists: list[np.ndarray], cutoffs: np.ndarray, depth: int
) -> np.ndarray:
    is_candidate = np.zeros(lists[0].shape, bool)
    depth = min(depth, lists[0].shape[1])
    for scores in lists:
        np.put_along_axis(
            is_candidate, np.argpartition(scores, -depth)[:, -depth:], True, axis=1
        )
    return is_candidate


def _select_by_upper_bound(lists: list[np.ndarray], cutoffs: np.ndarray) -> np.ndarray:
    threshold = cutoffs // len(lists)
    meets_threshold = np.logical_or.reduce([scores >= threshold for scores in lists])
    # An unselected partial score is at most threshold - 1. Sums that may overflow are not valid bounds.
    upper_bound = sum(np.maximum(scores, threshold - 1) for scores in lists)
    may_overflow = np.logical_or.reduce(
        [np.abs(scores) >= OVERFLOW // len(lists) for scores in lists]
    )
    return (meets_threshold & (upper_bound >= cutoffs)) | may_overflow


def _top_k_per_query(entries: np.ndarray, k: int) -> np.ndarray:
    """Return each query's top ``k`` from a 3 x N array of query ids, vector ids and scores."""
    query_ids, vec_ids, scores = entries
    ordered = entries[:, np.lexsort((vec_ids, -scores, query_ids))]
    return ordered[
        :, np.arange(len(vec_ids)) - np.searchsorted(ordered[0], ordered[0]) < k
    ]
