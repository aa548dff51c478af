"""Integer quantization of embeddings, exact inner products and blockwise vector search."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemart.llm.batches import release_memory
from wavemart.llm.tables import MAX_BROADCAST_BYTES, store
from wavemart.operators.union import union_by_name

# Scores saturate at this magnitude, which is treated as a 64-bit integer overflow.
OVERFLOW = 2**63 - 1

# Doubles represent every integer below this exactly, and all larger doubles are integers.
_MAX_EXACT_FLOAT_INT = 2**53

_PAIR_BATCH_SIZE = 4096


def quantize(
    embeddings: DataFrame, scale: int = 256, keep: Iterable[str] = ()
) -> DataFrame:
    """Quantize each ``embedding`` to floor(scale * x), returning ``vec_id``, ``vector`` and ``keep``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. All others
    are valid, regardless of magnitude. Rows are deduplicated by id, keeping the largest vector.
    The components are integers stored as doubles.
    """
    scaled = f"{scale} * DOUBLE(x)"
    floored = f"IF(abs({scaled}) < {_MAX_EXACT_FLOAT_INT}D, DOUBLE(floor({scaled})), {scaled})"
    # Spark sorts NaN above infinity.
    is_finite = "forall(embedding, x -> abs(DOUBLE(x)) < DOUBLE('Infinity'))"
    quantized = embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}").select(
        F.expr("BIGINT(vec_id) AS vec_id"),
        F.struct(
            F.expr(f"transform(embedding, x -> {floored}) AS vector"), *keep
        ).alias("row"),
    )
    deduplicated = quantized.groupBy("vec_id").agg(F.max("row").alias("row"))
    return store(deduplicated.select("vec_id", "row.*"), "vectors")


def checked_score(score: str) -> str:
    """Return SQL that raises if ``score`` overflowed. Scores outside the result may overflow safely."""
    message = "'An inner product does not fit a 64-bit integer; use a smaller scale'"
    return f"IF(abs({score}) < {OVERFLOW}L, {score}, raise_error({message}))"


def as_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix of doubles, truncating or zero-padding each row to ``width``."""
    list_array = vectors.combine_chunks()
    lengths = np.diff(list_array.offsets.to_numpy())
    matrix = np.zeros((len(list_array), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :width]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products for all pairs of rows, clamped to +/- ``OVERFLOW``.

    Doubles are exact if no sum can exceed 2**53. The few other pairs fall back to Python integers.
    """
    left_l1 = np.abs(left).sum(axis=1)
    right_max = np.abs(right).max(axis=1, initial=0)
    if left_l1.max(initial=0) * right_max.max(initial=0) < _MAX_EXACT_FLOAT_INT:
        return (left @ right.T).astype(np.int64)
    needs_bigint = np.outer(left_l1, right_max) >= _MAX_EXACT_FLOAT_INT
    scores = np.where(needs_bigint, 0, left @ right.T).astype(np.int64)
    for row, column in zip(*np.nonzero(needs_bigint)):
        scores[row, column] = _saturating_dot_product(left[row], right[column])
    return scores


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Like :func:`inner_products`, but only for the row pairs in ``left_idx`` and ``right_idx``."""
    needs_bigint = (
        np.abs(left).sum(axis=1)[left_idx] * np.abs(right).max(axis=1)[right_idx]
        >= _MAX_EXACT_FLOAT_INT
    )
    scores = np.zeros(len(left_idx), np.int64)
    for batch in np.array_split(
        np.flatnonzero(~needs_bigint), len(left_idx) // _PAIR_BATCH_SIZE + 1
    ):
        scores[batch] = np.einsum(
            "ij,ij->i", left[left_idx[batch]], right[right_idx[batch]]
        )
    for pair in np.flatnonzero(needs_bigint):
        scores[pair] = _saturating_dot_product(
            left[left_idx[pair]], right[right_idx[pair]]
        )
    return scores


def search_in_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    search: Callable[[pa.Table, Iterator[pa.Table]], Iterable[pa.RecordBatch]],
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
    shard_rows: int,
    block_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Search a materialized ``corpus``, broadcasting ``queries`` in blocks of about ``block_bytes``.

    The corpus is never shuffled. In each task, ``search`` receives a block and the partition's rows
    in shards, and yields batches matching ``schema``. ``merge`` reduces a block's output from all
    tasks, and its result is materialized, so losing an executor only recomputes part of one block.
    The first column of ``queries`` must be a unique id, which is hashed to assign blocks evenly.
    """
    spark = corpus.sparkSession
    id_column = queries.columns[0]
    total_bytes = queries.selectExpr(
        "coalesce(sum(8L * size(vector) + 128), 0)"
    ).first()[0]
    num_blocks = total_bytes // block_bytes + 1
    if num_blocks > 1:
        bucketed = queries.withColumn(
            "block", F.pmod(F.xxhash64(id_column), F.lit(num_blocks))
        )
        partitioned = store(
            bucketed.repartitionByRange("block").sortWithinPartitions("block"), "blocks"
        )
    results = []
    for block_id in range(num_blocks):
        block = partitioned.filter(f"block = {block_id}") if num_blocks > 1 else queries
        broadcast_block = spark.sparkContext.broadcast(block.toArrow())
        search_fn = partial(
            _search_partition,
            block=broadcast_block,
            search=search,
            shard_rows=shard_rows,
        )
        results.append(store(merge(corpus.mapInArrow(search_fn, schema)), "found"))
        broadcast_block.destroy()
    return union_by_name(results)


def _saturating_dot_product(left: np.ndarray, right: np.ndarray) -> int:
    return max(
        -OVERFLOW, min(sum(int(a) * int(b) for a, b in zip(left, right)), OVERFLOW)
    )


def _search_partition(
    batches, block, search: Callable, shard_rows: int
) -> Iterator[pa.RecordBatch]:
    if len(block.value):
        yield from search(block.value, _iter_shards(batches, shard_rows))
    release_memory()


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_rows: int
) -> Iterator[pa.Table]:
    """Yield tables of ``shard_rows`` rows, each sorted by id. The last may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= shard_rows:
            yield buffer.slice(0, shard_rows).sort_by("vec_id")
            buffer = buffer.slice(shard_rows)
    if buffer:
        yield buffer.sort_by("vec_id")
