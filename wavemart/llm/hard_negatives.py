"""Hard negative mining: find rows with a different label that score almost as high as a positive.

Each row is stored once with its cell in an inverted multi-index. Anchors are searched against the
stored rows in blocks, first for their positives and then for the negatives within each positive's
score window. The codebooks are fitted on a sample, but they only affect how much is pruned: the
result always matches a brute-force comparison of every anchor with every row.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.llm.multi_index import (
    NO_SCORE,
    InvertedLists,
    WindowedTopK,
    fit_codebooks,
    split_subvectors,
    nearest_centroids,
)
from wavemart.llm.tables import MAX_BROADCAST_BYTES, store
from wavemart.llm.vectors import (
    OVERFLOW,
    as_matrix,
    checked_score,
    quantize,
    search_in_blocks,
)
from wavemart.sources import files
from wavemart.sources.layers import read_table, write_table

NUM_CENTROIDS = 16
SAMPLE_ROWS = 4096
SHARD_ROWS = 65_536

_CODE_COLUMNS = ("first_code", "second_code")
_INDEX_SCHEMA = (
    "vec_id bigint, vector array<double>, label string, first_code int, second_code int"
)
_CANDIDATE_SCHEMA = "anchor_id bigint, window bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class MultiIndex:
    """Indexed ``rows`` (``vec_id``, ``vector``, ``label``, two codes) and their codebooks."""

    rows: DataFrame
    codebooks: Sequence[np.ndarray]
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = files.read_receipt(spark, path)
        if metadata is None:
            raise FileNotFoundError(f"{path} holds no finished multi-index")
        codebooks = [
            np.array(centroids, np.float64) for centroids in metadata["codebooks"]
        ]
        return cls(read_table(spark, path, _INDEX_SCHEMA), codebooks, metadata["scale"])

    def save(self, path: str) -> None:
        """Write the index to a new directory, marking it complete only after all data is written."""
        spark = self.rows.sparkSession
        if files.exists(spark, path):
            raise FileExistsError(
                f"{path} exists; each state of the index needs its own folder"
            )
        write_table(self.rows, path)
        codebooks = [centroids.tolist() for centroids in self.codebooks]
        files.write_receipt(spark, path, {"scale": self.scale, "codebooks": codebooks})

    def update(self, embeddings: DataFrame) -> Self:
        """Return a new index with ``embeddings`` upserted. Ids with only invalid rows are deleted.

        The codebooks are not refitted. Searches compute their radii from the actual rows, so they
        stay exact however far new rows are from the centroids. A vector that exceeds the index
        dimension raises ``ValueError``.
        """
        rows = _quantise_valid_rows(embeddings, self.scale)
        dim = _get_vector_dim(self.codebooks)
        if not rows.filter(f"size(vector) > {dim}").isEmpty():
            raise ValueError(
                f"The index holds vectors of up to {dim} components; build it anew"
            )
        incoming_ids = embeddings.selectExpr("BIGINT(vec_id) AS vec_id").distinct()
        unchanged = self.rows.join(incoming_ids, "vec_id", "left_anti")
        updated = unchanged.unionByName(_with_centroid_codes(rows, self.codebooks))
        return replace(self, rows=store(updated, "multi-index"))


def build_index(
    embeddings: DataFrame,
    scale: int = 256,
    centroids: int = NUM_CENTROIDS,
    sample_rows: int = SAMPLE_ROWS,
) -> MultiIndex:
    """Index each valid row's ``vec_id``, ``label`` and ``embedding``, quantised as floor(scale * x).

    Rows with a null id, label, vector or component, or a non-finite component, are dropped.
    Duplicate ids are resolved by the largest vector, then the largest label as a string. Shorter
    vectors are treated as zero-padded. Each of the two subspaces has up to ``centroids`` centroids,
    fitted on at most ``sample_rows`` rows sampled by a hash of the id.
    """
    rows = _quantise_valid_rows(embeddings, scale)
    count, dim = rows.selectExpr("count(*)", "greatest(max(size(vector)), 2)").first()
    sample_df = rows.filter(f"pmod(xxhash64(vec_id), {max(count, 1)}) < {sample_rows}")
    sample = as_matrix(
        sample_df.orderBy("vec_id").limit(sample_rows).toArrow()["vector"], dim
    )
    codebooks = fit_codebooks(sample if len(sample) else np.zeros((1, dim)), centroids)
    return MultiIndex(
        store(_with_centroid_codes(rows, codebooks), "multi-index"), codebooks, scale
    )


def mine_hard_negatives(
    index: MultiIndex,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    shard_rows: int = SHARD_ROWS,
    block_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return (anchor, positive, negative) triplets for ``anchors``, any subset of the index's rows.

    An anchor's positives are the top-scoring other rows with the same label. For each positive, the
    negatives are the top-scoring rows with a different label whose score falls in the inclusive
    ``percent`` range of the positive's score. The upper bound excludes rows that are probably
    mislabelled. Scores are integer inner products, with ties broken by the smaller id. The output
    columns are ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    An anchor or positive with no match produces no rows, as does an empty index. A positive score
    that overflows 64 bits raises an error.
    """
    if min(positives, negatives) < 1 or not 0 <= percent[0] <= percent[1] <= 100:
        raise ValueError(
            "Ask for at least one row of each kind, within 0 to 100 per cent"
        )
    anchors = anchors.selectExpr("vec_id AS anchor_id", "label", "vector")

    def search_top_k(
        queries: DataFrame, k: int, bounds: Callable, same_label: bool
    ) -> DataFrame:
        task = partial(
            _search_shards,
            codebooks=index.codebooks,
            k=k,
            bounds=bounds,
            same_label=same_label,
        )
        merge = partial(_keep_top_k, k=k)
        return search_in_blocks(
            queries, index.rows, task, _CANDIDATE_SCHEMA, merge, shard_rows, block_bytes
        )

    positives_df = search_top_k(
        anchors, positives, _full_score_bounds, same_label=True
    ).selectExpr(
        "anchor_id",
        "rank - 1 AS window",
        "vec_id AS positive_id",
        f"{checked_score('score')} AS positive_score",
    )
    scores_expr = "sort_array(collect_list(struct(window, positive_score))).positive_score AS scores"
    scored_anchors = anchors.join(
        positives_df.groupBy("anchor_id").agg(F.expr(scores_expr)), "anchor_id"
    )
    negative_bounds = partial(
        _relative_score_bounds, windows=positives, percent=percent
    )
    negatives_df = search_top_k(
        store(scored_anchors, "anchors"), negatives, negative_bounds, same_label=False
    )
    return negatives_df.join(positives_df, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_valid_rows(embeddings: DataFrame, scale: int) -> DataFrame:
    labelled = embeddings.filter("label IS NOT NULL")
    projected = labelled.selectExpr("vec_id", "embedding", "STRING(label) AS label")
    return quantize(projected, scale, keep=["label"])


def _with_centroid_codes(rows: DataFrame, codebooks: Sequence[np.ndarray]) -> DataFrame:
    return rows.mapInArrow(partial(_assign_cells, codebooks=codebooks), _INDEX_SCHEMA)


def _keep_top_k(entries: DataFrame, k: int) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY anchor_id, window ORDER BY score DESC, vec_id) AS rank"
    return entries.selectExpr("*", rank).filter(f"rank <= {k}")


def _get_vector_dim(codebooks: Sequence[np.ndarray]) -> int:
    return sum(codebook.shape[1] for codebook in codebooks)


def _assign_cells(
    batches: Iterable[pa.RecordBatch], codebooks: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = as_matrix(
            pa.chunked_array([batch["vector"]]), _get_vector_dim(codebooks)
        )
        for name, subvectors, codebook in zip(
            _CODE_COLUMNS, split_subvectors(vectors), codebooks
        ):
            codes = nearest_centroids(subvectors, codebook)
            batch = batch.append_column(name, pa.array(codes, pa.int32()))
        yield batch


def _full_score_bounds(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    high = np.full((len(anchors), 1), OVERFLOW)
    return -high, high


def _relative_score_bounds(
    anchors: pa.Table, windows: int, percent: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score window for each positive. Missing positives get an empty window."""
    low = np.ones((len(anchors), windows), np.int64)
    high = np.zeros_like(low)
    for anchor_idx, scores in enumerate(anchors["scores"].to_pylist()):
        low[anchor_idx, : len(scores)] = [
            -(-percent[0] * score // 100) for score in scores
        ]
        high[anchor_idx, : len(scores)] = [
            percent[1] * score // 100 for score in scores
        ]
    return low, high


def _search_shards(
    anchors: pa.Table,
    shards: Iterator[pa.Table],
    codebooks: Sequence[np.ndarray],
    k: int,
    bounds: Callable,
    same_label: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield one task's top-k rows per window. Earlier shards' results help prune later shards."""
    dim = _get_vector_dim(codebooks)
    top_k = WindowedTopK(*bounds(anchors), k)
    queries = as_matrix(anchors["vector"], dim)
    anchor_ids = anchors["anchor_id"].to_numpy()
    unique_labels = pc.unique(anchors["label"])
    anchor_labels = pc.index_in(anchors["label"], unique_labels).to_numpy()

    def search_shard(shard: pa.Table) -> None:
        ids = shard["vec_id"].to_numpy()
        codes = [shard[name].to_numpy() for name in _CODE_COLUMNS]
        labels = pc.index_in(shard["label"], unique_labels).fill_null(-1).to_numpy()

        def is_eligible(anchor_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
            labels_match = anchor_labels[anchor_idx, None] == labels[row_idx]
            return (labels_match == same_label) & (
                anchor_ids[anchor_idx, None] != ids[row_idx]
            )

        inverted_lists = InvertedLists(
            codebooks, codes, as_matrix(shard["vector"], dim), ids
        )
        inverted_lists.search(queries, top_k, is_eligible)

    for shard in shards:
        search_shard(shard)
    hit_idx = np.nonzero(top_k.scores != NO_SCORE)
    yield pa.record_batch(
        {
            "anchor_id": anchor_ids[hit_idx[0]],
            "window": hit_idx[1],
            "vec_id": top_k.ids[hit_idx],
            "score": top_k.scores[hit_idx],
        }
    )
