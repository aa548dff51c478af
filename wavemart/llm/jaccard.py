"""Exact Jaccard self-join of documents on their sets of word n-grams (shingles).

Bitmap signatures saturate when many unrelated sets are ORed together, so a single tree over the
corpus would prune almost nothing. The corpus is therefore first split into blocks by lossless
prefix filtering: with shingles in one global order, rarest first, two similar sets must share a
shingle in their prefixes. Signature trees are built per block, and a dual-tree traversal finds and
verifies the similar pairs.

A positional filter also applies. Shingles before two sets' first common shingle reduce their
similarity, so it must appear early in at least one of them. This avoids comparing pages that share
a template but fall just below the threshold.

A text's set contains its distinct n-grams of ``words`` words, with A-Z lower-cased. A text with
fewer words has one shingle; a null text or one without words has none and matches nothing.
Shingles are compared by their length and a 54-bit hash.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wavemart.llm.batches import to_list_array, split_batches, hash_words, hash_ngrams
from wavemart.llm.signature_tree import UnionFind, TokenSet, links_across, links_among
from wavemart.llm.tables import (
    DOC_ID,
    ROW_KEY,
    ROW_KEY_TYPE,
    TEXT_BYTES,
    broadcast_if_small,
    limit_arrow_batch_size,
    store,
)
from wavemart.operators.components import connected_components

# Blocks are split into parts of about this many shingles, counting a fixed overhead per document.
SHINGLES_PER_PART = 128_000
DOCUMENT_OVERHEAD = 256

# Number of hash buckets used to estimate shingle frequency. Affects performance only.
FREQUENCY_BUCKETS = 1 << 21

# Prefixes are extended by one token per this many required tokens.
EXTRA_PREFIX_TOKENS = 4

_OUTPUT_BATCH_ROWS = 10_000


def near_duplicate_components(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    part_shingles: int = SHINGLES_PER_PART,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Two documents share an edge when their Jaccard similarity is at least ``percent`` per cent, and
    ``component_id`` is the smallest id in the connected component. Duplicate rows are preserved.
    Rows that share an id are each matched on their own text. A row with a null id matches nothing
    and has a null component. Empty input gives empty output.
    """
    return _compute_components(docs, words, percent, part_shingles).drop("row_key")


def keep_one_per_component(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Remove near-duplicates, keeping each component's smallest id and all rows with a null id.

    Rows with the same id and text are deduplicated. Different texts under one id are evaluated
    independently, so a text is never dropped just because another text with its id is a duplicate.
    """
    components = _compute_components(docs, words, percent, SHINGLES_PER_PART)
    duplicate_keys = store(
        components.filter("doc_id <> component_id").select("row_key"), "copies"
    )
    keyed_docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        "struct(*) AS row", ROW_KEY
    )
    # Duplicates are combined map-side, and the join reuses the partitioning of that shuffle.
    deduplicated = keyed_docs.dropDuplicates(["row_key"]).join(
        duplicate_keys, "row_key", "left_anti"
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def find_similar_pairs(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    part_shingles: int = SHINGLES_PER_PART,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The first DataFrame has ``left_id`` < ``right_id``, ``n_shared`` and ``n_union``, where a set is
    identified by its smallest document id. The second maps ``doc_id`` to that ``set_id``. There is
    one row per pair, so prefer ``near_duplicate_components`` for large near-duplicate clusters.
    """
    sets, distinct_sets, members = _build_blocks(docs, words, percent, part_shingles)
    labelled = members.selectExpr("*", "doc_id AS label", "parts AS probe_parts")
    edges = _traversed(
        _cells(labelled, labelled), partial(_find_all_edges, percent=percent), words, 4
    )
    pairs = edges.toDF("left_id", "right_id", "n_shared", "n_union").distinct()
    set_ids = distinct_sets.selectExpr("fingerprint", "doc_id AS set_id")
    membership = sets.filter("doc_id IS NOT NULL").join(set_ids, "fingerprint")
    return pairs, membership.select("doc_id", "set_id")


def build_shingle_sets(
    texts: Sequence[bytes], words: int, frequency: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's distinct shingles as a sorted array of tokens.

    A token's high bits encode its frequency class and then its length, longest first, so the
    shingles least likely to occur elsewhere sort first.
    """
    hashed_words = hash_words([text.lower() for text in texts])
    offsets = np.concatenate([[0], np.cumsum(hashed_words.lengths)])

    def encode_ngrams(start: int, end: int, width: int) -> np.ndarray:
        hashes = (hash_ngrams(hashed_words.hashes[start:end], width) >> 10).astype(
            np.int64
        )
        lengths = (
            offsets[start + width : end + 1] - offsets[start : start + len(hashes)]
        )
        tokens = hashes | (63 - np.minimum(lengths, 63)) << 54
        if frequency is None:
            return tokens
        return (
            tokens | frequency[hashes & (FREQUENCY_BUCKETS - 1)].astype(np.int64) << 60
        )

    all_tokens = encode_ngrams(0, len(hashed_words.hashes), words)
    sets = []
    for start, end in pairwise(hashed_words.bounds.tolist()):
        if end - start >= words:
            ordered = np.sort(all_tokens[start : end - words + 1])
            sets.append(ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])])
        else:
            sets.append(
                encode_ngrams(start, end, end - start)
                if end > start
                else all_tokens[:0]
            )
    return sets


def _compute_components(
    docs: DataFrame, words: int, percent: int, part_shingles: int
) -> DataFrame:
    """Compute the result of ``near_duplicate_components``, plus each row's ``row_key``."""
    sets, distinct_sets, members = _build_blocks(docs, words, percent, part_shingles)
    edges = store(_find_edges_within_parts(members, words, percent), "links")
    components = store(connected_components(edges), "components")
    split_members = members.filter("parts > 1")
    if not split_members.isEmpty():
        components = _merge_components_across_parts(
            split_members, components, words, percent, part_shingles
        )
    joined = distinct_sets.join(
        components, distinct_sets.doc_id == components.node, "left"
    )
    set_components = joined.selectExpr(
        "fingerprint", "coalesce(component, doc_id) AS component"
    )
    return sets.join(
        store(set_components, "classes"), "fingerprint", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "IF(doc_id IS NULL, NULL, coalesce(component, doc_id)) AS component_id",
        "row_key",
    )


def _build_blocks(
    docs: DataFrame, words: int, percent: int, part_shingles: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's shingle set, the distinct sets, and each block's members with their text.

    A set is identified by ``member``, a hash of its first row's id and text, so many texts under
    one id do not cause skew. Sets of similar size that share a prefix token are assigned to the
    block of their smallest ``member``. Near-duplicates share many prefix tokens but are still
    compared in only one or a few blocks.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity is 1 to 100 per cent"
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.selectExpr(DOC_ID, ROW_KEY, TEXT_BYTES)
    frequency = docs.sparkSession.sparkContext.broadcast(
        _estimate_frequency_classes(texts, words)
    )
    signature_fn = partial(
        _compute_set_signatures, words=words, percent=percent, frequency=frequency
    )
    schema = (
        f"doc_id bigint, row_key {ROW_KEY_TYPE}, size bigint, fingerprint binary, "
        "prefix array<bigint>"
    )
    sets = store(texts.mapInArrow(signature_fn, schema), "sets")

    grouped_sets = sets.filter("size > 0 AND doc_id IS NOT NULL").groupBy(
        "fingerprint", "size"
    )
    agg_exprs = (
        "min(doc_id) AS doc_id",
        "xxhash64(min(row_key)) AS member",
        "first(prefix) AS prefix",
    )
    distinct_sets = store(grouped_sets.agg(*map(F.expr, agg_exprs)), "classes")
    postings = _build_candidate_postings(distinct_sets, percent)
    token_blocks = postings.groupBy("token", "band").agg(
        F.expr("min(member) AS block"),
        F.expr("count(*) > 1 AND bool_or(is_early) AS can_link"),
    )
    block_postings = postings.join(
        store(token_blocks.filter("can_link"), "leaders"), ["token", "band"]
    )
    is_early = F.expr("bool_or(is_early) AS is_early")
    assignments = store(
        block_postings.groupBy("block", "member", "size").agg(is_early), "placed"
    )
    part_counts = store(
        assignments.groupBy("block").agg(_num_parts_expr(part_shingles, "parts")),
        "blocks",
    )
    # Materialise each text once, even if its row is duplicated or it belongs to several blocks.
    member_ids = broadcast_if_small(
        store(assignments.select("member").distinct(), "wanted")
    )
    keyed_texts = texts.filter("doc_id IS NOT NULL").withColumn(
        "member", F.xxhash64("row_key")
    )
    unique_texts = keyed_texts.join(member_ids, "member", "left_semi").dropDuplicates(
        ["row_key"]
    )
    member_texts = store(unique_texts.drop("row_key"), "texts")
    members = store(assignments.join(part_counts, "block"), "members").join(
        member_texts, "member"
    )
    return sets.drop("prefix"), distinct_sets.drop("prefix"), members


def _build_candidate_postings(distinct_sets: DataFrame, percent: int) -> DataFrame:
    """Return postings for prefix tokens that could yield a match, each in two adjacent size bands.

    Prefixes are longer than needed to guarantee one common token. Similar sets must then share
    correspondingly more tokens, which filters out most documents that only share boilerplate.
    """
    postings = distinct_sets.selectExpr(
        "member", "size", "posexplode(prefix) AS (place, token)"
    )
    shared_tokens = store(
        postings.groupBy("token").count().filter("count > 1").drop("count"), "shared"
    )
    shared_postings = postings.join(shared_tokens, "token").selectExpr(
        "*",
        "count(*) OVER (PARTITION BY member) AS n",
        f"size * {percent} DIV 100 AS partner",
    )
    extra_tokens = f"partner * {100 - percent} DIV {100 * EXTRA_PREFIX_TOKENS}"
    min_overlap = f"least(partner * {percent} DIV 100, 1 + {extra_tokens})"
    candidates = shared_postings.filter(
        f"n >= {min_overlap} AND place <= size * {100 - percent} DIV 100"
    )
    band = f"floor(ln(size) / {math.log(100 / percent) + 1e-6}D)"
    bands = f"explode(array({band}, {band} + 1)) AS band"
    is_early = f"(size - place) * {100 - percent} >= {2 * percent}L * place AS is_early"
    return store(
        candidates.selectExpr("member", "size", "token", is_early, bands), "postings"
    )


def _num_parts_expr(part_shingles: int, name: str):
    return F.expr(
        f"CAST(ceil(sum(size + {DOCUMENT_OVERHEAD}) / {part_shingles}) AS INT) AS {name}"
    )


def _estimate_frequency_classes(texts: DataFrame, words: int) -> np.ndarray:
    """Estimate a frequency class from 0 (rare) to 7 (very common) for each hash bucket."""
    bucket_counts = texts.mapInArrow(
        partial(_find_frequent_buckets, words=words), "cell int, n bigint"
    )
    bucket_classes = bucket_counts.groupBy("cell").agg(
        F.expr("least(7, ceil(log(8, sum(n)))) AS class")
    )
    buckets = bucket_classes.toArrow()
    classes = np.zeros(FREQUENCY_BUCKETS, np.uint8)
    classes[buckets["cell"].to_numpy()] = buckets["class"].to_numpy()
    return classes


def _find_frequent_buckets(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the hash buckets whose count in this partition is far higher than expected by chance."""
    counts = np.zeros(FREQUENCY_BUCKETS, np.int64)
    for batch in split_batches(batches):
        tokens = np.concatenate(build_shingle_sets(batch["text"].to_pylist(), words))
        np.add.at(counts, tokens & (FREQUENCY_BUCKETS - 1), 1)
    mean = counts.mean()
    buckets = np.flatnonzero(counts > mean + 5 * np.sqrt(mean) + 2)
    yield pa.record_batch({"cell": buckets.astype(np.int32), "n": counts[buckets]})


def _compute_set_signatures(
    batches, words: int, percent: int, frequency
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = build_shingle_sets(batch["text"].to_pylist(), words, frequency.value)
        # A similar set is missing at most n of these tokens, so it shares one of the first n + 1.
        max_missing = [len(tokens) * (100 - percent) // 100 for tokens in sets]
        prefixes = [
            tokens[: n + 1 + n // EXTRA_PREFIX_TOKENS]
            for tokens, n in zip(sets, max_missing)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "size": pa.array(map(len, sets), pa.int64()),
                "fingerprint": pa.array(
                    [xxh3_128_digest(tokens) for tokens in sets], pa.binary()
                ),
                "prefix": to_list_array(prefixes, np.int64),
            }
        )


def _find_edges_within_parts(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Return spanning edges that connect the similar sets within each part of each block.

    Each set in a large block is hashed to two parts. The overlap connects a large near-duplicate
    cluster without any comparisons across parts.
    """
    parts = "array_distinct(array(pmod(xxhash64(member), parts), pmod(xxhash64(member, 1), parts)))"
    cells = members.selectExpr(
        "block",
        f"explode({parts}) AS cell",
        "doc_id AS label",
        "FALSE AS is_probe",
        "text",
    )
    find_edges = partial(_spanning_edges, links=links_among, percent=percent)
    return _traversed(cells, find_edges, words, 2).toDF("a", "b")


def _merge_components_across_parts(
    members: DataFrame,
    components: DataFrame,
    words: int,
    percent: int,
    part_shingles: int,
) -> DataFrame:
    """Merge the components that are connected by edges between the parts of large blocks.

    Sets in a block's largest component need not be compared with each other. Every other set probes
    all sets in the block if it has ``is_early``, and only the ``is_early`` sets otherwise.
    """
    joined = members.join(components, members.doc_id == components.node, "left")
    labelled = store(
        joined.withColumn("label", F.coalesce("component", "doc_id")).drop(
            "node", "component"
        ),
        "labelled",
    )
    component_sizes = labelled.groupBy("block", "label").count().groupBy("block")
    largest = store(
        component_sizes.agg(F.expr("max(struct(count, label)).label AS label")), "main"
    )
    remaining = store(labelled.join(largest, ["block", "label"], "left_anti"), "strays")

    def build_join_grid(probes: DataFrame, targets: DataFrame) -> DataFrame:
        probe_parts = probes.groupBy("block").agg(
            _num_parts_expr(part_shingles, "probe_parts")
        )
        target_parts = targets.groupBy("block").agg(
            _num_parts_expr(part_shingles, "parts")
        )
        grid_sizes = store(probe_parts.join(target_parts, "block"), "grids")
        return _cells(
            *(
                side.drop("parts").join(grid_sizes, "block")
                for side in (probes, targets)
            )
        )

    late_cells = build_join_grid(
        remaining.filter("NOT is_early"), labelled.filter("is_early")
    )
    early_cells = build_join_grid(remaining.filter("is_early"), labelled)
    cells = early_cells.union(late_cells.withColumn("cell", F.expr("~cell")))
    find_edges = partial(_spanning_edges, links=links_across, percent=percent)
    cross_edges = store(_traversed(cells, find_edges, words, 2), "bridges")
    if cross_edges.isEmpty():
        return components
    return store(
        connected_components(components.union(cross_edges).toDF("a", "b")), "components"
    )


def _cells(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Replicate rows into a grid with one cell per (probe part, target part) pair of each block."""
    row_offset = "pmod(xxhash64(member), probe_parts) * parts"
    column = "pmod(xxhash64(member), parts)"
    row_cells = f"sequence({row_offset}, {row_offset} + parts - 1)"
    column_cells = f"sequence({column}, 1L * probe_parts * parts - 1, parts)"
    probe_rows = probes.selectExpr(
        "*", f"explode({row_cells}) AS cell", "TRUE AS is_probe"
    )
    target_rows = targets.selectExpr(
        "*", f"explode({column_cells}) AS cell", "FALSE AS is_probe"
    )
    return probe_rows.unionByName(target_rows).select(
        "block", "cell", "label", "is_probe", "text"
    )


def _traversed(cells: DataFrame, visit: Callable, words: int, width: int) -> DataFrame:
    """Apply ``visit`` to each cell's members and return its rows as ``width`` bigint columns."""
    names = [f"c{i}" for i in range(width)]

    def iter_members(batches):
        for batch in split_batches(batches):
            block, cell, label, is_probe, text = (
                column.to_pylist() for column in batch.columns
            )
            sets = build_shingle_sets(text, words)
            yield from zip(zip(block, cell), map(TokenSet, label, sets, is_probe))

    def visit_cells(batches):
        groups = groupby(iter_members(batches), key=lambda entry: entry[0])
        rows = (
            row for _, group in groups for row in visit([member for _, member in group])
        )
        for chunk in batched(rows, _OUTPUT_BATCH_ROWS):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*chunk)], names
            )

    partitioned = cells.repartition("block", "cell").sortWithinPartitions(
        "block", "cell"
    )
    return partitioned.mapInArrow(
        visit_cells, ", ".join(f"{name} bigint" for name in names)
    )


def _spanning_edges(
    members: list[TokenSet], links: Callable, percent: int
) -> list[tuple]:
    union_find = UnionFind()
    nodes = {
        label for edge in links(members, percent, union_find) for label in edge[:2]
    }
    return [
        (label, union_find.root(label))
        for label in nodes
        if union_find.root(label) != label
    ]


def _find_all_edges(members: list[TokenSet], percent: int) -> Iterator[tuple]:
    return (edge for edge in links_across(members, percent, None) if edge[0] < edge[1])
