"""Exact substring deduplication of a corpus using partitioned suffix arrays.

A window is the substring of ``length`` bytes at a given position. Finding duplicate windows only
requires sorting suffixes that could share a prefix, so the suffix array is built in independent
partitions:

1. Each window selects an anchor (a minimizer) based only on its own bytes, so identical windows
   select identical anchors. Consecutive windows with the same anchor form a chunk.
2. Chunks with a unique anchor cannot contain duplicates and are filtered out.
3. The remaining chunks are shuffled by anchor. Identical chunks are shuffled once and marked as
   duplicates in full. Skewed anchors are split on longer keys until every group fits in a task.
4. Each partition sorts its suffixes with the difference cover (DC3) algorithm and compares the
   first ``length`` bytes of adjacent suffixes.

The same steps find duplicate word sequences in texts encoded with one symbol per word.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wavemart.llm.batches import (
    sliding_uint64_view,
    to_list_array,
    concat_ranges,
    split_batches,
    hash_words,
)
from wavemart.llm.suffix_array import find_repeated_starts
from wavemart.llm.tables import DOC_ID, ROW_KEY, ROW_KEY_TYPE, TEXT_BYTES, store

MAX_GROUP_BYTES = 256 * 1024
SORT_BYTES = 64 * 1024
SPLIT_FACTOR = 8

_CHUNK_KEY = ["anchor", "digest"]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTES = 4


class _WindowSpec(NamedTuple):
    """A sliding window of ``length`` bytes over a text with ``step`` bytes per symbol."""

    length: int
    step: int = 1

    @property
    def anchor_length(self) -> int:
        """Anchor size in bytes: long enough to rarely match by chance, yet shared by many windows."""
        return max(1, self.length // self.step // 4) * self.step

    @property
    def anchor_places(self) -> int:
        return (self.length - self.anchor_length) // self.step + 1

    def starts(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return all window start positions for strings with the given ``offsets`` and ``sizes``."""
        counts = np.maximum((sizes - self.length) // self.step + 1, 0)
        return concat_ranges(offsets // self.step, counts) * self.step


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 400, max_group_bytes: int = MAX_GROUP_BYTES
) -> DataFrame:
    """Remove all occurrences of every substring of ``length`` bytes that appears more than once.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges (``start`` and exclusive
    ``end``) and the ``kept`` bytes for each row. Removal may split a multi-byte character. Texts
    are UTF-8, and null is treated as empty. Matches may overlap or occur within one document, but
    never cross document boundaries. Each row is a separate document regardless of its ID, so
    duplicate rows match each other. Empty input produces empty output.
    """
    if length < 1:
        raise ValueError("A repeated string needs at least one byte")
    texts = docs.selectExpr(DOC_ID, ROW_KEY, TEXT_BYTES)
    spans = _find_duplicate_spans(
        texts.drop("doc_id"), _WindowSpec(length), max_group_bytes
    )
    texts_with_spans = texts.join(spans, "row_key", "left").selectExpr(
        "doc_id", "text", "spans.low AS lows", "spans.high AS highs"
    )
    bounds_schema = "lows array<bigint>, highs array<bigint>"
    cleaned = texts_with_spans.mapInArrow(
        _remove_spans, f"doc_id bigint, n_bytes bigint, {bounds_schema}, kept binary"
    )
    removed_expr = "zip_with(lows, highs, (low, high) -> struct(low AS start, high AS end)) AS removed"
    return cleaned.selectExpr("doc_id", "n_bytes", removed_expr, "kept")


def count_duplicate_passage_words(
    docs: DataFrame, words: int = 50, max_group_bytes: int = MAX_GROUP_BYTES
) -> DataFrame:
    """Count the words in each document covered by a duplicated sequence of ``words`` words.

    This ignores spacing and catches passages of short words that a byte threshold would miss.
    Returns one row per ``doc_id`` with any such word, with ``n_passage_words`` summed over its
    distinct texts. Words are compared by 32-bit hash. Matching otherwise follows
    :func:`remove_duplicate_substrings`.
    """
    if words < 1:
        raise ValueError("A passage needs at least one word")
    texts = docs.selectExpr(ROW_KEY, TEXT_BYTES)
    encoded = texts.mapInArrow(_encode_words, f"row_key {ROW_KEY_TYPE}, text binary")
    spans = _find_duplicate_spans(
        encoded, _WindowSpec(_WORD_BYTES * words, _WORD_BYTES), max_group_bytes
    )
    added_bytes_expr = "greatest(0, span.high - greatest(span.low, seen.reach))"
    covered_bytes_expr = (
        "aggregate(sort_array(spans), struct(0 AS reach, 0 AS size), (seen, span) -> "
        f"struct(greatest(seen.reach, span.high) AS reach, seen.size + {added_bytes_expr} AS size)).size"
    )
    # Row keys encode a null ID as 0, so join back to recover the original IDs.
    spans_with_ids = spans.join(docs.selectExpr(DOC_ID, ROW_KEY).distinct(), "row_key")
    word_count = F.expr(
        f"sum({covered_bytes_expr}) DIV {_WORD_BYTES} AS n_passage_words"
    )
    return spans_with_ids.groupBy("doc_id").agg(word_count)


def _find_duplicate_spans(
    texts: DataFrame, window: _WindowSpec, max_group_bytes: int
) -> DataFrame:
    """Return the possibly overlapping ``spans`` that cover each ``row_key``'s duplicate windows."""
    schema = f"row_key {ROW_KEY_TYPE}, anchor bigint, digest bigint, start int, size int, lead int"
    chunks = store(
        texts.mapInArrow(partial(_split_into_chunks, window=window), schema), "pieces"
    )
    shared_anchors = store(
        chunks.groupBy("anchor").count().filter("count > 1").drop("count"), "anchors"
    )
    candidates = store(chunks.join(shared_anchors, "anchor"), "candidates")

    distinct_chunks = _attach_chunk_bytes(candidates, texts)
    ranges = _find_duplicate_ranges(
        distinct_chunks, window, window.anchor_places, max_group_bytes
    )
    ranges_by_row = candidates.join(store(ranges, "runs"), _CHUNK_KEY).groupBy(
        "row_key"
    )
    span_expr = "struct(start + low AS low, start + high AS high)"
    return store(
        ranges_by_row.agg(F.expr(f"collect_set({span_expr}) AS spans")), "spans"
    )


def _encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = hash_words(batch["text"].to_pylist())
        symbols = words.hashes.astype(f"u{_WORD_BYTES}")
        encoded = [
            symbols[start:end].tobytes()
            for start, end in pairwise(words.bounds.tolist())
        ]
        yield pa.record_batch(
            {"row_key": batch["row_key"], "text": pa.array(encoded, pa.binary())}
        )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], window: _WindowSpec
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's position, anchor hash, content hash and anchor offset (``lead``)."""
    length, step = window
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        sizes = np.array([len(text) for text in texts])
        offsets = np.cumsum(sizes) - sizes
        starts = window.starts(offsets, sizes)
        if not len(starts):
            continue
        data = b"".join([*texts, bytes(7)])
        anchors = _compute_minimizers(data, window)[starts // step] * step
        first_windows = np.flatnonzero(np.diff(anchors, prepend=-1))
        lengths = (np.diff(first_windows, append=len(starts)) - 1) * step + length
        starts = starts[first_windows]
        anchors = anchors[first_windows]
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(row_indices),
                "anchor": _hash_chunks(data, anchors, anchors + window.anchor_length),
                "digest": _hash_chunks(data, starts, starts + lengths),
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "size": lengths.astype(np.int32),
                "lead": (anchors - starts).astype(np.int32),
            }
        )


def _compute_minimizers(data: bytes, window: _WindowSpec) -> np.ndarray:
    """Return the position of each window's leftmost anchor with the lowest prefix hash."""
    unused_bits = 8 * max(0, 8 - window.anchor_length)
    num_candidates = window.anchor_places
    prefixes = sliding_uint64_view(data)[:: window.step] << np.uint64(unused_bits)
    minimizers = ((prefixes ^ (prefixes >> 29)) * _HASH_MULTIPLIER) >> 32 << 32
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return (minimizers & 0xFFFFFFFF).astype(np.int64)


def _hash_chunks(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = [
        xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _attach_chunk_bytes(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct chunk, with its occurrence count (``copies``) and ``bytes``."""
    chunk_counts = candidates.groupBy(*_CHUNK_KEY, "size", "lead").agg(
        F.expr("count(*) AS copies"), F.expr("min(struct(row_key, start)) AS place")
    )
    chunks_by_row = chunk_counts.groupBy("place.row_key").agg(
        F.expr(
            "collect_list(struct(anchor, digest, copies, lead, place.start, size)) AS wanted"
        )
    )
    # Deduplicate so that identical rows do not emit the same chunks twice.
    sources = texts.join(store(chunks_by_row, "wanted"), "row_key").dropDuplicates(
        ["row_key"]
    )
    chunk_fields = "p.anchor, p.digest, p.copies, p.lead, substring(text, p.start + 1, p.size) AS bytes"
    return store(
        sources.selectExpr(f"inline(transform(wanted, p -> struct({chunk_fields})))"),
        "distinct",
    )


def _find_duplicate_ranges(
    chunks: DataFrame, window: _WindowSpec, stride: int, max_bytes: int
) -> DataFrame:
    """Return the byte range (``low``, ``high``) covered by duplicate windows in each distinct chunk.

    A chunk's windows start within ``stride`` symbols, so they all overlap and form at most one
    range. At stride 1 the key is the entire window, so no group can be skewed.
    """
    group_sizes = chunks.groupBy("anchor").agg(F.expr("sum(length(bytes)) AS weight"))
    skewed_anchors = store(
        group_sizes.filter(f"weight > {max_bytes}").drop("weight"), "crowded"
    )
    if stride == 1 or skewed_anchors.isEmpty():
        return _find_ranges_by_anchor(chunks, window)
    next_stride = SPLIT_FACTOR ** max(p for p in range(32) if SPLIT_FACTOR**p < stride)
    subchunks = store(
        _split(chunks.join(skewed_anchors, "anchor"), window, next_stride), "parts"
    )
    distinct_subchunks = subchunks.groupBy(*_CHUNK_KEY, "lead", "bytes").agg(
        F.sum("copies").alias("copies")
    )
    subranges = _find_duplicate_ranges(
        store(distinct_subchunks, "distinct"), window, next_stride, max_bytes
    )
    subranges_with_parent = subchunks.drop("bytes").join(
        store(subranges, "runs"), _CHUNK_KEY
    )
    parent_ranges = subranges_with_parent.groupBy("whole.anchor", "whole.digest").agg(
        F.expr("min(shift + low) AS low"), F.expr("max(shift + high) AS high")
    )
    return _find_ranges_by_anchor(
        chunks.join(skewed_anchors, "anchor", "left_anti"), window
    ).union(parent_ranges)


def _split(chunks: DataFrame, window: _WindowSpec, stride: int) -> DataFrame:
    """Split chunks into bands of ``stride`` windows, bucketed by the anchor's offset in the window.

    Identical windows fall in the same band. Each band is rekeyed on the bytes common to all its
    windows. The longer key includes more context, which separates chunks that share a passage.
    """
    length = window.length
    band_width = stride * window.step
    max_offset = (stride - 1) * window.step
    min_lead_expr = f"lead - length(bytes) + {length}"
    bands = chunks.selectExpr(
        "*",
        f"explode(sequence(({min_lead_expr}) DIV {band_width}, lead DIV {band_width})) AS band",
    )
    bands_with_offsets = bands.selectExpr(
        "*",
        f"CAST(lead - band * {band_width} AS INT) AS core",
        f"CAST(greatest(0, lead - band * {band_width} - {max_offset}) AS INT) AS shift",
    )
    subchunk_expr = f"substring(bytes, shift + 1, core - shift + {length})"
    return bands_with_offsets.selectExpr(
        "struct(anchor, digest) AS whole",
        f"xxhash64(band, substring(bytes, core + 1, {length - max_offset})) AS anchor",
        f"xxhash64({subchunk_expr}) AS digest",
        "copies",
        "lead - shift AS lead",
        f"{subchunk_expr} AS bytes",
        "shift",
    )


def _find_ranges_by_anchor(chunks: DataFrame, window: _WindowSpec) -> DataFrame:
    partitioned = chunks.select(*_CHUNK_KEY, "copies", "bytes").repartition("anchor")
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        partial(_find_ranges_in_partition, window=window),
        "anchor bigint, digest bigint, low int, high int",
    )


def _find_ranges_in_partition(
    batches: Iterable[pa.RecordBatch], window: _WindowSpec
) -> Iterator[pa.RecordBatch]:
    """Buffer complete anchor groups until they reach ``SORT_BYTES``, then yield duplicate ranges."""
    rows = (
        row
        for batch in split_batches(batches, "bytes")
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    buffer, buffered_bytes = [], 0
    for _, group in groupby(rows, key=lambda row: row[0]):
        for row in group:
            buffer.append(row)
            buffered_bytes += len(row[-1])
        if buffered_bytes >= SORT_BYTES:
            yield _find_ranges_in_batch(buffer, window)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _find_ranges_in_batch(buffer, window)


def _find_ranges_in_batch(rows: list[tuple], window: _WindowSpec) -> pa.RecordBatch:
    *numeric_columns, chunks = zip(*rows)
    anchors, digests, copies = np.array(numeric_columns, np.int64)
    sizes = np.array([len(chunk) for chunk in chunks], np.int32)
    lows = np.where(copies > 1, 0, sizes)
    highs = np.where(copies > 1, sizes, 0)
    # Skip anchors whose chunks are all already known to be exact duplicates.
    unresolved = np.flatnonzero(np.isin(anchors, anchors[copies == 1]))
    if len(unresolved):
        data = b"".join(chunks[i] for i in unresolved)
        sizes = sizes[unresolved]
        offsets = np.cumsum(sizes) - sizes
        duplicate_starts = find_repeated_starts(
            data, window.starts(offsets, sizes), *window
        )
        chunk_indices = np.searchsorted(offsets, duplicate_starts, "right") - 1
        starts = (duplicate_starts - offsets[chunk_indices]).astype(np.int32)
        np.minimum.at(lows, unresolved[chunk_indices], starts)
        np.maximum.at(highs, unresolved[chunk_indices], starts + window.length)
    ranges = pa.record_batch(
        {"anchor": anchors, "digest": digests, "low": lows, "high": highs}
    )
    return ranges.filter(lows < highs)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts, lows, highs = (
            batch[name].to_pylist() for name in ("text", "lows", "highs")
        )
        merged_spans = [
            _merge_spans(zip(low or [], high or [])) for low, high in zip(lows, highs)
        ]
        cleaned_texts = [
            b"".join(
                text[a:b]
                for (_, a), (b, _) in pairwise([(0, 0), *spans, (len(text), 0)])
            )
            for text, spans in zip(texts, merged_spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "lows": to_list_array(
                    [[low for low, _ in spans] for spans in merged_spans], np.int64
                ),
                "highs": to_list_array(
                    [[high for _, high in spans] for spans in merged_spans], np.int64
                ),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for low, high in sorted(spans):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return merged
