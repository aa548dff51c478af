"""Byte-level byte-pair encoding (BPE) and decoding with Spark's higher-order functions.

Texts are pre-tokenized into words, and each distinct word in a partition is encoded once by an
``aggregate`` that applies the merges in rank order. No shuffle is needed: documents are
dictionary-encoded as word ids, and each new word is emitted no later than the first row using it.
"""

import base64
import heapq
import json
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wavemart.llm.batches import (
    to_list_array,
    concat_ranges,
    release_memory,
    split_batches,
)
from wavemart.llm.tables import DOC_ID, TEXT, limit_arrow_batch_size

# Pre-tokenization regex that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger tasks have a higher dictionary hit rate, so small splits are coalesced up to this size.
TASK_BYTES = 96 * 1024 * 1024

# A task resets its word dictionary once it exceeds this size.
MAX_DICTIONARY_BYTES = 48 * 1024 * 1024
ENTRY_BYTES = 20

# Inserting words copies the whole index, so inserts are batched over this much text.
WORD_INDEX_BATCH_BYTES = 2 * 1024 * 1024

# The SQL encoder rescans the whole word at every merge. Longer words use an equivalent
# heap-based encoder.
MAX_SQL_WORD_BYTES = 256

_NO_MERGE_RANK = 2**31 - 1
_RANK_SHIFT_BITS = (MAX_SQL_WORD_BYTES + 1).bit_length()
_END, _MIDDLE, _START = (
    (2**_RANK_SHIFT_BITS - 1) << _RANK_SHIFT_BITS * field for field in range(3)
)
_NUM_BUCKETS = 1 << 16
_OUTPUT_BATCH_ROWS = 256


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to merge rank, which is also the token id."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local rank file with one ``<base64 token> <rank>`` entry per line."""
        entries = (
            line.split(b" ") for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_dictionary_bytes: int = MAX_DICTIONARY_BYTES,
) -> DataFrame:
    """Tokenize every row, regardless of its id, into ``doc_id``, ``token_ids`` and ``packed_ids``.

    The packed ids are little-endian unsigned 32-bit integers, the layout of a training shard.
    Each match of the vocabulary's pattern is encoded independently and there are no special tokens.
    Null or empty text yields no tokens. Ties between merges go to the leftmost. Duplicate rows get
    the same tokens, and empty input yields an empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)
    assign_ids = partial(
        _assign_word_ids, pattern=vocabulary.pattern, max_bytes=max_dictionary_bytes
    )
    word_ids_df = (
        _coalesce_by_size(docs)
        .selectExpr(DOC_ID, TEXT)
        .mapInArrow(
            assign_ids,
            "doc_id bigint, restart boolean, numbers array<int>, new_words array<binary>",
        )
    )
    long_words = F.filter("new_words", lambda word: F.length(word) > MAX_SQL_WORD_BYTES)
    encoded_df = word_ids_df.select(
        "doc_id",
        "restart",
        "numbers",
        _encode_words(F.col("new_words"), _build_rank_map(vocabulary)).alias(
            "new_tokens"
        ),
        long_words.alias("overlong"),
    )
    assemble = partial(_assemble_token_ids, ranks=vocabulary.ranks)
    return encoded_df.mapInArrow(
        assemble, "doc_id bigint, token_ids array<int>, packed_ids binary"
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to their concatenated bytes, skipping null and unknown ids."""
    hex_tokens = [""] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        hex_tokens[rank] = token.hex()
    # ``array_join`` is single-pass but string-only; a binary ``concat`` would copy at every step.
    lookup = _large_literal(hex_tokens, "array<string>")
    return F.unhex(
        F.array_join(
            F.transform(token_ids, lambda token_id: F.get(lookup, token_id)), ""
        )
    )


def _coalesce_by_size(docs: DataFrame) -> DataFrame:
    """Coalesce partitions using Spark's size estimate, targeting at least one per core."""
    size_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.coalesce(
        min(2**31 - 1, cores * (size_bytes // (cores * TASK_BYTES) + 1))
    )


def _large_literal(value, data_type: str) -> Column:
    """Build a literal from JSON, parsed once during planning, to avoid a plan node per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    """Build a hex-token-to-rank lookup, hash-bucketed because Spark map lookups are linear."""
    buckets = defaultdict(dict)
    for token, rank in vocabulary.ranks.items():
        buckets[crc32(token) % _NUM_BUCKETS][token.hex().upper()] = rank
    return _large_literal(
        list(map(buckets.get, range(_NUM_BUCKETS))), "array<map<string, int>>"
    )


def _encode_words(words: Column, rank_map: Column) -> Column:
    """Encode each word. A one-element ``aggregate`` binds the map so it is in the plan once."""
    return F.aggregate(
        F.array(rank_map),
        F.array().cast("array<array<int>>"),
        lambda _, ranks: F.transform(words, lambda word: _encode_word(word, ranks)),
    )


def _encode_word(word: Column, ranks: Column) -> Column:
    """Return the token ids of one word, or an empty array if it exceeds ``MAX_SQL_WORD_BYTES``.

    The accumulator holds one bigint per pair of adjacent tokens, with the merge rank in the high
    bits and the start, middle and end byte positions in the low bits. The minimum is therefore
    the next merge.
    """
    word_length = F.length(word)

    def lookup_rank(start: Column, end: Column) -> Column:
        token = F.substring(word, start, end - start)
        bucket = F.crc32(token).bitwiseAND(_NUM_BUCKETS - 1).cast("int")
        return F.coalesce(F.get(ranks, bucket)[F.hex(token)], F.lit(_NO_MERGE_RANK))

    def pack_pair(start: Column, end: Column, offsets: Column) -> Column:
        return F.shiftleft(lookup_rank(start, end).cast("bigint"), 32).bitwiseOR(
            offsets
        )

    def get_start(pair: Column) -> Column:
        return F.shiftright(pair.bitwiseAND(_START), 2 * _RANK_SHIFT_BITS).cast("int")

    def get_middle(pair: Column) -> Column:
        return F.shiftright(pair.bitwiseAND(_MIDDLE), _RANK_SHIFT_BITS).cast("int")

    def get_end(pair: Column) -> Column:
        return pair.bitwiseAND(_END).cast("int")

    def apply_merge(pairs: Column, best: Column) -> Column:
        def update_neighbor(pair: Column) -> Column:
            left_offsets = pair.bitwiseAND(_START | _MIDDLE).bitwiseOR(
                best.bitwiseAND(_END)
            )
            right_offsets = pair.bitwiseAND(_MIDDLE | _END).bitwiseOR(
                best.bitwiseAND(_START)
            )
            return (
                F.when(
                    overlaps(pair, best),
                    pack_pair(get_start(pair), get_end(best), left_offsets),
                )
                .when(
                    overlaps(best, pair),
                    pack_pair(get_start(best), get_end(pair), right_offsets),
                )
                .otherwise(pair)
            )

        merged = F.transform(F.array_remove(pairs, best), update_neighbor)
        return F.when(best < _NO_MERGE_RANK << 32, merged).otherwise(pairs)

    def overlaps(left: Column, right: Column) -> Column:
        """Check whether ``left`` ends at the middle of ``right``, i.e. the pairs share a token."""
        return (
            F.shiftleft(left, _RANK_SHIFT_BITS).bitwiseXOR(right).bitwiseAND(_MIDDLE)
            == 0
        )

    def merge_step(pairs: Column, _: Column) -> Column:
        return F.aggregate(F.array(F.array_min(pairs)), pairs, apply_merge)

    def to_token_ids(pairs: Column) -> Column:
        tail_ids = F.transform(
            pairs, lambda pair: lookup_rank(get_middle(pair), get_end(pair))
        )
        return F.concat(F.array(lookup_rank(F.lit(1), get_middle(pairs[0]))), tail_ids)

    def init_pair(pos: Column) -> Column:
        return pack_pair(
            pos,
            pos + 2,
            pos * (1 + 2**_RANK_SHIFT_BITS + 4**_RANK_SHIFT_BITS)
            + (2**_RANK_SHIFT_BITS + 2),
        )

    # A word that is not itself a token always has at least one pair left after merging.
    starts = F.sequence(F.lit(1), word_length - 1)
    word_rank = lookup_rank(F.lit(1), word_length + 1)
    return (
        F.when(word_length > MAX_SQL_WORD_BYTES, F.array().cast("array<int>"))
        .when(word_rank != _NO_MERGE_RANK, F.array(word_rank))
        .otherwise(
            F.aggregate(
                starts, F.transform(starts, init_pair), merge_step, to_token_ids
            )
        )
    )


def _assign_word_ids(
    batches: Iterable[pa.RecordBatch], pattern: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode a partition's words. The first row of each batch lists its new words."""
    # Disable concurrency: releasing the GIL around every word would nearly double the runtime.
    find_words = partial(regex.compile(pattern).findall, concurrent=False)

    def pretokenize(chunk: pa.RecordBatch) -> pa.ListArray:
        return pa.array(
            list(map(find_words, chunk["text"].to_pylist())), pa.list_(pa.string())
        )

    word_index = None
    for batch in split_batches(batches, max_bytes=WORD_INDEX_BATCH_BYTES):
        needs_reset = word_index is None or word_index.size > max_bytes
        if needs_reset:
            word_index = _WordIndex()
        # Words take 10x their text size as Python strings, so process them in small chunks.
        words = pa.concat_arrays(list(map(pretokenize, split_batches([batch]))))
        encoded = words.values.dictionary_encode()
        word_ids, new_words = word_index.number(encoded.dictionary.cast(pa.binary()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "restart": [needs_reset] + [False] * (len(batch) - 1),
                "numbers": pa.ListArray.from_arrays(
                    words.offsets, word_ids.take(encoded.indices)
                ),
                "new_words": pa.ListArray.from_arrays(
                    [0] + [len(new_words)] * len(batch), new_words
                ),
            }
        )
    del word_index
    release_memory()


class _WordIndex:
    """Word-to-id index backed by a sorted array of 128-bit hashes, a sixth the size of a dict."""

    def __init__(self):
        # A sentinel with the maximum hash keeps every binary search result in bounds.
        self.hashes = np.array([b"\xff" * 16], "S16")
        self.numbers = np.array([-1], np.int32)
        self.size = 0

    def number(
        self, distinct_words: pa.BinaryArray
    ) -> tuple[pa.Int32Array, pa.BinaryArray]:
        """Look up or assign an id for each word. Return the ids and the new words in id order."""
        hashes = np.array(list(map(xxh3_128_digest, distinct_words.to_pylist())), "S16")
        positions = np.searchsorted(self.hashes, hashes)
        word_ids = self.numbers[positions]
        new_idx = np.flatnonzero(self.hashes[positions] != hashes)
        new_idx = new_idx[np.argsort(hashes[new_idx])]
        word_ids[new_idx] = len(self.hashes) - 1 + np.arange(len(new_idx))
        self.hashes = np.insert(self.hashes, positions[new_idx], hashes[new_idx])
        self.numbers = np.insert(self.numbers, positions[new_idx], word_ids[new_idx])
        new_words = distinct_words.take(new_idx)
        self.size += ENTRY_BYTES * len(new_idx) + new_words.nbytes
        return pa.array(word_ids), new_words


def _assemble_token_ids(
    batches: Iterable[pa.RecordBatch], ranks: dict
) -> Iterator[pa.RecordBatch]:
    """Expand word ids into token ids. Relies on the row order from ``_assign_word_ids``."""
    tokens, offsets = array("i"), array("i", [0])
    for batch in batches:
        for start in range(0, len(batch), _OUTPUT_BATCH_ROWS):
            rows, doc_tokens = batch.slice(start, _OUTPUT_BATCH_ROWS), []
            for needs_reset, word_ids, new_tokens, long_words in zip(*rows.columns[1:]):
                if needs_reset.as_py():
                    tokens, offsets = array("i"), array("i", [0])
                if len(new_tokens):
                    ids, counts = _build_dictionary_entries(
                        new_tokens.values, long_words.as_py(), ranks
                    )
                    offsets.frombytes(
                        (len(tokens) + np.cumsum(counts)).astype(np.int32).tobytes()
                    )
                    tokens.frombytes(ids.astype(np.int32).tobytes())
                doc_tokens.append(
                    _gather_tokens(tokens, offsets, word_ids.values.to_numpy())
                )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "token_ids": to_list_array(doc_tokens, np.int32),
                    "packed_ids": [ids.astype("<u4").tobytes() for ids in doc_tokens],
                }
            )
        release_memory()
    del tokens, offsets
    release_memory()


def _build_dictionary_entries(
    word_tokens: pa.ListArray, long_words: list[bytes], ranks: dict
) -> tuple:
    """Return the flattened token ids of the new words and the token count per word."""
    if long_words:
        pending = iter(long_words)
        token_lists = word_tokens.to_pylist()
        word_tokens = pa.array(
            [ids or _merge_by_heap(next(pending), ranks) for ids in token_lists]
        )
    return word_tokens.flatten().to_numpy(), np.diff(word_tokens.offsets.to_numpy())


def _gather_tokens(tokens: array, offsets: array, word_ids: np.ndarray) -> np.ndarray:
    bounds = np.frombuffer(offsets, np.int32)
    starts = bounds[word_ids]
    return np.frombuffer(tokens, np.int32)[
        concat_ranges(starts, bounds[word_ids + 1] - starts)
    ]


def _merge_by_heap(word: bytes, ranks: dict) -> list[int]:
    if word in ranks:
        return [ranks[word]]
    next_pos = list(range(1, len(word) + 2))
    prev_pos = list(range(-1, len(word)))
    heap = []

    def push_candidate(start: int) -> None:
        if start >= 0 and next_pos[start] < len(word):
            end = next_pos[next_pos[start]]
            if word[start:end] in ranks:
                heapq.heappush(
                    heap, (ranks[word[start:end]], start, next_pos[start], end)
                )

    for start in range(len(word)):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_pos[start] == middle and next_pos[middle] == end:
            next_pos[start], next_pos[middle], prev_pos[end] = end, None, start
            push_candidate(prev_pos[start])
            push_candidate(start)
    starts = [start for start in range(len(word) + 1) if next_pos[start] is not None]
    return [ranks[word[start:end]] for start, end in pairwise(starts)]
