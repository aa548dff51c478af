"""Find string pairs at edit distance 1 in sorted lists, using banded dynamic programming (DP).

Each query scans its list in order. Row ``d`` of the DP matrix between the query and an entry
depends only on the entry's first ``d`` characters, so the next entry resumes from the row of their
longest common prefix (LCP). A single edit stays within one cell of the diagonal, so each row has
three cells. When all three exceed 1, every entry with that prefix is pruned.

The scan is vectorized: all queries in a batch advance together, one matrix row at a time.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wavemart.llm.batches import concat_ranges

# Queries per vectorized scan; small enough for their DP rows to stay in the CPU cache.
_QUERY_BATCH_SIZE = 16_384

# End-of-string sentinel (not a valid code point), and how far the band reads past a query's end.
_BEYOND, _PADDING = -1, 2

_DISTANCE_CAP = 2


class SortedLists(NamedTuple):
    """Multiple sorted string lists, concatenated into flat arrays.

    ``shared`` holds each string's LCP length with the previous string in its list. ``skip`` holds,
    at the character where a prefix first occurs, the index of the next string without that prefix.
    """

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    shared: np.ndarray
    skip: np.ndarray


def find_one_edit_pairs(
    strings: pa.Array, bounds: np.ndarray, base_lengths: np.ndarray
) -> np.ndarray:
    """Return a (2, n) array of index pairs for strings in the same list at edit distance 1.

    List ``i`` spans ``bounds[i]:bounds[i + 1]``. It must be sorted and hold distinct strings of
    length ``base_lengths[i]`` or one more. Pairs of two longer strings are not searched.
    """
    lists = _build_sorted_lists(strings, bounds)
    list_ids = np.repeat(np.arange(len(base_lengths)), np.diff(bounds))
    queries = np.flatnonzero(lists.lengths == base_lengths[list_ids])
    matches = [np.empty((2, 0), np.int64)]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        matches += _scan(
            lists, batch, bounds[list_ids[batch]], bounds[list_ids[batch] + 1]
        )
    query, entry = pairs = np.concatenate(matches, axis=1)
    # Deduplicate equal-length pairs, which match in both directions.
    return pairs[:, (query < entry) | (lists.lengths[query] < lists.lengths[entry])]


def _build_sorted_lists(strings: pa.Array, bounds: np.ndarray) -> SortedLists:
    texts = strings.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    padded_lengths = lengths + _PADDING
    starts = np.cumsum(padded_lengths) - padded_lengths
    chars = np.full(padded_lengths.sum(), _BEYOND, np.int32)
    chars[concat_ranges(starts, lengths)] = np.frombuffer(
        "".join(texts).encode("utf-32-le"), "<i4"
    )

    depth = concat_ranges(np.zeros_like(padded_lengths), padded_lengths)
    prev_chars = chars.take(
        np.repeat(np.roll(starts, 1), padded_lengths) + depth, mode="clip"
    )
    is_mismatch = (chars != prev_chars) | (chars == _BEYOND)
    lcp = np.minimum.reduceat(np.where(is_mismatch, depth, len(chars)), starts)
    lcp = np.append(lcp, 0)
    lcp[bounds] = 0

    # Same-length prefix ranges never overlap, so a stable sort by length pairs starts with ends.
    start_counts = lengths - lcp[:-1]
    end_counts = lengths - lcp[1:]
    prefix_starts = concat_ranges(starts + lcp[:-1], start_counts)
    prefix_ends = np.repeat(np.arange(1, len(texts) + 1), end_counts)
    skip = np.zeros(len(chars), np.int64)
    skip[prefix_starts[np.argsort(depth[prefix_starts], kind="stable")]] = prefix_ends[
        np.argsort(concat_ranges(lcp[1:], end_counts), kind="stable")
    ]
    return SortedLists(chars, starts, lengths, lcp, skip)


def _scan(
    lists: SortedLists, query: np.ndarray, entry: np.ndarray, end: np.ndarray
) -> list[np.ndarray]:
    """Scan each query's list from ``entry`` to ``end`` and collect matches at edit distance 1.

    A query's DP rows are stored at the same offsets as its characters. Row ``d`` compares the
    entry's first ``d`` characters with the query's first ``d - 1``, ``d`` and ``d + 1``.
    """
    chars, starts, lengths, lcp, skip = lists
    subdiag, diag, superdiag = np.zeros((3, len(chars)), np.int8)
    subdiag[starts[query]], superdiag[starts[query]] = _DISTANCE_CAP, 1
    depth, matches = np.zeros_like(query), []
    while len(query):
        row = starts[query] + depth
        entry_pos = starts[entry] + depth
        char = chars[entry_pos]
        left = subdiag[row]
        middle = diag[row]
        right = superdiag[row]

        ended = np.flatnonzero(char == _BEYOND)
        distance = np.where(
            depth[ended] > lengths[query[ended]], left[ended], middle[ended]
        )
        matched = ended[distance == 1]
        matches.append(np.stack([query[matched], entry[matched]]))

        left = np.minimum(left + (chars[row - 1] != char), middle + 1)
        middle = np.minimum(middle + (chars[row] != char), np.minimum(left, right) + 1)
        right = np.minimum(
            right + (chars.take(row + 1, mode="clip") != char), middle + 1
        )
        viable = np.flatnonzero(
            (np.minimum(middle, np.minimum(left, right)) < _DISTANCE_CAP)
            & (char != _BEYOND)
        )
        next_row = row[viable] + 1
        subdiag[next_row], diag[next_row], superdiag[next_row] = (
            left[viable],
            middle[viable],
            right[viable],
        )

        next_entry = skip[entry_pos]
        next_entry[ended], next_entry[viable] = entry[ended] + 1, entry[viable]
        next_depth = lcp[next_entry]
        next_depth[viable] = depth[viable] + 1
        active = next_entry < end
        query = query[active]
        entry = next_entry[active]
        end = end[active]
        depth = next_depth[active]
    return matches
