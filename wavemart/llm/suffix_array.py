"""Suffix array construction with the DC3 (difference cover modulo 3) algorithm.

This is a vectorized implementation of Kärkkäinen, Sanders and Burkhardt, "Linear work
suffix array construction" (JACM 2006).
"""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start position of each suffix in lexicographic order. Symbols must be positive."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])

    # Sample the positions 1 and 2 modulo 3. When needed, an empty suffix ends the first half as a
    # sentinel, so that rank comparisons do not continue into the second half.
    has_sentinel = size % 3 == 1
    sample = np.concatenate(
        [np.arange(1, size + has_sentinel, 3), np.arange(2, size, 3)]
    )
    pairs = _encode_symbol_pairs(text)
    triples = pairs[sample] * (int(text.max()) + 1) + text[sample + 2]
    order, triple_ranks = _rank_keys(triples)
    if triple_ranks[order[-1]] < len(sample):
        order = suffix_array(triple_ranks)
    sample = sample[order][int(has_sentinel) :]
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Every non-sample suffix reaches a ranked suffix after one or two symbols, so those symbols
    # and that rank are enough to compare it with any other suffix.
    def one_symbol_key(starts):
        return text[starts] * (size + 1) + rank[starts + 1]

    def two_symbol_key(starts):
        return pairs[starts] * (size + 1) + rank[starts + 2]

    non_sample = np.arange(0, size, 3)
    non_sample = non_sample[np.argsort(one_symbol_key(non_sample))]
    is_first_half = order[int(has_sentinel) :] < (size + 1 + has_sentinel) // 3
    merge_positions = np.arange(len(non_sample))
    merge_positions += np.searchsorted(
        one_symbol_key(sample[is_first_half]), one_symbol_key(non_sample)
    )
    merge_positions += np.searchsorted(
        two_symbol_key(sample[~is_first_half]), two_symbol_key(non_sample)
    )

    merged = np.empty(size, np.int64)
    is_sample = np.ones(size, bool)
    is_sample[merge_positions] = False
    merged[merge_positions] = non_sample
    merged[is_sample] = sample
    return merged


def find_repeated_starts(
    data: bytes, starts: np.ndarray, length: int, step: int = 1
) -> np.ndarray:
    """Return the sorted ``starts`` whose ``length``-byte substring also occurs at another start.

    Each symbol is ``step`` bytes wide, and suffixes start only at symbol boundaries.
    """
    is_candidate = np.zeros(len(data), bool)
    is_candidate[starts] = True
    symbols = np.frombuffer(data, f"u{step}")
    order = step * suffix_array(
        symbols.astype(np.int64) + 1 if step == 1 else _rank_keys(symbols)[1]
    )
    order = order[is_candidate[order]]
    prefixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    is_repeated = np.zeros(len(data), bool)
    step = max(1, (1 << 20) // length)
    for offset in range(0, len(order), step):
        batch_starts = order[offset : offset + step + 1]
        batch_prefixes = prefixes[batch_starts]
        matches_next = batch_prefixes[1:] == batch_prefixes[:-1]
        is_repeated[batch_starts[1:][matches_next]] = is_repeated[
            batch_starts[:-1][matches_next]
        ] = True
    return np.flatnonzero(is_repeated)


def _encode_symbol_pairs(text: np.ndarray) -> np.ndarray:
    """Encode adjacent symbol pairs as order-preserving integers, leaving room for a third key."""
    base = int(text.max()) + 1
    codes = text[:-1] * base + text[1:]
    return (
        codes if base * base * max(base, len(text)) < 1 << 63 else _rank_keys(codes)[1]
    )


def _rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and each key's 1-based dense rank."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    )
    return order, ranks
