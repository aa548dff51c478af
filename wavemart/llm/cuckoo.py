"""A cuckoo filter: an approximate set of 64-bit hashes that, unlike a Bloom filter, allows deletes.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo filter: practically better than Bloom"
(CoNEXT 2014). It has no false negatives and a false positive rate of about 1 in 8,000.
"""

from array import array
from collections.abc import Sequence

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500


class CuckooFilter:
    """A cuckoo filter with four 16-bit fingerprints per bucket, where 0 marks an empty slot."""

    def __init__(self, data: bytes):
        self.slots = array("H", data)
        self.mask = len(self.slots) // SLOTS_PER_BUCKET - 1

    @classmethod
    def holding(cls, keys: Sequence[int]) -> "CuckooFilter":
        """Build a filter from ``keys`` with capacity for at least twice as many."""
        num_buckets = 1 << (2 * len(keys) // SLOTS_PER_BUCKET).bit_length()
        while True:
            result = cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
            if all(map(result.insert, keys)):
                return result
            num_buckets *= 2

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets = np.frombuffer(self.slots, np.uint16).reshape(-1, SLOTS_PER_BUCKET)
        fingerprints, primary, alternate = self._places(keys)
        candidates = np.concatenate([buckets[primary], buckets[alternate]], axis=1)
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, key: int) -> bool:
        """Insert a key. Return False if the filter is full; it is then invalid and must be rebuilt."""
        fingerprint, primary, bucket = self._places(key)
        if self._replace(primary, 0, fingerprint):
            return True
        for attempt in range(MAX_EVICTIONS):
            if self._replace(bucket, 0, fingerprint):
                return True
            slot = (
                SLOTS_PER_BUCKET * bucket + (fingerprint + attempt) % SLOTS_PER_BUCKET
            )
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
        return False

    def delete(self, key: int) -> bool:
        """Remove a previously inserted key."""
        fingerprint, primary, alternate = self._places(key)
        return self._replace(primary, fingerprint, 0) or self._replace(
            alternate, fingerprint, 0
        )

    def _places(self, key):
        fingerprint = (key & 0xFFFFFFFF) % 0xFFFF + 1
        bucket = (key >> 32) & self.mask
        return fingerprint, bucket, self._other(bucket, fingerprint)

    def _other(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) & self.mask

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        for slot in range(SLOTS_PER_BUCKET * bucket, SLOTS_PER_BUCKET * (bucket + 1)):
            if self.slots[slot] == old:
                self.slots[slot] = new
                return True
        return False
