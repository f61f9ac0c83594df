"""A vectorized cuckoo filter (Fan et al., 2014) for arrays of 64-bit hashes."""

import numpy as np

from gavel.llm.texts import mix64

SLOTS_PER_BUCKET = 4
TARGET_LOAD_FACTOR = 0.85
MAX_EVICTIONS = 500


class CuckooFilter:
    """An approximate set with deletion, two-byte slots and a false positive rate near 1 in 8,000.

    Keys must be well-mixed unsigned 64-bit hashes, each stored as a 16-bit fingerprint in one of two
    buckets. Either bucket plus the fingerprint gives the other, so relocation does not need the key.
    """

    def __init__(self, buckets: np.ndarray):
        self._buckets = buckets

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct keys, growing it until they all fit."""
        n_buckets = (
            1 << int(len(keys) / (SLOTS_PER_BUCKET * TARGET_LOAD_FACTOR)).bit_length()
        )
        while not (
            cuckoo_filter := cls(np.zeros((n_buckets, SLOTS_PER_BUCKET), "<u2"))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialize a filter from the output of ``to_bytes``."""
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        """Serialize the fingerprint table."""
        return self._buckets.tobytes()

    def __len__(self) -> int:
        return np.count_nonzero(self._buckets)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership: false means definitely absent, true probably present."""
        fingerprints, primary_buckets = self._locate(keys)
        slots = np.hstack(
            [
                self._buckets[primary_buckets],
                self._buckets[self._other(primary_buckets, fingerprints)],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert the keys. Return False if the filter overflowed and must be rebuilt."""
        if len(self) + len(keys) > self._buckets.size:
            return False
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            if not len(fingerprints):
                break
            # Insert one entry per bucket per iteration, evicting an entry if the bucket is full.
            target_buckets, insert_indices = np.unique(buckets, return_index=True)
            is_free = self._buckets[target_buckets] == 0
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(target_buckets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            evicted = self._buckets[target_buckets, slots]
            self._buckets[target_buckets, slots] = fingerprints[insert_indices]
            fingerprints[insert_indices], buckets[insert_indices] = (
                evicted,
                self._other(target_buckets, evicted),
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
        return not len(fingerprints)

    def remove(self, keys: np.ndarray) -> None:
        """Remove previously inserted keys. Raise ``KeyError`` if a key is definitely absent."""
        while len(keys):
            fingerprints, primary_buckets = self._locate(keys)
            bucket_pairs = np.stack(
                [primary_buckets, self._other(primary_buckets, fingerprints)], axis=1
            )
            candidate_slots = (
                bucket_pairs[:, :, None] * SLOTS_PER_BUCKET
                + np.arange(SLOTS_PER_BUCKET)
            ).reshape(len(keys), -1)
            is_match = self._buckets.take(candidate_slots) == fingerprints[:, None]
            if not is_match.any(axis=1).all():
                raise KeyError("A key was never inserted.")
            # Keys with the same fingerprint and buckets are removed one per iteration.
            matched_slots = candidate_slots[
                np.arange(len(keys)), is_match.argmax(axis=1)
            ]
            slots_to_clear, removed_indices = np.unique(
                matched_slots, return_index=True
            )
            self._buckets.put(slots_to_clear, 0)
            keys = np.delete(keys, removed_indices)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = np.maximum(keys >> 48, 1).astype(np.uint16)
        return fingerprints, (keys & (len(self._buckets) - 1)).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)) & (len(self._buckets) - 1)
        ).astype(np.int64)
