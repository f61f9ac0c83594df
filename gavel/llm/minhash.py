"""Shingling, MinHash signatures, and clustering of similar texts within a block."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gavel.llm.batches import make_struct_array, chunk_texts
from gavel.llm.texts import (
    GOLDEN_RATIO_64,
    Runs,
    distinct,
    mix64,
    hash_ngrams,
    lengths_to_offsets,
    words,
)

SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>"
_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class MinHash:
    """What makes two texts near duplicates, and how surely such a pair is found.

    Texts are compared by the Jaccard similarity of their sets of ``shingle_words`` consecutive
    words, with A to Z in lower case. A text with fewer words has them all as its one shingle. A
    pair right at the ``threshold`` escapes the bands, or the comparison of signatures, each with at
    most ``miss_probability``; a more similar pair does so far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rows_per_band: int = 6
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1.")

    @cached_property
    def bands(self) -> int:
        """The minimum number of LSH bands that satisfies ``miss_probability``."""
        band_match_prob = self.threshold**self.rows_per_band
        return math.ceil(math.log(self.miss_probability) / math.log1p(-band_match_prob))

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.rows_per_band

    @cached_property
    def min_agreement(self) -> int:
        """The number of matching signature values required, derived from ``miss_probability``."""
        binomial_pmf = np.ones(1)
        for _ in range(self.hashes):
            binomial_pmf = np.convolve(
                binomial_pmf, [1 - self.threshold, self.threshold]
            )
        return int(np.searchsorted(np.cumsum(binomial_pmf), self.miss_probability))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        sets = []
        for chunk in chunk_texts(texts):
            tokens = words(pc.ascii_lower(texts[chunk]))
            for text_tokens, shingles in zip(
                tokens, hash_ngrams(tokens, self.shingle_words), strict=True
            ):
                if 0 < len(text_tokens) < self.shingle_words:
                    shingles = np.array(
                        [xxhash.xxh3_64_intdigest(text_tokens)], np.uint64
                    )
                sets.append(distinct(shingles))
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's signature: its minimum under each hash ``a * x + b`` mod 2 ** 32."""
        seeds = mix64(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64)[
            :, None
        ]
        multipliers = seeds.astype(np.uint32) | 1
        increments = (seeds >> 32).astype(np.uint32)
        signatures = np.full((len(sets), self.hashes), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, sets, strict=True):
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                hashed = multipliers * shingles[
                    start : start + _SHINGLES_PER_STEP
                ].astype(np.uint32)
                hashed += increments
                np.minimum(signature, hashed.min(axis=1), out=signature)
        return signatures

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit shingle digest, and LSH bucket per band."""
        sets = self.shingle_sets(texts)
        banded = self.signatures(sets).reshape(
            len(sets), self.bands, self.rows_per_band
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows_per_band):
            buckets = mix64(buckets * GOLDEN_RATIO_64 + banded[:, :, row])
        offsets = np.arange(len(sets) + 1) * self.bands
        return make_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            buckets=Runs(buckets.ravel().view(np.int64), offsets).to_lists(),
        )

    def merge_similar(
        self, texts: pa.Array, groups: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        """Merge the ``groups`` of similar texts and return the lowest label in each text's group.

        A pair is compared only if its ``sides`` differ and it is not already in the same group.
        Pairs are filtered by signature, then verified on their full shingle sets.
        """
        sets = self.shingle_sets(texts)
        signatures = self.signatures(sets)
        sizes = np.array([len(shingles) for shingles in sets])
        groups = groups.copy()
        non_empty = np.flatnonzero(sizes)
        for position, i in enumerate(non_empty[:-1]):
            candidates = non_empty[position + 1 :]
            candidates = candidates[
                (groups[candidates] != groups[i]) & (sides[candidates] != sides[i])
            ]
            agreement = (signatures[candidates] == signatures[i]).sum(axis=1)
            candidates = candidates[agreement >= self.min_agreement]
            if len(candidates):
                matches = candidates[
                    self._are_similar(sets[i], [sets[j] for j in candidates])
                ]
                labels = np.append(groups[matches], groups[i])
                groups[np.isin(groups, labels)] = labels.min()
        return groups

    def _are_similar(
        self, query: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        shingles = np.concatenate(candidates)
        sizes = np.array([len(candidate) for candidate in candidates])
        in_query = query.take(np.searchsorted(query, shingles), mode="clip") == shingles
        n_shared = np.add.reduceat(
            in_query, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        threshold = Fraction(self.threshold).limit_denominator()
        return threshold.denominator * n_shared >= threshold.numerator * (
            len(query) + sizes - n_shared
        )
