"""Locality-sensitive hashing of word windows under edit distance, using the CGK embedding.

The Chakraborty-Goldenberg-Koucký embedding is a random walk over a sequence. Each step emits the
current word, and a random bit derived from the step and that word decides whether to advance.
Two walks misaligned by an edit can realign by chance and then stay aligned, which maps edit
distance to Hamming distance. Sampling a few steps then gives a locality-sensitive hash.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from gavel.llm.texts import GOLDEN_RATIO_64, mix64

SAMPLED_STEPS = 3
TRIALS = 2000
_WALKS_PER_TRY = 8


@dataclass(frozen=True)
class WindowHasher:
    """Hashes ``width``-word windows with independent random walks, each sampling its own steps."""

    width: int
    walks: range

    @classmethod
    @cache
    def for_recall(cls, width: int, num_edits: int, recall: float) -> "WindowHasher":
        """Build a hasher with enough walks to reach ``recall`` on windows with ``num_edits`` edits.

        An edited window counts as recalled if at least one of its hashes is unchanged. The
        embedding's theoretical bound is far too loose to use, so recall is estimated by simulating
        random substitutions, insertions and deletions on windows of distinct words.
        """
        if not num_edits:
            return cls(width, range(1))
        unmatched_pairs = _sample_edited_windows(width, min(num_edits, width - 1))
        num_walks = 0
        while len(unmatched_pairs) > (1 - recall) * TRIALS:
            hasher = cls(width, range(num_walks, num_walks + _WALKS_PER_TRY))
            keys = hasher.keys(unmatched_pairs.reshape(-1, width)).reshape(
                len(unmatched_pairs), 2, -1
            )
            unmatched_pairs = unmatched_pairs[(keys[:, 0] != keys[:, 1]).all(axis=1)]
            num_walks += _WALKS_PER_TRY
        return cls(width, range(num_walks))

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one hash per walk for each row of word hashes."""
        multipliers, weights = _generate_walk_params(self.width, self.walks)
        # A walk past the last word stays on the zero padding, whose advance bit is always 0.
        padded = np.pad(windows, ((0, 0), (0, 1)))
        positions = np.tile(
            np.arange(len(windows)) * (self.width + 1), (len(self.walks), 1)
        )
        keys = np.repeat(multipliers[0], len(windows), axis=1)
        for multiplier, weight in zip(multipliers, weights, strict=True):
            emitted = padded.take(positions)
            sampled_walks = np.flatnonzero(weight)
            keys[sampled_walks] += emitted[sampled_walks] * weight[sampled_walks]
            positions += (emitted * multiplier).view(np.int64) < 0
        return keys.T


@cache
def _generate_walk_params(width: int, walks: range) -> tuple[np.ndarray, np.ndarray]:
    """Return the advance-bit multipliers and sampled-word weights, indexed by step and walk."""
    # A walk advances every other step on average, so later steps would mostly emit padding.
    num_steps = 2 * width
    seeds = mix64(np.array(walks, np.uint64) * GOLDEN_RATIO_64 + np.uint64(width))
    multipliers = (
        mix64(
            np.arange(1, num_steps + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
            + seeds
        )
        | 1
    )
    weights = np.zeros_like(multipliers)
    for walk_index, seed in enumerate(seeds):
        # Use stratified sampling, since adjacent steps often emit the same word.
        offsets = np.arange(SAMPLED_STEPS) + np.random.default_rng(seed).random(
            SAMPLED_STEPS
        )
        sampled_steps = (offsets * num_steps / SAMPLED_STEPS).astype(int)
        weights[sampled_steps, walk_index] = (
            mix64(multipliers[sampled_steps, walk_index]) | 1
        )
    return multipliers[:, :, None], weights[:, :, None]


def _sample_edited_windows(width: int, num_edits: int) -> np.ndarray:
    """Generate pairs of a random window and the window at the same offset after random edits."""
    rng = np.random.default_rng(width)
    pairs = np.empty((TRIALS, 2, width), np.uint64)
    for pair in pairs:
        words = rng.integers(1, 2**63, width + 2 * num_edits).tolist()
        pair[0] = words[:width]
        for position in np.sort(rng.choice(width, num_edits, replace=False))[::-1]:
            num_removed, num_added = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
            words[position : position + num_removed] = [words.pop()] * num_added
        pair[1] = words[:width]
    return pairs
