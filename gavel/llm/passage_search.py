"""Approximate search for a bounded set of passages, tolerating a percentage of word edits.

Each passage is covered by windows close to its own length, or to a fraction of it if it is long.
Every window of a text is hashed the same way. Each hash collision is a candidate, verified by the
edit distance between the full passage and the text around that window.

Each item is one passage. With excerpt matching, its long lines and word n-grams are passages too.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gavel.llm.batches import make_struct_array
from gavel.llm.cgk import WindowHasher
from gavel.llm.texts import (
    GOLDEN_RATIO_64,
    Runs,
    distinct,
    hash_normalized_words,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
)

MATCHES_SCHEMA = (
    "array<struct<item_id: long, edits: long, first_word: long, n_words: long>>"
)
# Widths grow by about 25% per step, so a small set of them fits all passage lengths closely.
WINDOW_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 19, 24, 30, 38, 48, 60)

_CELLS_PER_STEP = 1 << 16
_PREFILTER_SLOTS_PER_HASH = 64
# Candidate starts are bucketed by this many words, so that nearby hits are verified together.
_STRIDE = 32


@dataclass(frozen=True)
class MatchTolerance:
    """The maximum edit rate of a match, and the target recall at that rate.

    Up to ``max_edit_percent`` of the passage's words may be substituted, inserted or deleted.
    ``recall`` applies at that many random edits, and is higher with fewer. Exact matches are
    always found.
    """

    max_edit_percent: int = 20
    recall: float = 0.95

    def __post_init__(self):
        if not (0 <= self.max_edit_percent <= 40 and 0 < self.recall < 1):
            raise ValueError(
                "max_edit_percent must be 0 to 40, and recall between 0 and 1."
            )


class PassageIndex:
    """An index of items by the window hashes of their passages, ignoring case and punctuation.

    With ``excerpt_words``, an item also matches on that many of its consecutive words, or on an
    approximate match, within the tolerance, of any of its lines with at least that many words.
    """

    def __init__(
        self,
        item_ids: pa.Array,
        texts: pa.Array,
        tolerance: MatchTolerance,
        excerpt_words: int | None = None,
    ):
        if excerpt_words is not None and excerpt_words < 1:
            raise ValueError(
                "excerpt_words must be positive, or None for whole items only."
            )
        item_words = hash_normalized_words(texts)
        starts, lengths, allows_edits = _extract_passages(
            texts, item_words, excerpt_words
        )
        self._item_ids = item_ids
        self._items = np.concatenate(
            [np.arange(len(item_words)), item_words.owners()[starts[len(item_words) :]]]
        )
        self._places_in_item = starts - item_words.offsets[self._items]
        self._words = Runs(
            item_words.values[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        )
        self._max_edits = lengths * allows_edits * tolerance.max_edit_percent // 100
        passage_groups = defaultdict(list)
        for passage, length in enumerate(lengths.tolist()):
            if not allows_edits[passage]:
                passage_groups[length, False].append(passage)
            elif length:
                n_segments = -(-length // (WINDOW_WIDTHS[-1] * 5 // 4))
                width = max(
                    width for width in WINDOW_WIDTHS if width <= length // n_segments
                )
                passage_groups[width, True].append(passage)
        self._tables = [
            _WindowTable(
                width,
                np.array(passages),
                self._words,
                self._max_edits,
                tolerance.recall,
            )
            for (width, _), passages in passage_groups.items()
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the best match of every item found in each text, as ``MATCHES_SCHEMA``.

        Edits are counted against the full item, so an excerpt match may exceed the tolerance.
        """
        words = hash_normalized_words(texts)
        text_indices, items, (edits, starts, ends) = self._copies(words)
        ranked = np.lexsort((starts, edits, items, text_indices))
        pair_keys = text_indices[ranked] * len(self._item_ids) + items[ranked]
        ranked = ranked[np.diff(pair_keys, prepend=-1) != 0]
        matches = make_struct_array(
            item_id=self._item_ids.take(items[ranked]),
            edits=edits[ranked],
            first_word=starts[ranked] - words.offsets[text_indices[ranked]],
            n_words=ends[ranked] - starts[ranked],
        )
        match_offsets = np.searchsorted(text_indices[ranked], np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(pa.array(match_offsets, pa.int32()), matches)

    def _copies(self, words: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, item index and full-item alignment of verified passage matches."""
        text_indices, passages, starts = self._candidates(words)
        alignments = self._verify(words, text_indices, passages, starts)
        is_match = alignments[0] <= self._max_edits[passages]
        is_full_match = is_match & (passages < len(self._item_ids))
        starts = (alignments[1] - self._places_in_item[passages]) // _STRIDE * _STRIDE
        excerpts = np.stack([text_indices, self._items[passages], starts])[
            :, is_match & ~is_full_match
        ]
        excerpts = np.unique(excerpts, axis=1)
        return (
            np.concatenate([text_indices[is_full_match], excerpts[0]]),
            np.concatenate([passages[is_full_match], excerpts[1]]),
            np.concatenate(
                [alignments[:, is_full_match], self._verify(words, *excerpts)], axis=1
            ),
        )

    def _candidates(self, words: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, passage index and approximate start of each hash collision."""
        bigrams = _hash_bigrams(words.values)
        hits = [np.zeros((0, 3), np.int64)]
        for table in self._tables:
            for positions, passages, offsets in table.collisions(words, bigrams):
                text_indices = np.searchsorted(words.offsets, positions, "right") - 1
                starts = (positions - offsets) // _STRIDE * _STRIDE
                hits.append(np.stack([text_indices, passages, starts], axis=1))
        return tuple(np.unique(np.concatenate(hits), axis=0).T)

    def _verify(
        self,
        words: Runs,
        text_indices: np.ndarray,
        passages: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Return the edit distance, start and end of the best alignment near each candidate."""
        lengths = self._words.lengths[passages]
        padding = 2 * self._max_edits[passages]
        low = np.maximum(starts - padding, words.offsets[text_indices])
        high = np.minimum(
            starts + _STRIDE + lengths + padding, words.offsets[text_indices + 1]
        )
        results = np.zeros((3, len(passages)), np.int64)
        by_length = np.argsort(-lengths, kind="stable")
        while len(by_length):
            batch_size = max(
                _CELLS_PER_STEP // (2 * lengths[by_length[0]] + _STRIDE), 1
            )
            batch = by_length[:batch_size]
            by_length = by_length[batch_size:]
            results[:, batch] = _align_passages(
                self._words, passages[batch], words.values, low[batch], high[batch]
            )
        return results


class _WindowTable:
    """A lookup table of window hashes for passages that share a window width."""

    def __init__(
        self,
        width: int,
        passages: np.ndarray,
        words: Runs,
        max_edits: np.ndarray,
        recall: float,
    ):
        lengths = words.lengths[passages]
        # By the pigeonhole principle, one of a passage's disjoint windows has at most average edits.
        self._edits = int((max_edits[passages] // (lengths // width)).max())
        self._hasher = WindowHasher.for_recall(width, self._edits, recall)

        n_windows = -(-lengths // width)
        self._items = np.repeat(passages, n_windows)
        last_offsets = np.repeat(lengths - width, n_windows)
        self._offsets = np.minimum(
            concat_ranges(np.zeros_like(passages), n_windows) * width, last_offsets
        )
        starts = words.offsets[self._items] + self._offsets
        windows = words.values[starts[:, None] + np.arange(width)]

        keys = self._hasher.keys(windows)
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._windows = order // keys.shape[1]
        self._known_keys = _HashPrefilter(self._keys)
        self._known_pairs = _HashPrefilter(distinct(_hash_bigrams(windows).ravel()))

    def collisions(
        self, words: Runs, bigrams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text positions, passage indices and window offsets of hash collisions."""
        positions = self._possible_places(len(words.values), bigrams)
        batch_size = max(_CELLS_PER_STEP // len(self._hasher.walks), 1)
        for batch in (
            positions[start : start + batch_size]
            for start in range(0, len(positions), batch_size)
        ):
            text_ends = words.offsets[np.searchsorted(words.offsets, batch, "right")]
            word_indices = batch[:, None] + np.arange(self._hasher.width)
            within_text = word_indices < text_ends[:, None]
            keys = self._hasher.keys(
                words.values.take(word_indices, mode="clip") * within_text
            )
            rows, walks = np.nonzero(self._known_keys.may_hold(keys))
            bucket_starts = np.searchsorted(self._keys, keys[rows, walks])
            bucket_sizes = (
                np.searchsorted(self._keys, keys[rows, walks], "right") - bucket_starts
            )
            for chunk in chunk_by_size(bucket_sizes, _CELLS_PER_STEP):
                windows = self._windows[
                    concat_ranges(bucket_starts[chunk], bucket_sizes[chunk])
                ]
                hits = (
                    np.repeat(batch[rows[chunk]], bucket_sizes[chunk])
                    * len(self._items)
                    + windows
                )
                hit_positions, windows = np.divmod(distinct(hits), len(self._items))
                yield hit_positions, self._items[windows], self._offsets[windows]

    def _possible_places(self, n_words: int, bigrams: np.ndarray) -> np.ndarray:
        """Return the start positions of windows with enough indexed bigrams to be worth hashing.

        An edit introduces at most two new bigrams, so this filter has no false negatives.
        """
        n_bigrams = self._hasher.width - 1
        is_indexed = np.zeros(n_words + n_bigrams, np.int32)
        is_indexed[1:n_words] = self._known_pairs.may_hold(bigrams)
        prefix_sums = np.cumsum(is_indexed, out=is_indexed)
        return np.flatnonzero(
            prefix_sums[n_bigrams:] - prefix_sums[:n_words]
            >= n_bigrams - 2 * self._edits
        )


class _HashPrefilter:
    """A fast membership test for a set of hashes, with a false positive rate of about 1%."""

    def __init__(self, hashes: np.ndarray):
        bits = (_PREFILTER_SLOTS_PER_HASH * len(hashes) + 1).bit_length()
        self._shift = 64 - bits
        self._present = np.zeros(1 << bits, bool)
        self._present[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._present.take((hashes >> self._shift).view(np.int64))


def _extract_passages(
    texts: pa.Array, item_words: Runs, excerpt_words: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's start in ``item_words``, its length, and whether it allows edits.

    Full items come first, then their long lines, then their n-grams of ``excerpt_words`` words.
    """
    starts = [item_words.offsets[:-1]]
    lengths = [item_words.lengths]
    n_ngrams = 0
    if excerpt_words:
        lines_by_item = pc.split_pattern(texts.fill_null(""), "\n")
        lines = hash_normalized_words(lines_by_item.flatten())
        item_lengths = item_words.lengths[
            pc.list_parent_indices(lines_by_item).to_numpy()
        ]
        is_long_line = (lines.lengths >= excerpt_words) & (lines.lengths < item_lengths)
        ngram_counts = np.where(
            item_words.lengths > excerpt_words,
            item_words.lengths - excerpt_words + 1,
            0,
        )
        n_ngrams = ngram_counts.sum()
        starts += [
            lines.offsets[:-1][is_long_line],
            concat_ranges(item_words.offsets[:-1], ngram_counts),
        ]
        lengths += [lines.lengths[is_long_line], np.full(n_ngrams, excerpt_words)]
    starts = np.concatenate(starts)
    lengths = np.concatenate(lengths)
    return starts, lengths, np.arange(len(starts)) < len(starts) - n_ngrams


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return words[..., :-1] * GOLDEN_RATIO_64 + words[..., 1:]


def _align_passages(
    passages: Runs,
    indices: np.ndarray,
    text: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edit distance, start and end of each passage's best match in ``text[low:high]``.

    This is a semi-global alignment. The edit-distance table is filled one passage word at a time
    for all candidates, which must be sorted longest first. A cell encodes ``edits * radix + start``.
    """
    lengths = passages.lengths[indices]
    columns = np.arange((high - low).max(initial=0) + 1)
    radix = len(columns)
    offsets = passages.offsets[indices]
    segments = text.take(low[:, None] + columns[:-1], mode="clip")
    table = np.tile(columns, (len(indices), 1))
    for position in range(lengths[0]):
        n_active = np.count_nonzero(lengths > position)
        cells = table[:n_active]
        mismatches = (
            segments[:n_active] != passages.values[offsets[:n_active] + position, None]
        )
        diagonal = cells[:, :-1] + mismatches * radix
        cells += radix
        np.minimum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells[:] = (
            np.minimum.accumulate(cells - columns * radix, axis=1) + columns * radix
        )
    ends = np.where(columns <= (high - low)[:, None], table, table.max() + 1).argmin(
        axis=1
    )
    edits, starts = np.divmod(table[np.arange(len(indices)), ends], radix)
    return edits, low + starts, low + ends
