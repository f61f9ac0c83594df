"""Batches of texts represented as flat NumPy arrays of bytes, word hashes and n-gram hashes.

Hashes are 64-bit and depend only on the input bytes, so they are consistent across tasks. Null
texts are treated as empty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")
# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LANE_BYTES = 8
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE_BYTES + 1)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Runs:
    """A ragged array with one run of values per text; run ``i`` starts at ``offsets[i]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each run."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the run that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> "Runs":
        """Filter the values of each run by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Runs(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per run."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per run, without copying the bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, data_buffer]
        )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into contiguous chunks that exceed ``target_size`` by at most one element."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order; faster than ``np.unique`` on hashes."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def to_utf8_bytes(texts: pa.Array, suffix: str = "") -> Runs:
    """Return the UTF-8 bytes of each text with ``suffix`` appended."""
    texts = texts.cast(pa.string()).fill_null("")
    if suffix:
        texts = pc.binary_join_element_wise(texts, suffix, "")
    if not len(texts):
        return Runs(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Runs(values, offsets - offsets[0])


def normalize_texts(texts: pa.Array, digits: bool = True) -> Runs:
    """Return each text's lowercased bytes, with a trailing space and spaces for punctuation.

    This covers ASCII, Latin-1 and Unicode's General Punctuation block, such as curly quotes.
    """
    text_bytes = to_utf8_bytes(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), " "
    )
    data = text_bytes.values
    is_word_byte = (data - ord("a") < 26) | (data >= 0x80)
    if digits:
        is_word_byte |= data - ord("0") < 10
    latin1_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    is_word_byte[latin1_starts[:, None] + np.arange(2)] = False
    is_word_byte[
        three_byte_starts[data[three_byte_starts + 1] <= 0x81, None] + np.arange(3)
    ] = False
    return Runs((data - SPACE) * is_word_byte + SPACE, text_bytes.offsets)


def find_word_spans(text_bytes: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words separated by ASCII whitespace.

    Each text must end in whitespace, so that no word spans two texts.
    """
    is_word_byte = (text_bytes.values != SPACE) & (text_bytes.values - ord("\t") > 4)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def hash_spans(text_bytes: Runs, starts: np.ndarray, ends: np.ndarray) -> Runs:
    """Hash the bytes of each span, reading eight bytes at a time."""
    padded = np.concatenate([text_bytes.values, np.zeros(_LANE_BYTES, np.uint8)])
    lanes = np.ndarray(len(text_bytes.values) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = lanes[starts] & _LANE_MASKS[np.minimum(sizes, _LANE_BYTES)]
    hashes = mix64(hashes + sizes.view(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero(sizes > _LANE_BYTES)
    for offset in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
        remaining = sizes[pending] - offset
        lane = (
            lanes[starts[pending] + offset]
            & _LANE_MASKS[np.minimum(remaining, _LANE_BYTES)]
        )
        hashes[pending] = mix64(hashes[pending] ^ lane)
        pending = pending[remaining > _LANE_BYTES]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(padded[starts[span] : ends[span]])
    return Runs(hashes, np.searchsorted(starts, text_bytes.offsets))


def words(texts: pa.Array) -> Runs:
    """Hash the words separated by ASCII whitespace, without normalization."""
    text_bytes = to_utf8_bytes(texts, " ")
    return hash_spans(text_bytes, *find_word_spans(text_bytes))


def hash_normalized_words(texts: pa.Array) -> Runs:
    """Hash the words of each text, ignoring case and punctuation."""
    text_bytes = normalize_texts(texts)
    return hash_spans(text_bytes, *find_word_spans(text_bytes))


def hash_ngrams(tokens: Runs, size: int) -> Runs:
    """Hash each text's n-grams of ``size`` tokens; a text with fewer tokens has none."""
    count = max(len(tokens.values) - size + 1, 0)
    hashes = np.full(count, size, np.uint64)
    for shift in range(size):
        hashes *= GOLDEN_RATIO_64
        hashes += tokens.values[shift : shift + count]
    lengths = np.maximum(tokens.lengths - size + 1, 0)
    within_text = np.ones(len(tokens.values), bool)
    within_text[
        concat_ranges(tokens.offsets[:-1] + lengths, tokens.lengths - lengths)
    ] = False
    return Runs(mix64(hashes[within_text[:count]]), lengths_to_offsets(lengths))
