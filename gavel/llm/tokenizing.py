"""Encode text with a pretrained tokenizer, caching token ids to avoid re-tokenizing words."""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gavel.llm.texts import (
    Runs,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)

# Larger chunks have a higher share of duplicate words.
CHUNK_BYTES = 2 << 20
MEMO_BYTES = 32 << 20
# Overhead per cache entry: a hash, an index and two offsets.
_CACHE_ENTRY_BYTES = 20
_WORDS_PER_CALL = 4096
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

_SPACES = b" \n"
_PUNCTUATION = b"!#$%&*,.:;?"
# Tokenizer steps whose output is unchanged if the text is first split at word boundaries.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LEVEL_TRANSFORMS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes each text as token ids followed by ``end_id``. Can be serialized to executors."""

    definition: Broadcast
    end_id: int
    id_limit: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "DocumentEncoder":
        """Load and broadcast a ``tokenizers`` JSON file, so it only has to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), end_id, max_id + 1)

    def encode(self, texts: pa.Array) -> Runs:
        """Return each text's uint32 token ids. A null or empty text yields only ``end_id``."""
        ids = _get_word_encoder(self.definition.value).encode(texts)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Runs(terminated_ids, lengths_to_offsets(ids.lengths + 1))


class WordEncoder:
    """Caching encoder that matches the tokenizer's full-text output, without adding special tokens.

    Texts are split only where the tokenizer is guaranteed to split them too, and each word's token
    ids are cached. If any tokenizer step is not known to be safe for this, texts are not split.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _supports_word_level_encoding(json.loads(definition))
        self._memo = _WordCache(MEMO_BYTES)

    def encode(self, texts: pa.Array) -> Runs:
        """Return the token ids of each text."""
        utf8 = to_utf8_bytes(texts)
        is_boundary = np.zeros(len(utf8.values) + 1, bool)
        if self._wordwise:
            is_boundary[2:-1] = _word_boundary_mask(utf8.values)
        is_boundary[utf8.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Runs(utf8.values, boundaries).to_binary().dictionary_encode()
        distinct_word_tokens = self._ids_of(words.dictionary)
        word_indices = words.indices.to_numpy()
        lengths = distinct_word_tokens.lengths[word_indices]
        ids = distinct_word_tokens.values[
            concat_ranges(distinct_word_tokens.offsets[word_indices], lengths)
        ]
        return Runs(
            ids, lengths_to_offsets(lengths)[np.searchsorted(boundaries, utf8.offsets)]
        )

    def _ids_of(self, words: pa.Array) -> Runs:
        utf8 = to_utf8_bytes(words.view(pa.string()))
        hashes = hash_spans(utf8, utf8.offsets[:-1], utf8.offsets[1:]).values
        cached_ids = self._memo.get(words, hashes)
        cache_misses = np.flatnonzero(
            cached_ids.is_null().to_numpy(zero_copy_only=False)
        )
        new_words = words.take(cache_misses)
        new_ids = self._tokenize(new_words)
        self._memo.add(new_words, hashes[cache_misses], new_ids)
        indices = np.arange(len(words))
        indices[cache_misses] = len(words) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([cached_ids, new_ids]).take(indices)
        return Runs(ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        ids = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            encodings = self._tokenizer.encode_batch_fast(
                [word.decode(errors="replace") for word in batch],
                add_special_tokens=False,
            )
            ids.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(ids)


class _WordCache:
    """Word-to-token-ids cache backed by flat arrays, which use a third of the memory of a dict.

    Words are looked up by hash and compared bytewise to rule out collisions. Frequent words tend to
    appear early, so there is no eviction: a full cache stops accepting entries.
    """

    def __init__(self, capacity_bytes: int):
        self._room = capacity_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    def get(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Return the token ids of each word, or null on a cache miss."""
        if not len(self._words):
            return pa.nulls(len(words), _TOKEN_IDS_TYPE)
        indices = self._places.take(np.searchsorted(self._hashes, hashes), mode="clip")
        is_miss = pc.not_equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        return self._ids.take(pa.array(indices, mask=is_miss))

    def add(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Cache as many of the given words as fit in the remaining capacity."""
        sizes = (
            pc.binary_length(words).to_numpy()
            + 4 * pc.list_value_length(ids).to_numpy()
        )
        cumulative_bytes = np.cumsum(sizes + _CACHE_ENTRY_BYTES, dtype=np.int64)
        if not (count := int(np.searchsorted(cumulative_bytes, self._room, "right"))):
            return
        self._room -= cumulative_bytes[count - 1]
        order = np.argsort(hashes[:count])
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._places = np.insert(
            self._places, insert_positions, len(self._words) + order
        )
        self._words = pa.concat_arrays([self._words, words[:count]])
        self._ids = pa.concat_arrays([self._ids, ids[:count]])
        # Arrow's allocator would otherwise retain the memory of the replaced arrays.
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _get_word_encoder(definition: str) -> WordEncoder:
    """Return one encoder per Python worker, so all of the worker's tasks share its cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` marking bytes that directly follow a guaranteed word end.

    These are spaces or newlines after a visible one- or two-byte character, and punctuation after
    an ASCII letter.
    """
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    current_byte = data[2:]
    after_visible = (prev_byte - ord("!") < 94) | (lead_byte - 0xC3 < 0xE0 - 0xC3)
    after_letter = (prev_byte | 0x20) - ord("a") < 26
    return after_visible & _isin(current_byte, _SPACES) | after_letter & _isin(
        current_byte, _PUNCTUATION
    )


def _isin(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for value in byte_values:
        mask |= data == value
    return mask


def _supports_word_level_encoding(definition: dict) -> bool:
    def get_steps(stage: dict | None) -> list[dict]:
        return (
            stage.get("normalizers") or stage.get("pretokenizers") or [stage]
            if stage
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        has_no_delimiters = set(token["content"].encode()).isdisjoint(
            _SPACES + _PUNCTUATION
        )
        return has_no_delimiters and not is_context_sensitive

    pipeline = get_steps(definition["normalizer"]) + get_steps(
        definition["pre_tokenizer"]
    )
    return (
        any(matches_any(step, _WORD_LEVEL_SPLITTERS) for step in pipeline)
        and all(
            matches_any(step, _WORD_LEVEL_SPLITTERS + _WORD_LEVEL_TRANSFORMS)
            for step in pipeline
        )
        and all(map(is_split_safe, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )
