"""Store a tokenized corpus as flat binary files that a training loop can memory-map.

The corpus is split into shards of consecutive documents. Each shard has three little-endian files:

- ``NAME.ids``: all token ids, as uint16 if they fit and uint32 otherwise;
- ``NAME.offsets``: each document's start offset, followed by the final end offset, as uint64;
- ``NAME.documents``: the document ids, as int64. Documents with a null id come first.

The manifest lists the shards in order. Its prefix sums ``token_base`` and ``document_base`` give
each shard's global offset in the corpus, so no task has to wait for earlier ones.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from gavel.llm import shared_files
from gavel.llm.batches import map_batches, map_text_batches
from gavel.llm.texts import Runs, chunk_by_size
from gavel.llm.tokenizing import CHUNK_BYTES, DocumentEncoder
from gavel.runtime import materialize
from gavel.sources import task_files
from gavel.sources.folders import Folder

SHARD_SUFFIXES = ("ids", "offsets", "documents")
_SHARDS_SCHEMA = "name string, id_bytes long, n_documents long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame, folder: str, encoder: DocumentEncoder
) -> None:
    """Tokenize all texts and write the token ids to a new folder, sorted by ascending ``doc_id``.

    Writes at most one shard per shuffle partition. Documents are never truncated, and a null or
    empty text yields only the end token. Null ids sort first, and duplicate ids are ordered by a
    hash of the text. Empty input produces an empty manifest, and any other columns are ignored.
    """
    uri = shared_files.prepare_folder(documents.sparkSession, folder)
    sort_keys = ["doc_id", "text_hash"]
    sorted_df = (
        documents.select(
            col("doc_id").cast("long"), "text", xxhash64("text").alias(sort_keys[1])
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = map_text_batches(
        sorted_df, partial(_write_shard, uri, encoder), _SHARDS_SCHEMA, CHUNK_BYTES
    )
    preceding_window = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    base_offsets = {
        "token_base": coalesce(F.sum("n_tokens").over(preceding_window), lit(0)),
        "document_base": coalesce(F.sum("n_documents").over(preceding_window), lit(0)),
    }
    shared_files.write_manifest(materialize(shards).withColumns(base_offsets), folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values, regardless of their width on disk.
    """
    read_fn = partial(_read_shards, Folder(spark, folder).uri())
    return map_batches(
        shared_files.read_manifest(spark, folder), read_fn, _DOCUMENTS_SCHEMA
    )


class MemoryMappedTokens:
    """Random-access reader over the token files in a mounted folder, for training processes.

    Only the manifest is loaded. Shards are memory-mapped, so a read loads only the pages it touches.
    """

    def __init__(self, folder: str):
        shards = pq.read_table(f"{folder}/{shared_files.MANIFEST_NAME}").sort_by(
            "token_base"
        )
        self._folder = folder
        self._shards = shards.to_pylist()
        self._token_bases = shards["token_base"].to_numpy()
        self._document_bases = shards["document_base"].to_numpy()
        self.n_tokens = sum(shard["n_tokens"] for shard in self._shards)
        self.n_documents = sum(shard["n_documents"] for shard in self._shards)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, which may span documents and shards."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"{start} to {end} is not within the {self.n_tokens} tokens."
            )
        chunks = [np.zeros(0, np.uint32)]
        while start < end:
            shard = self._shard_at(self._token_bases, start)
            ids = self._map(shard, "ids", shard["id_bytes"])
            base = shard["token_base"]
            if len(ids) != shard["n_tokens"]:
                raise ValueError(
                    f"{shard['name']} does not have the size that was written."
                )
            chunks.append(ids[start - base : end - base])
            start += len(chunks[-1])
        return np.concatenate(chunks)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index in the corpus."""
        if not 0 <= index < self.n_documents:
            raise IndexError(f"{index} is not within the {self.n_documents} documents.")
        shard = self._shard_at(self._document_bases, index)
        start, end = self._map(shard, "offsets", 8)[index - shard["document_base"] :][
            :2
        ].tolist()
        return self.tokens(shard["token_base"] + start, shard["token_base"] + end)

    def _shard_at(self, base_offsets: np.ndarray, index: int) -> dict:
        return self._shards[np.searchsorted(base_offsets, index, "right") - 1]

    def _map(self, shard: dict, suffix: str, itemsize: int) -> np.ndarray:
        return np.memmap(
            f"{self._folder}/{shard['name']}.{suffix}", f"<u{itemsize}", "r"
        )


def _write_shard(
    uri: str, encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    name = shared_files.task_attempt_file_name()
    id_bytes = 2 if encoder.id_limit <= 1 << 16 else 4
    n_documents = n_tokens = 0
    with ExitStack() as stack:
        ids_file, offsets_file, documents_file = (
            stack.enter_context(task_files.create(f"{uri}/{name}.{suffix}"))
            for suffix in SHARD_SUFFIXES
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            encoded = encoder.encode(batch["text"])
            ids_file.write(encoded.values.astype(f"<u{id_bytes}"))
            offsets_file.write((n_tokens + encoded.offsets[1:]).astype("<u8"))
            documents_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents += len(encoded)
            n_tokens += len(encoded.values)
    shard = {
        "name": name,
        "id_bytes": id_bytes,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([shard])


def _read_shards(
    uri: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with ExitStack() as stack:
            ids_file, offsets_file, documents_file = (
                stack.enter_context(
                    task_files.open_random_access(f"{uri}/{shard['name']}.{suffix}")
                )
                for suffix in SHARD_SUFFIXES
            )
            offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
            non_null_ids = pa.array(np.frombuffer(documents_file.read(), "<i8"))
            null_ids = pa.nulls(shard["n_documents"] - len(non_null_ids), pa.int64())
            doc_ids = pa.concat_arrays([null_ids, non_null_ids])
            for chunk in chunk_by_size(np.diff(offsets), _TOKENS_PER_BATCH):
                bounds = offsets[chunk.start : chunk.stop + 1]
                buffer = ids_file.read_buffer(
                    (bounds[-1] - bounds[0]) * shard["id_bytes"]
                )
                token_ids = np.frombuffer(buffer, f"<u{shard['id_bytes']}").astype(
                    "<u4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[chunk],
                        "start": shard["token_base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": Runs(token_ids, bounds - bounds[0]).to_binary(),
                    }
                )
