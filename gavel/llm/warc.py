"""Archive web pages as dictionary-compressed WARC files, deduplicating large payloads.

Each task writes its own files. Every file embeds a dictionary trained on its first records, so it
can be read independently. Page ids are stored in the extension fields ``Page-ID`` and
``Refers-To-Page-ID``.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gavel.llm import shared_files
from gavel.llm.batches import map_batches, map_text_batches
from gavel.llm.warc_format import (
    ArchiveReader,
    ArchiveWriter,
    Record,
    format_header,
    split_header,
    train_dictionary,
)
from gavel.operators.skew import skew_aware_join
from gavel.runtime import materialize
from gavel.sources import task_files
from gavel.sources.folders import Folder

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
    }
)
UNKNOWN_URL = "about:blank"
DICTIONARY_TRAINING_BYTES = 2 << 20
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id gets a response record and the others get revisit records. Files roll over once they reach
    ``archive_bytes``. Records are timestamped with ``captured_at``, which defaults to now.

    Pages are never truncated, and a null ``html`` becomes an empty payload. A null or empty ``url``
    becomes ``about:blank``, and invalid URL characters are percent-encoded. A row with a null id is
    always a response, and duplicate rows each get a record. Empty input produces no archives, and
    any other columns are ignored.
    """
    uri = shared_files.prepare_folder(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_fn = partial(_write_files, uri, date, archive_bytes)
    files = map_text_batches(
        _with_originals(pages, min_revisit_bytes), write_fn, "name string, bytes long"
    )
    shared_files.write_manifest(files, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's records as ``RECORD_SCHEMA`` rows, each with its ``archive`` and ``offset``.

    The length and hex SHA-1 digest always describe the full payload, although ``payload`` is null
    for revisit records. Reading fails if a payload does not match its record's digest.
    """
    read_fn = partial(_read_files, Folder(spark, folder).uri())
    return map_batches(
        shared_files.read_manifest(spark, folder),
        read_fn,
        from_arrow_schema(RECORD_SCHEMA),
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column identifying the canonical page for each duplicated payload."""
    # Records carry a SHA-1 digest, but SHA-1 collisions can be forged, so deduplicate on SHA-256.
    can_dedupe = (octet_length("text") >= min_revisit_bytes) & col(
        "page_id"
    ).isNotNull()
    hashed_df = pages.select(
        col("page_id").cast("long"), "url", coalesce("html", lit("")).alias("text")
    ).withColumn("content", when(can_dedupe, unhex(sha2("text", 256))))
    duplicates_df = materialize(
        hashed_df.groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("content").alias("count"),
        )
        .where("count > 1")
    )
    originals = duplicates_df.drop("count")
    counts = duplicates_df.drop("original")
    return skew_aware_join(
        hashed_df, originals, ["content"], "left", ["page_id", "url"], counts
    ).drop("content")


def _write_files(
    uri: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _page_to_record(page, date).to_bytes()
        for batch in batches
        for page in batch.to_pylist()
    )
    while training_records := _take_bytes(
        records, min(DICTIONARY_TRAINING_BYTES, archive_bytes)
    ):
        name = f"{shared_files.task_attempt_file_name()}.warc.zst"
        with task_files.create(f"{uri}/{name}") as file:
            writer = ArchiveWriter(file, train_dictionary(training_records))
            for record in training_records:
                writer.append(record)
            while writer.size < archive_bytes and (record := next(records, None)):
                writer.append(record)
        yield pa.record_batch({"name": [name], "bytes": [writer.size]})


def _take_bytes(records: Iterator[bytes], byte_budget: int) -> list[bytes]:
    batch = []
    while byte_budget > 0 and (record := next(records, None)):
        batch.append(record)
        byte_budget -= len(record)
    return batch


def _page_to_record(page: dict, date: str) -> Record:
    payload = page["text"].encode()
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    http_header = format_header(
        b"HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )

    def get_target_uri(row: dict) -> str:
        return quote(row["url"] or UNKNOWN_URL, safe=punctuation)

    def make_record_id(row: dict) -> str:
        name = f"{get_target_uri(row)} {row['page_id']} {date} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": get_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    original = page["original"] or page
    if original["page_id"] == page["page_id"]:
        return Record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": get_target_uri(original),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original["page_id"],
    }
    return Record(fields | revisit_fields, http_header)


def _read_files(
    uri: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for name in chain.from_iterable(batch["name"].to_pylist() for batch in manifest):
        with task_files.open_random_access(f"{uri}/{name}") as file:
            for offset, record in ArchiveReader(file):
                rows.append(
                    _record_to_row(record) | {"archive": name, "offset": offset}
                )
                buffered_bytes += len(record.block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(record: Record) -> dict:
    fields, (http_fields, payload) = record.fields, split_header(record.block)
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }
