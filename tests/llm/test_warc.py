"""Tests for WARC archive round trips and byte-level format compliance. All pages are synthetic."""

import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PySparkException

from gavel.llm.warc import read_archives, write_archives
from gavel.llm.warc_format import ArchiveReader, ArchiveWriter, Record, train_dictionary
from tests.builders import collect_column, collect_tuples
from tests.llm.builders import EDGE_CASE_TEXTS, prose, table, add_conflicting_columns

HTML_TEMPLATE = (
    f"<html><head><title>{prose('title', 40)}</title></head><body>{{}}</body></html>"
)


def make_pages_df(spark, rows):
    return table(spark, "page_id long, url string, html string", rows)


def make_numbered_pages_df(spark, bodies):
    return make_pages_df(
        spark, [(n, f"https://example.com/{n}", body) for n, body in enumerate(bodies)]
    )


def test_round_trip_preserves_payloads_and_deduplicates_large_ones(
    unbroadcast, tmp_path
):
    warc_like_body = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    bodies = ["é" * 500, "é" * 499 + "e"] * 3 + [
        *EDGE_CASE_TEXTS,
        warc_like_body,
        prose("long", 800_000),
    ]
    write_archives(
        make_numbered_pages_df(unbroadcast, bodies), str(tmp_path / "the crawl")
    )
    records = (
        read_archives(unbroadcast, str(tmp_path / "the crawl"))
        .orderBy("page_id")
        .collect()
    )
    assert len(records) == len(bodies)
    for record, payload in zip(records, ((body or "").encode() for body in bodies)):
        expected = (
            ("revisit", 4, None)
            if record.page_id in (0, 2)
            else ("response", None, payload)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()


def test_archive_has_dictionary_frame_then_one_frame_per_record(spark, tmp_path):
    bodies = [HTML_TEMPLATE.format(prose(seed, 10)) for seed in range(300)] + [
        "x" * 1000
    ] * 2
    captured_at = datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)
    write_archives(
        make_numbered_pages_df(spark, bodies).coalesce(1), str(tmp_path), captured_at
    )
    (content,) = (path.read_bytes() for path in tmp_path.glob("*.warc.zst"))
    magic, length = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + length])
    offsets = collect_column(read_archives(spark, str(tmp_path)), "offset")
    assert magic == 0x184D2A5D and offsets[0] == 8 + length

    frames = [content[start:end] for start, end in zip(offsets, [*offsets[1:], None])]
    assert {zstandard.get_frame_parameters(frame).dict_id for frame in frames} == {
        dictionary.dict_id()
    }
    records = [
        zstandard.ZstdDecompressor(dictionary).decompress(frame) for frame in frames
    ]
    assert len(content) < 0.6 * sum(
        len(zstandard.compress(record)) for record in records
    )
    assert records[0].startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert records[0].endswith(f"\r\n\r\n{bodies[0]}\r\n\r\n".encode())

    revisit, response = (
        ArchiveReader(io.BytesIO(content)).record_at(offset) for offset in offsets[-2:]
    )
    assert revisit.fields["WARC-Refers-To"] == response.fields["WARC-Record-ID"]
    assert revisit.fields["WARC-Date"] == "2024-01-02T03:04:05Z"


def test_handles_edge_case_ids_and_urls_and_conflicting_columns(spark, tmp_path):
    body = "x" * 1000
    url = "http://example.com/é a\r\nWARC-Type: forged"
    rows = [(0, None, body), (0, None, body), (-1, url, body), (None, "", body)]
    write_archives(
        add_conflicting_columns(make_pages_df(spark, rows), "text content original"),
        str(tmp_path),
    )
    assert collect_tuples(
        read_archives(spark, str(tmp_path)), "page_id", "url", "refers_to"
    ) == [
        (None, "about:blank", None),
        (-1, "http://example.com/%C3%A9%20a%0D%0AWARC-Type:%20forged", 0),
        *[(0, "about:blank", None)] * 2,
    ]


def test_archives_roll_over_and_duplicate_pages_do_not_skew_tasks(
    unbroadcast, tmp_path
):
    write_archives(
        make_numbered_pages_df(unbroadcast, ["x" * 1000] * 800),
        str(tmp_path),
        archive_bytes=5000,
    )
    archive_names = collect_column(read_archives(unbroadcast, str(tmp_path)), "archive")
    task_ids = [name.split("-")[1] for name in archive_names]
    assert len(archive_names) == 800 and len(set(archive_names)) > len(set(task_ids))
    assert max(map(task_ids.count, set(task_ids))) < 0.3 * 800


def test_truncated_or_corrupt_archive_raises(spark, tmp_path):
    record = Record({"WARC-Type": "resource"}, b"abc").to_bytes()
    buffer = io.BytesIO()
    ArchiveWriter(buffer, train_dictionary([record])).append(record)
    with pytest.raises(ValueError, match="ends inside"):
        list(ArchiveReader(io.BytesIO(buffer.getvalue()[:-2])))

    write_archives(make_numbered_pages_df(spark, [prose(1)]), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.zst")
    # Deliberately overwrite the frame's checksum.
    path.write_bytes(path.read_bytes()[:-4] + b"oops")
    with pytest.raises(PySparkException, match="checksum"):
        read_archives(spark, str(tmp_path)).collect()
