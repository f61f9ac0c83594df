"""Read and write WARC 1.1 records in Zstandard-compressed files with an embedded dictionary.

A file starts with a skippable frame containing the dictionary. Each record is compressed as a
separate frame, which allows random access by offset while the dictionary captures markup common to
the pages. This layout follows the IIPC ``.warc.zst`` specification.
"""

import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

WARC_VERSION = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 112_640
COMPRESSION_LEVEL = 3

_SKIPPABLE_HEADER = struct.Struct("<II")
_SAMPLE_BYTES = 16 << 10
_MIN_SAMPLES = 32
_READ_BYTES = 16 << 10


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: Mapping[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record in uncompressed WARC format."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        return b"".join([format_header(WARC_VERSION, fields), self.block, BLANK_LINE])

    @classmethod
    def parse(cls, content: bytes) -> "Record":
        """Parse ``content``, which must contain exactly one record."""
        fields, body = split_header(content)
        length = int(fields.pop("Content-Length"))
        if not content.startswith(b"WARC/1.") or body[length:] != BLANK_LINE:
            raise ValueError("A frame does not hold exactly one WARC record.")
        return cls(fields, body[:length])


def format_header(start_line: bytes, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return start_line + lines.encode() + BLANK_LINE


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its header fields and the remaining bytes."""
    header, _, body = message.partition(BLANK_LINE)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name: value.strip() for name, _, value in lines}, body


def train_dictionary(records: Sequence[bytes]) -> bytes:
    """Train a compression dictionary on ``records``, capped at about 5% of their total size."""
    samples = [
        record[start : start + _SAMPLE_BYTES]
        for record in records
        for start in range(0, len(record), _SAMPLE_BYTES)
    ]
    dict_size = min(DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 20))
    # Training fails with too few samples but accepts duplicates, so repeat them up to the minimum.
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


class ArchiveWriter:
    """Appends compressed records to a new archive file."""

    def __init__(self, file: BinaryIO, dictionary: bytes):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        header = _SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(dictionary))
        self.size = file.write(header + dictionary)

    def append(self, record: bytes) -> None:
        """Compress and write a record as a separate frame."""
        self.size += self._file.write(self._compressor.compress(record))


class ArchiveReader:
    """Reads records from a seekable archive file, sequentially or by offset."""

    def __init__(self, file: BinaryIO):
        self._file = file
        magic, length = _SKIPPABLE_HEADER.unpack(file.read(_SKIPPABLE_HEADER.size))
        if magic != DICTIONARY_MAGIC:
            raise ValueError("The archive does not start with a dictionary.")
        dictionary = zstandard.ZstdCompressionDict(file.read(length))
        self._decompressor = zstandard.ZstdDecompressor(dictionary)
        self._first = file.tell()
        self._end = file.seek(0, 2)

    def __iter__(self) -> Iterator[tuple[int, Record]]:
        offset = self._first
        while offset < self._end:
            record, next_offset = self._read_frame(offset)
            yield offset, record
            offset = next_offset

    def record_at(self, offset: int) -> Record:
        """Read the record whose frame starts at ``offset``."""
        return self._read_frame(offset)[0]

    def _read_frame(self, offset: int) -> tuple[Record, int]:
        self._file.seek(offset)
        decompressor = self._decompressor.decompressobj()
        chunks = []
        while not decompressor.eof:
            if not (compressed := self._file.read(_READ_BYTES)):
                raise ValueError("The archive ends inside a record.")
            chunks.append(decompressor.decompress(compressed))
        return Record.parse(b"".join(chunks)), self._file.tell() - len(
            decompressor.unused_data
        )
