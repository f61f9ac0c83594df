"""Direct file I/O from Python tasks, for formats that Spark has no writer for."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
ARROW_SCHEMES = {"s3a": "s3"}
_BUFFER_BYTES = 1 << 16


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing, given a URI in the format returned by ``Folder.uri``."""
    file_system, path = _locate(uri)
    return file_system.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map if local and range reads otherwise."""
    file_system, path = _locate(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )
