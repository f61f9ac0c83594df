"""Persistence of fitted models as plain arrays, for reuse across Spark applications.

Each save creates the next numbered version in the model's folder. Nothing is pickled.
"""

import io
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from gavel.sources.folders import Folder

ARRAYS_FILE = "arrays.npz"


def get_current_version(spark: SparkSession, folder: str) -> Folder:
    """Return the latest complete version in ``folder``."""
    if not (versions := Folder(spark, folder).versions()):
        raise FileNotFoundError(f"Nothing has been saved completely in {folder}.")
    return versions[-1]


def write_arrays(version: Folder, arrays: Mapping[str, Any]) -> None:
    """Write named arrays, sequences and scalars to a new version."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    version.write_bytes(ARRAYS_FILE, buffer.getvalue())


def read_arrays(version: Folder) -> dict[str, Any]:
    """Read the values saved by ``write_arrays``. Sequences are returned as arrays."""
    if (content := version.read_bytes(ARRAYS_FILE)) is None:
        raise FileNotFoundError(f"{version.path} holds no model.")
    with np.load(io.BytesIO(content)) as archive:
        return {
            name: array if array.ndim else array.item()
            for name, array in archive.items()
        }
