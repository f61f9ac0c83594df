"""Batch and streaming readers for the landing zone: raw JSON or CSV files, and Parquet data."""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, unix_micros
from pyspark.sql.types import StructType

from gavel import schemas
from gavel.functions import times
from gavel.runtime import (
    repartition_to_cores,
    estimate_size_bytes,
    session_setting,
    ship_library,
    create_small_df,
)
from gavel.sources import task_files
from gavel.sources.folders import Folder

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
)
# By default Spark ignores files over a week older than the newest, which can skip moved files.
_MAX_FILE_AGE = "100000d"
_BYTES_PER_TASK = 1 << 23
_PARALLEL_DISCOVERY_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)
_MAX_INT = 2**31 - 1


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each landed file as one ``(file_name, body)`` row.

    ``location`` is a folder of UTF-8 files, a glob of such folders, or an archive of these rows if
    it ends in ``.parquet``. For folders, downstream filters on the file name are pushed down, so
    only matching files are opened.
    """
    if location.rstrip("/").endswith(".parquet"):
        return repartition_to_cores(read_rows(spark, location, schemas.LANDED_FILES))
    files_df = _decode_files(spark.read.format("binaryFile").load(location))
    return files_df.union(empty_files(spark, location))


def read_file_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the files that land in ``folder``, oldest first, up to ``max_files`` per micro-batch.

    A zero-byte file triggers a micro-batch but produces no row; see :func:`empty_files`.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _decode_files(reader.load(folder, **_build_stream_options(max_files)))


def driver_side_listing(spark: SparkSession, folder: str) -> AbstractContextManager:
    """Make streams started in a ``with`` block list a locally mounted ``folder`` on the driver.

    Spark lists a watched folder on the driver, then runs a job to refetch each new file's status.
    That only helps on remote storage, where a lookup costs more than sending its result back.
    """
    is_mounted = Folder(spark, folder).uri().startswith("file:")
    return (
        session_setting(spark, _PARALLEL_DISCOVERY_THRESHOLD_KEY, _MAX_INT)
        if is_mounted
        else nullcontext()
    )


def rebalance_files_by_size(files_df: DataFrame) -> DataFrame:
    """Coalesce partitions by total size, as Spark starts a task per 32 files, however small."""
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.coalesce(
        min(max(num_cores, estimate_size_bytes(files_df) // _BYTES_PER_TASK), _MAX_INT)
    )


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a row for each zero-byte file, since Spark's readers skip these files."""
    rows = ((name, "") for name in Folder(spark, folder).empty_files())
    return create_small_df(spark, rows, schemas.LANDED_FILES)


def unpack_files(archive_df: DataFrame, folder: str) -> None:
    """Write each ``(file_name, body)`` row as a file into a shared folder, from the executors."""
    target = Folder(archive_df.sparkSession, folder)
    target.make()
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(
                batch["file_name"].to_pylist(), batch["body"].fill_null("")
            ):
                # Escape the name to prevent path traversal and stop Spark treating it as hidden.
                safe_name = re.sub(
                    r"^[._]|[/:]", lambda match: f"%{ord(match[0]):02X}", name
                )
                with task_files.create(f"{uri}/{safe_name}") as file:
                    file.write(body.as_buffer())
            yield batch.select(["file_name"])

    ship_library(archive_df.sparkSession)
    archive_df.select(schemas.LANDED_FILES.names).mapInArrow(
        write_partition, "file_name string"
    ).count()


def read_rows(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read landed Parquet data with an explicit schema."""
    return spark.read.schema(schema).parquet(location)


def read_latest_poll(spark: SparkSession, feed_location: str) -> DataFrame:
    """Read the rows of the feed's latest poll, including late-arriving rows.

    Spark cannot push TIMESTAMP_NTZ filters down to Parquet. Instead, a first pass over ``seen_at``
    finds the modification time of the poll's earliest file, so the second can skip older files.
    """
    feed_df = read_rows(spark, feed_location, schemas.AUCTION_FEED)
    file_mtime = unix_micros("_metadata.file_modification_time")
    latest_poll = (
        feed_df.groupBy("seen_at")
        .agg(F.min(file_mtime))
        .orderBy(desc("seen_at"))
        .first()
    )
    latest_seen_at, min_mtime = latest_poll or (None, None)
    return feed_df.where(
        (file_mtime >= min_mtime) & (col("seen_at") == times.lit_ntz(latest_seen_at))
    )


def read_row_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream rows from the Parquet files that land under ``folder``, oldest file first."""
    reader = (
        spark.readStream.format("parquet")
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    return reader.load(folder, **_build_stream_options(max_files))


def _build_stream_options(max_files: int | None) -> dict[str, str | int]:
    return {"maxFileAge": _MAX_FILE_AGE} | (
        {"maxFilesPerTrigger": max_files} if max_files else {}
    )


def _decode_files(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        # File names are percent-encoded. Escape "+" so url_decode does not turn it into a space.
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "make_valid_utf8(string(content)) AS body",
    )
