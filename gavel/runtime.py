"""Helpers for running jobs: shared scratch space, checkpointing, caching and concurrent steps."""

import io
import math
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gavel.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 8
ROWS_PER_TASK = 1_000_000
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
WORKER_ARCHIVE = "gavel-workers.zip"

_scratch_cleanup: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)
_ship_library_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors and set it as the checkpoint directory if needed.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only a local session falls back
    to a temporary folder.
    """
    sc = spark.sparkContext
    shared_path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        temp_folder = _make_unique_path(spark, Path(tempfile.gettempdir()).as_uri())
        temp_folder.make_temporary()
        shared_path = temp_folder.path
    if not (sc.getCheckpointDir() or "").startswith(Folder(spark, shared_path).uri()):
        sc.setCheckpointDir(shared_path)
    return shared_path


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when the ``scratch_scope`` or application ends."""
    folder = _make_unique_path(spark, get_shared_folder(spark))
    delete_folder = folder.make_temporary()
    if cleanup_stack := _scratch_cleanup.get():
        cleanup_stack.callback(delete_folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside a ``with`` block on exit.

    Long-running jobs wrap each batch in a scope. Its scratch tables must not be read after exit.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _scratch_cleanup.reset, _scratch_cleanup.set(cleanup_stack)
        )
        yield


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back for reuse by later steps.

    The table survives executor loss. Unlike a checkpoint, it supports column pruning and has size
    statistics, which Spark uses to decide whether to broadcast it.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.partitionBy(list(partition_by)).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Run :func:`materialize` and have Spark delete this step's shuffle files immediately.

    Otherwise, shuffle files accumulate across steps until garbage collection triggers a cleanup.
    """
    with session_setting(rows.sparkSession, SHUFFLE_CLEANUP_KEY, "true"):
        return materialize(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder, truncating lineage but preserving partitions and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core, unless it already has at least that many.

    Spark splits files by compressed size, which is a poor estimate of the cost of parsing text.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, scaling partitions with the row count; small inputs are unchanged.

    Spark coalesces shuffle partitions by compressed size. Narrow rows compress so well that one
    task could end up sorting or grouping ten million of them. Pass ``row_count`` to avoid running
    ``count()`` on a DataFrame that is expensive to compute.
    """
    num_partitions = math.ceil(
        (rows.count() if row_count is None else row_count) / ROWS_PER_TASK
    )
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(max(num_partitions, num_cores), *keys)
        if num_partitions > 1
        else rows
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: measured for scans, usually an overestimate otherwise."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it.

    A package loaded from an archive is skipped, since ``--py-files`` has already shipped it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_library_lock:
        if not package_dir.is_dir() or any(
            name.endswith(WORKER_ARCHIVE) for name in sc.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = _make_unique_path(spark, get_shared_folder(spark))
        folder.make_temporary()
        folder.write_bytes(WORKER_ARCHIVE, zip_buffer.getvalue())
        sc.addPyFile((folder / WORKER_ARCHIVE).uri())


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in executor memory or on disk for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All steps finish before any failure is raised, so a retry never races with a running step.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _make_unique_path(spark: SparkSession, parent: str) -> Folder:
    return Folder(spark, parent) / f"gavel-{uuid.uuid4().hex}"
