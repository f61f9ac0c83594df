"""Helpers for files that tasks write and read in a shared folder, committed through a manifest.

Each task attempt writes to a unique file name, and only the attempts that Spark accepts are listed
in the manifest. Files from failed or duplicate attempts are therefore never read.
"""

import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from gavel.runtime import get_shuffle_partitions
from gavel.sources.folders import Folder

MANIFEST_NAME = "manifest"


def prepare_folder(spark: SparkSession, folder: str) -> str:
    """Create the output folder for a new set of files and return its URI for use in tasks."""
    target = Folder(spark, folder)
    if target.glob(MANIFEST_NAME):
        raise FileExistsError(
            f"{folder} holds a set of files already; choose a new folder."
        )
    target.make()
    return target.uri()


def write_manifest(entries: DataFrame, folder: str) -> None:
    """Commit a set of files by writing its manifest."""
    entries.write.parquet(f"{folder}/{MANIFEST_NAME}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, repartitioned to spread the files evenly across reader tasks."""
    return spark.read.parquet(f"{folder}/{MANIFEST_NAME}").repartition(
        get_shuffle_partitions(spark)
    )


def task_attempt_file_name() -> str:
    """Return a file name that is unique to this task attempt and sorts by partition id."""
    return f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
