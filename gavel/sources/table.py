"""Keyed tables on plain Parquet directories, with idempotent writes that are safe to retry.

Parquet has no primary keys or updates, so inserts use anti-joins and updates are appended to a
change log that is merged on read. Files are never rewritten or deleted: a crash loses no data, and
a DataFrame is a snapshot of the table at read time. A table must have only one writer at a time.

    <table>/v00000001/rows/day=2024-01-10/*.parquet    inserted rows
    <table>/v00000001/changes/v00000001/*.parquet      updated and deleted keys
    <table>/v00000002/...                              after a replace, reset or compaction
"""

import secrets
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from gavel.runtime import create_small_df
from gavel.schemas import BOOLEAN, INT, STRING, make_schema
from gavel.sources.extents import BatchBounds, get_days_in_ranges, in_ranges
from gavel.sources.folders import VERSION_PATTERN, Folder

# A batch spanning at most this many days is written with its existing partitioning (no shuffle).
BULK_THRESHOLD_DAYS = 14
# Reads merge all revisions, so each day's worth of hourly revisions is compacted into one.
MAX_REVISIONS = 24

_WATERMARK_FORMAT = "_UP_TO_%Y%m%dT%H%M%S.%f"
_COMPACTED_MARKER = "_FOLDED"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, non-null primary key, and timestamp column for daily partitioning."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    day_of: str | None = None


class Table:
    """A versioned Parquet table in a store directory."""

    def __init__(self, store: Folder, spec: TableSpec):
        self.spark = store.spark
        self.folder = store / spec.name
        self.spec = spec
        self.key = list(spec.key)
        self.columns = spec.schema.names

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self.folder.versions())

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.reset()
        return self

    def reset(self) -> None:
        """Truncate the table by creating a new, empty version."""
        self.folder.add_version(lambda version: (version / "rows").make())

    def adopt(self, path: str) -> None:
        """Create a new version backed by external Parquet data, read in place and never modified."""

        def link_external_data(version: Folder) -> None:
            (version / "rows").make()
            version.write_text("_ADOPTED", Folder(self.spark, path).uri())

        self.folder.add_version(link_external_data)

    def read(self, bounds: BatchBounds | None = None) -> DataFrame:
        """Read the table, optionally filtered to the keys within ``bounds``.

        Day partitions outside the bounds are neither listed nor opened. Because ids increase over
        time, the id ranges also allow Parquet row groups to be skipped.
        """
        version = self._current()
        df = self._unchanged_rows(version, bounds).drop("load_id")
        if revisions := sum(self._revisions(version), []):
            changes_df = self._latest_changes(revisions)
            upserts_df = changes_df.where("NOT deleted").drop("deleted")
            df = (
                df.join(changes_df, self.key, "anti")
                .unionByName(upserts_df)
                .select(self.columns)
            )
        return self._restrict(df, bounds)

    def stored_keys(self, bounds: BatchBounds | None = None) -> DataFrame:
        """Return the table's keys, for use in a join that finds new rows.

        Keys compress well, so Spark would mistake millions of them for a small table and broadcast
        them on every load. The hint forces a sort-merge join instead.
        """
        return self.read(bounds).select(self.key).hint("merge")

    def loaded_by(self, load_id: str, bounds: BatchBounds | None = None) -> DataFrame:
        """Return the rows inserted with ``load_id``, across all attempts of that load."""
        df = self._inserted(self._current(), bounds).where(col("load_id") == load_id)
        return self._restrict(df.drop("load_id"), bounds)

    def insert_absent(
        self,
        rows: DataFrame,
        bounds: BatchBounds | None = None,
        load_id: str | None = None,
        find_absent: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append the ``rows`` whose key is not already in the table.

        ``bounds`` must cover ``rows``. A deleted key can only be restored by an upsert. If ``rows``
        has duplicate keys, pass ``find_absent`` to select the rows to insert given the stored keys.
        """
        keys_df = self.stored_keys(bounds)
        new_df = (
            find_absent(rows, keys_df)
            if find_absent
            else rows.join(keys_df, self.key, "anti")
        )
        self._write_rows(
            self._current(), _with_load_id(new_df, load_id), _is_bulk_load(bounds)
        )

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``."""
        self.folder.add_version(
            lambda version: self._write_rows(version, _with_load_id(rows))
        )

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Atomically insert or update ``rows``, and return them as stored."""
        return self._write_changes(rows.withColumn("deleted", lit(False))).drop(
            "deleted"
        )

    def sync(
        self,
        source_df: DataFrame,
        bounds: BatchBounds | None = None,
        among: DataFrame | None = None,
    ) -> None:
        """Make the table match ``source_df``, optionally only for keys in ``bounds`` and ``among``.

        Only the required inserts, updates and deletes are written, in one atomic revision.
        """
        values = struct([column for column in self.columns if column not in self.key])
        new_df = self._conform(source_df).select(*self.key, values.alias("new"))
        old_df = self.read(bounds).select(*self.key, values.alias("old"))
        if among is not None:
            old_df = old_df.join(among, self.key, "semi")
        diff_df = new_df.join(old_df, self.key, "full").where("NOT new <=> old")
        self._write_changes(
            diff_df.selectExpr(*self.key, "new.*", "new IS NULL AS deleted")
        )

    def compact(self) -> None:
        """Compact changes, external data and small files into a new version with the same content.

        The watermark and load ids are preserved, so an interrupted job can still be resumed.
        """
        current_version = self._current()
        watermark = self.bookmark()
        df = self._unchanged_rows(current_version, None)
        if any(self._revisions(current_version)):
            load_ids_df = df.groupBy(self.key).agg(F.min("load_id").alias("load_id"))
            df = self.read().join(load_ids_df, self.key, "left")

        def write_compacted(version: Folder) -> None:
            self._write_rows(version, df)
            if watermark:
                version.touch(watermark.strftime(_WATERMARK_FORMAT))

        self.folder.add_version(write_compacted)

    def superseded(self) -> list[str]:
        """Return the paths of earlier versions, which can be deleted once they have no readers."""
        return [version.path for version in self.folder.versions()[:-1]]

    def bookmark(self) -> datetime | None:
        """Return the watermark the table's job has processed up to; None after a replace or reset."""
        markers = self._current().glob("_UP_TO_*")
        return datetime.strptime(markers[-1], _WATERMARK_FORMAT) if markers else None

    def advance_bookmark(self, watermark: datetime) -> None:
        """Record that the table is complete up to ``watermark``."""
        self._current().touch(watermark.strftime(_WATERMARK_FORMAT))

    def _current(self) -> Folder:
        versions = self.folder.versions()
        if not versions:
            raise FileNotFoundError(
                f"No table at {self.folder.path}; set up the store first."
            )
        return versions[-1]

    def _unchanged_rows(self, version: Folder, bounds: BatchBounds | None) -> DataFrame:
        df = self._inserted(version, bounds)
        if external_path := version.read_text("_ADOPTED"):
            external_df = self.spark.read.schema(self.spec.schema).parquet(
                external_path
            )
            df = df.union(_with_load_id(external_df))
        return df

    def _inserted(self, version: Folder, bounds: BatchBounds | None) -> DataFrame:
        schema, folders = make_schema(self.spec.schema, load_id=STRING), [
            version / "rows"
        ]
        if bounds and self.spec.day_of in self.key and self.spec.day_of in bounds:
            partitions = (
                version / f"rows/day={day}"
                for day in get_days_in_ranges(bounds[self.spec.day_of])
            )
            folders = [partition for partition in partitions if partition.exists()]
        if not folders:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(folder.path for folder in folders))

    def _restrict(self, rows: DataFrame, bounds: BatchBounds | None) -> DataFrame:
        for column, ranges in (bounds or {}).items():
            if column in self.key:
                rows = rows.where(in_ranges(column, ranges))
        return rows

    def _revisions(self, version: Folder) -> tuple[list[Folder], list[Folder]]:
        """Return the active revisions: compacted ones, and those since the last compaction."""
        folder = version / "changes"
        committed = folder.versions()
        markers = (
            folder.glob(f"{VERSION_PATTERN}/{_COMPACTED_MARKER}") if committed else []
        )
        compacted = [
            revision
            for name in markers
            if (revision := folder / name.split("/")[0]) in committed
        ]
        return compacted, (
            committed[committed.index(compacted[-1]) + 1 :] if compacted else committed
        )

    def _latest_changes(self, revisions: list[Folder]) -> DataFrame:
        schema = make_schema(self.spec.schema, deleted=BOOLEAN, revision=INT)
        changes_df = self.spark.read.schema(schema).parquet(
            *(revision.path for revision in revisions)
        )
        if len(revisions) == 1:
            return changes_df.drop("revision")
        values = struct(
            *(column for column in self.columns if column not in self.key), "deleted"
        )
        latest_df = changes_df.groupBy(self.key).agg(
            max_by(values, "revision").alias("latest")
        )
        return latest_df.select(*self.key, "latest.*")

    def _conform(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        casts = (
            f"CAST({f.name} AS {f.dataType.simpleString()})" for f in self.spec.schema
        )
        return rows.selectExpr(*casts, *extra_cols)

    def _write_rows(self, version: Folder, rows: DataFrame, bulk: bool = True) -> None:
        """Append rows. ``bulk`` sorts by day and key, or each task would write to every partition."""
        rows = self._conform(rows, "load_id")
        partition_cols = []
        if self.spec.day_of:
            rows = rows.withColumn("day", col(self.spec.day_of).cast("date"))
            partition_cols = ["day"]
            if bulk:
                rows = rows.orderBy("day", *self.key)
        # Use a unique staging directory: a shared one would also commit a killed append's files.
        writer = rows.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(30) + 1
        )
        writer.mode("append").partitionBy(partition_cols).parquet(
            (version / "rows").path
        )

    def _write_changes(self, changes_df: DataFrame) -> DataFrame:
        _, uncompacted = self._revisions(self._current())
        if len(uncompacted) >= MAX_REVISIONS:
            # This rewrites only the keys changed since the last compaction, never the whole table.
            self._add_revision(self._latest_changes(uncompacted), folded=True)
        return self._latest_changes([self._add_revision(changes_df)])

    def _add_revision(self, changes_df: DataFrame, folded: bool = False) -> Folder:
        folder = self._current() / "changes"
        revision_number = lit(len(folder.versions()) + 1)

        def write_revision(revision: Folder) -> None:
            revision_df = self._conform(changes_df, "deleted").withColumn(
                "revision", revision_number
            )
            revision_df.write.parquet(revision.path)
            if folded:
                revision.touch(_COMPACTED_MARKER)

        return folder.add_version(write_revision)


def _with_load_id(rows: DataFrame, load_id: str | None = None) -> DataFrame:
    return rows.withColumn("load_id", lit(load_id).cast("string"))


def _is_bulk_load(bounds: BatchBounds | None) -> bool:
    if bounds is None:
        return True
    time_ranges = [
        pair
        for ranges in bounds.values()
        for pair in ranges
        if isinstance(pair[0], datetime)
    ]
    return len(get_days_in_ranges(time_ranges)) > BULK_THRESHOLD_DAYS
