"""Scheduled load job: ingest the snapshots of each landed poll, then backfill the item catalog."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, lit

from gavel.functions import times
from gavel.jobs import ingest
from gavel.jobs.backfill import CatalogBackfill
from gavel.operators import changes, snapshots
from gavel.rules import BACKFILL_LIMIT
from gavel.runtime import materialize, run_concurrently, scratch_scope, create_small_df
from gavel.sources.specs import LOAD_RUNS, LOADED_FILES
from gavel.sources.store import MarketStore


class HourlyLoad:
    """Loads snapshot ``files`` one poll at a time and backfills items from ``documents``.

    The last step of a run records it in the load runs table; a poll with no record is retried.
    A late-arriving file for a completed poll is still loaded, but does not create a new run.
    """

    def __init__(
        self,
        store: MarketStore,
        files: DataFrame,
        documents: DataFrame,
        limit: int | None = BACKFILL_LIMIT,
    ):
        self.store = store
        self.files = files
        self.documents = documents
        self.limit = limit
        self.runs = store.table(LOAD_RUNS)
        self.loaded_files = store.table(LOADED_FILES)

    def catch_up(self) -> DataFrame:
        """Process every poll that has a readable file and no completed run, and return all runs."""
        self._run_pending(self.files)
        return self.runs.read()

    def run(self, seen_at: datetime) -> DataFrame:
        """Process one poll unless its run has already completed, and return its run record."""
        self._run_pending(
            self.files.where(snapshots.parse_poll_time() == times.lit_ntz(seen_at))
        )
        return self.runs.read({"seen_at": [(seen_at, seen_at)]})

    @scratch_scope()
    def _run_pending(self, files: DataFrame) -> None:
        """Parse all new files once, then load their polls in chronological order."""
        store = self.store
        parsed = snapshots.parse_snapshots(self._new_files(files))
        parsed = materialize(parsed, partition_by=["seen_at"])
        readable_polls = parsed.where("status = 'ok'").select("seen_at").distinct()
        polls, _ = run_concurrently(
            store.spark,
            changes.flag_new_rows(self.runs.read(), readable_polls, "seen_at").collect,
            lambda: ingest.quarantine_snapshots(store, parsed),
        )
        backfill = CatalogBackfill(store, self.limit)
        for seen_at, needs_run in sorted(polls):
            entries = parsed.where(col("seen_at") == times.lit_ntz(seen_at))
            if needs_run:
                self._load(seen_at, entries, backfill)
            else:
                ingest.load_valid_entries(store, entries)
                backfill.forget()
        self.loaded_files.insert_absent(parsed.select("file_name").distinct())

    def _new_files(self, files: DataFrame) -> DataFrame:
        """Return the files not yet loaded, filtering by name first to avoid reading old polls."""
        new_files = files.join(self.loaded_files.read(), "file_name", "anti")
        earliest = new_files.select(F.min(snapshots.parse_poll_time())).first()[0]
        return new_files.where(
            ifnull(snapshots.parse_poll_time() >= times.lit_ntz(earliest), lit(True))
        )

    def _load(
        self, seen_at: datetime, parsed: DataFrame, backfill: CatalogBackfill
    ) -> None:
        """Load one poll and record its run.

        Rows are stored under the poll's load id, so a retry also counts rows from earlier attempts.
        """
        store, load_id = self.store, seen_at.isoformat()
        bounds = ingest.load_valid_entries(store, parsed, load_id)
        listing_count, sighting_count, backfill_result = run_concurrently(
            store.spark,
            lambda: store.listings.loaded_by(load_id, bounds).count(),
            lambda: store.sightings.loaded_by(load_id, bounds).count(),
            lambda: backfill.run(self.documents, bounds, load_id),
        )
        item_counts = (
            backfill_result.ids_requested,
            backfill_result.items_added,
            backfill_result.ids_still_missing,
        )
        run_record = (seen_at, listing_count, sighting_count, *item_counts)
        self.runs.insert_absent(
            create_small_df(store.spark, [run_record], LOAD_RUNS.schema)
        )
