"""Tests for keyed tables and MarketStore."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from gavel.schemas import LONG, STRING, TIME, make_schema
from gavel.sources import specs
from gavel.sources.dataset import Dataset
from gavel.sources.extents import MAX_RANGES, compute_batch_bounds, merge_ranges
from gavel.sources.store import MarketStore
from gavel.sources.table import TableSpec
from tests.builders import (
    collect_column,
    make_df,
    at_hour,
    item,
    make_listing,
    market,
    collect_tuples,
    write_dataset,
)

NOTES_SPEC = TableSpec(
    "notes", make_schema(id=LONG, text=STRING, at=TIME), ("id",), day_of="at"
)


@pytest.fixture
def table(store):
    return store.table(NOTES_SPEC)


@pytest.fixture
def notes(spark):
    def make_notes_df(texts_by_id):
        rows = (
            {"id": key, "text": text, "at": at_hour(24 * key)}
            for key, text in texts_by_id.items()
        )
        return make_df(spark, NOTES_SPEC.schema, rows)

    return make_notes_df


def collect_texts_by_id(df):
    rows = collect_tuples(df, "id", "text")
    assert len(dict(rows)) == len(rows), "a key is stored twice"
    return dict(rows)


def test_insert_absent_skips_existing_keys(table, notes):
    table.insert_absent(notes({1: "first", 2: None}))
    batch_df = notes({2: "again", 3: "new"})
    table.insert_absent(
        batch_df, compute_batch_bounds(batch_df, "id", "at"), load_id="second load"
    )
    assert collect_texts_by_id(table.read()) == {1: "first", 2: None, 3: "new"}
    assert collect_texts_by_id(table.loaded_by("second load")) == {3: "new"}


def test_upsert_keeps_latest_write_and_does_not_affect_earlier_reads(table, notes):
    table.insert_absent(notes({1: "a", 2: "b"}))
    before_df = table.read()
    table.upsert(notes({2: "c", 3: "d"}))
    table.upsert(notes({2: None}))
    table.insert_absent(notes({3: "ignored"}))
    assert collect_texts_by_id(table.read()) == {1: "a", 2: None, 3: "d"}
    assert collect_texts_by_id(before_df) == {1: "a", 2: "b"}


def test_sync_inserts_updates_and_deletes_only_within_bounds(table, notes):
    table.replace(notes({1: "outside", 2: "same", 3: "old", 4: "gone"}))
    table.sync(notes({2: "same", 3: None, 5: "new"}), {"id": [(2, 3), (4, 5)]})
    assert collect_texts_by_id(table.read()) == {
        1: "outside",
        2: "same",
        3: None,
        5: "new",
    }
    table.sync(notes({4: "back"}))
    assert collect_texts_by_id(table.read()) == {4: "back"}


@pytest.mark.parametrize("write", ["replace", "upsert", "sync", "insert_absent"])
def test_failed_write_leaves_table_unchanged(table, notes, write):
    table.insert_absent(notes({1: "kept"}))
    failing_df = (
        notes({1: "x", 2: "y"}).repartition(2).withColumn("text", raise_error("lost"))
    )
    with pytest.raises(PySparkException):
        getattr(table, write)(failing_df)
    assert collect_texts_by_id(table.read()) == {1: "kept"}
    getattr(table, write)(notes({1: "kept", 2: "retried"}))
    assert collect_texts_by_id(table.read()) == {1: "kept", 2: "retried"}


def test_retry_does_not_commit_orphaned_files_from_killed_insert(table, notes):
    (version_dir,) = table.folder.versions()
    orphaned_dir = (
        version_dir / "rows/_temporary/0/task_202401010000_0001_m_000000/day=2024-01-02"
    )
    notes({1: "half written"}).write.parquet(orphaned_dir.path)
    table.insert_absent(notes({1: "retried"}))
    assert collect_texts_by_id(table.read()) == {1: "retried"}


def test_compaction_preserves_rows_load_ids_and_bookmark_and_supersedes_old_version(
    table, notes
):
    table.insert_absent(notes({1: "a", 2: "b"}), load_id="first load")
    table.sync(notes({2: "c", 3: "d"}))
    table.advance_bookmark(at_hour(5))
    table.compact()
    assert (collect_texts_by_id(table.read()), table.bookmark()) == (
        {2: "c", 3: "d"},
        at_hour(5),
    )
    assert collect_texts_by_id(table.loaded_by("first load")) == {2: "c"}
    (old_version,) = table.superseded()
    assert not any(Path(old_version).name in path for path in table.read().inputFiles())


def test_revisions_are_compacted_at_limit_without_rewriting_base_rows(
    table, notes, monkeypatch
):
    monkeypatch.setattr("gavel.sources.table.MAX_REVISIONS", 2)
    table.insert_absent(notes({7: "deleted", 8: "untouched"}))
    table.sync(notes({}), among=notes({7: None}))
    for key in range(4):
        table.upsert(notes({key: "new", 9: str(key)}))
    assert collect_texts_by_id(table.read()) == dict.fromkeys(range(4), "new") | {
        8: "untouched",
        9: "3",
    }
    revision_dirs = {
        Path(path).parent for path in table.read().inputFiles() if "/changes/" in path
    }
    assert len(revision_dirs) == 3 and not table.superseded()


def test_merge_ranges_preserves_widest_gaps():
    assert merge_ranges([(5, 9), (1, 2), (2, 3), (6, 7)]) == [(1, 3), (5, 9)]
    points = [*range(0, 400, 2), 1000]
    ranges = merge_ranges((point, point) for point in points)
    assert len(ranges) == MAX_RANGES and ranges[-1] == (1000, 1000)
    assert all(any(low <= point <= high for low, high in ranges) for point in points)


def test_create_preserves_existing_rows_unless_reset(spark, store):
    market_tables = market(
        spark, [make_listing(1), make_listing(2, item_id=None)], [item(10)]
    )
    store.load(market_tables)
    store.load(market_tables)
    store.table(specs.NEW_LISTINGS).insert_absent(market_tables.listings)
    assert [collect_tuples(df) for df in store.create().market()] == [
        collect_tuples(df) for df in market_tables
    ]

    store.create(reset=True)
    assert [table.read().count() for table in store.tables()] == [0, 0, 0, 0]
    assert [df.dtypes for df in store.market()] == [df.dtypes for df in market_tables]


def test_adopted_dataset_is_read_in_place_and_not_modified(spark, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("export")
    dataset = Dataset(spark, write_dataset(export_dir, listings=[make_listing(1)]))
    original_contents = {path: path.read_bytes() for path in export_dir.iterdir()}
    store_path = str(tmp_path_factory.mktemp("store"))

    store = MarketStore(spark, store_path).adopt(dataset)
    store.load(
        market(
            spark, [make_listing(1, silver=900), make_listing(2, silver=100 * 2**40)]
        )
    )
    assert collect_column(
        MarketStore(spark, store_path).listings.read(), "buyout_gold"
    ) == [1, 2**40]
    assert {
        path: path.read_bytes() for path in export_dir.iterdir()
    } == original_contents
    with pytest.raises(FileExistsError):
        store.adopt(dataset)


def test_reading_uninitialized_store_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="set up the store"):
        MarketStore(spark, str(tmp_path / "nothing")).market()
