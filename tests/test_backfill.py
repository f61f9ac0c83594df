"""Tests for the item backfill, both standalone and as the second step of the scheduled load."""

import pytest

from gavel.jobs.backfill import CatalogBackfill
from gavel.jobs.hourly import HourlyLoad
from gavel.operators import items
from gavel.plans import loading, sql
from gavel.rules import BACKFILL_LIMIT
from gavel.sources import landing, specs
from tests.builders import (
    InjectedFailure,
    collect_column,
    documents,
    make_auction_entry,
    files,
    at_hour,
    item,
    make_item_document,
    write_landing_files,
    make_listing,
    market,
    make_snapshot_file,
    collect_tuples,
)
from tests.sql_checks import run_sql


def test_adds_earliest_valid_document_for_listed_items_missing_from_catalog(
    spark, store
):
    listings = [
        make_listing(auction_id, item_id)
        for auction_id, item_id in enumerate([1, 2, 3, None])
    ]
    store.load(market(spark, listings, [item(1)]))
    docs_df = documents(
        spark,
        make_item_document(1, 1, name="stored already"),
        make_item_document(2, 2, at=0, level=None),
        make_item_document(5, 2, at=1, name="same time, later fetch"),
        make_item_document(4, 2, at=1, name="earliest"),
        make_item_document(3, 2, at=2, name="revised"),
        make_item_document(6, 9, name="never listed"),
    )
    report = CatalogBackfill(store).run(docs_df)
    assert (*report[:3], collect_column(report.still_missing, "item_id")) == (
        2,
        1,
        1,
        [3],
    )
    assert collect_column(store.item_catalog.read(), "name") == ["Item 1", "earliest"]

    stored_files = store.item_catalog.read().inputFiles()
    assert CatalogBackfill(store).run(docs_df)[:3] == (1, 0, 1)
    assert store.item_catalog.read().inputFiles() == stored_files
    assert collect_column(
        store.table(specs.REJECTED_ITEM_DOCUMENTS).read(), "fetch_id"
    ) == [2]


def test_quarantined_document_is_not_reparsed(spark, store):
    store.load(market(spark, [make_listing(1, item_id=1)]))
    CatalogBackfill(store).run(documents(spark, make_item_document(1, 1, level=None)))
    # The first response now has a valid body, so reparsing would make it the earliest valid one.
    retry_docs_df = documents(
        spark, make_item_document(1, 1, name="read again"), make_item_document(2, 1)
    )
    CatalogBackfill(store).run(retry_docs_df)
    assert collect_column(store.item_catalog.read(), "name") == ["Item 1"]


def test_simulated_outcomes_match_repeated_backfill_runs(spark, store):
    market_data = market(spark, [make_listing(i, item_id=i) for i in range(1, 8)])
    store.load(market_data)
    docs_df = documents(spark, *(make_item_document(i, i) for i in (1, 3, 4, 6)))
    backfill = CatalogBackfill(store, limit=2)
    while backfill.run(docs_df).items_added:
        pass

    missing_df = items.find_missing_items(
        market_data.listings, market_data.item_catalog
    )
    outcomes = dict(
        collect_tuples(
            items.simulate_backfill(missing_df, docs_df, 2), "item_id", "outcome"
        )
    )
    added = dict.fromkeys(collect_column(store.item_catalog.read(), "item_id"), "added")
    assert outcomes == added | {2: "failed", 5: "failed", 6: "blocked", 7: "blocked"}


@pytest.fixture
def scheduled_load(spark, store):
    files_df = files(
        spark,
        make_snapshot_file(1, *(make_auction_entry(i, item_id=i) for i in range(1, 6))),
        make_snapshot_file(2),
        make_snapshot_file(3) | {"body": None},
    )
    docs_df = documents(spark, *(make_item_document(i, i) for i in range(2, 6)))
    return lambda: HourlyLoad(store, files_df, docs_df, limit=2)


EXPECTED_RUNS = [(at_hour(1), 5, 5, 2, 1, 4), (at_hour(2), 0, 0, 2, 1, 3)]


@pytest.mark.parametrize(
    ("failing", "compacted"),
    [
        ("sightings", False),
        ("item_catalog", False),
        ("load_runs", False),
        ("load_runs", True),
    ],
)
def test_restart_after_failure_produces_same_runs_and_tables(
    store, scheduled_load, crash_once, failing, compacted
):
    crash_once(failing)
    with pytest.raises(InjectedFailure):
        scheduled_load().catch_up()
    assert store.item_catalog.read().count() == (failing == "load_runs")
    for table in store.tables() if compacted else ():
        table.compact()

    assert collect_tuples(scheduled_load().catch_up()) == EXPECTED_RUNS
    assert collect_column(store.item_catalog.read(), "item_id") == [2, 3]
    assert store.listings.read().count() == store.sightings.read().count() == 5


def test_completed_run_is_not_repeated(store, scheduled_load):
    for _ in range(2):
        assert collect_tuples(scheduled_load().run(at_hour(1))) == EXPECTED_RUNS[:1]
    assert collect_column(store.item_catalog.read(), "item_id") == [2]


def test_late_arriving_file_is_loaded(spark, store, tmp_path):
    def write_and_catch_up(*snapshot_files):
        files_df = landing.read_files(
            spark, write_landing_files(tmp_path / "landing", *snapshot_files)
        )
        return collect_tuples(
            HourlyLoad(
                store, files_df, documents(spark, make_item_document(1, 2))
            ).catch_up()
        )

    (first_run,) = write_and_catch_up(
        make_snapshot_file(1, make_auction_entry(1, item_id=1))
    )
    runs = write_and_catch_up(
        make_snapshot_file(1, make_auction_entry(2, item_id=2), part=1),
        make_snapshot_file(2),
    )
    assert runs == [first_run, (at_hour(2), 0, 0, 2, 1, 1)]
    assert collect_column(store.listings.read(), "auction_id") == [1, 2]


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_hourly_runs_match_python_reference_implementation(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)

    def select_distinct(columns, source, condition="true"):
        source = f"({sql.build_statement(source)})" if source in sql.names() else source
        result = run_sql(data_dir, f"SELECT {columns} FROM {source} WHERE {condition}")
        return {tuple(row.values()) for row in result.to_pylist()}

    entries = select_distinct(
        "seen_at, file_name, position, auction_id, item_id", "read_snapshot_entries"
    )
    fetchable = select_distinct("item_id", "read_item_documents", "status = 'valid'")
    listings = dict(select_distinct("auction_id, item_id", "listings"))
    sightings = select_distinct("*", "sightings")
    catalog = select_distinct("item_id", "item_catalog")
    expected = []
    for (poll_time,) in sorted(
        select_distinct("seen_at", "validate_snapshot_files", "status = 'ok'")
    ):
        listings_before = len(listings)
        sightings_before = len(sightings)
        for *_, auction_id, item_id in sorted(
            row for row in entries if row[0] == poll_time
        ):
            listings.setdefault(auction_id, item_id)
            sightings.add((auction_id, poll_time))
        missing = {(key,) for key in listings.values() if key is not None} - catalog
        attempted = sorted(missing)[:BACKFILL_LIMIT]
        added = fetchable.intersection(attempted)
        catalog |= added
        new_row_counts = (
            len(listings) - listings_before,
            len(sightings) - sightings_before,
        )
        expected.append(
            (
                poll_time,
                *new_row_counts,
                len(attempted),
                len(added),
                len(missing - added),
            )
        )

    assert collect_tuples(loading.hourly_load(spark, data_dir)) == expected
