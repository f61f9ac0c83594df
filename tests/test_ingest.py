"""Tests for ingesting snapshots and raw poll rows, including recovery from interrupted loads."""

import pytest

from gavel.jobs import ingest
from gavel.sources import landing, specs
from tests.builders import (
    InjectedFailure,
    make_auction_entry,
    feed,
    files,
    at_hour,
    write_landing_files,
    make_listing,
    market,
    make_feed_row,
    make_snapshot_file,
    collect_tuples,
)


@pytest.mark.parametrize("failing", ["listings", "sightings", "rejected_snapshots"])
def test_rerun_completes_failed_snapshot_load_without_duplicates(
    spark, store, tmp_path, crash_once, failing
):
    landing_dir = write_landing_files(
        tmp_path / "landing",
        make_snapshot_file(
            2, make_auction_entry(1, bid=900), make_auction_entry(2, quantity="many")
        ),
        make_snapshot_file(1, make_auction_entry(1, bid=700), part=2),
        make_snapshot_file(
            1, make_auction_entry(1, bid=300), make_auction_entry(1, bid=500), part=10
        ),
        # Synthetic error page.
        make_snapshot_file(3) | {"body": "<html>"},
    )
    crash_once(failing)
    with pytest.raises(InjectedFailure):
        ingest.ingest_snapshots(store, landing.read_files(spark, landing_dir))
    ingest.ingest_snapshots(store, landing.read_files(spark, landing_dir))

    assert collect_tuples(store.listings.read(), "bid_silver", "first_seen") == [
        (3, at_hour(1))
    ]
    assert collect_tuples(store.sightings.read()) == [(1, at_hour(1)), (1, at_hour(2))]
    quarantined = collect_tuples(
        store.table(specs.REJECTED_SNAPSHOTS).read(), "position", "reason"
    )
    assert quarantined == [(-1, "unreadable"), (1, "no valid quantity")]


def test_ingest_poll_loads_arbitrarily_named_files_at_given_timestamp(
    spark, store, tmp_path, crash_once
):
    landing_dir = write_landing_files(
        tmp_path / "saved",
        make_snapshot_file(9, make_auction_entry(1, bid=900), make_auction_entry(2)),
        make_snapshot_file(1, make_auction_entry(1, bid=300), make_auction_entry(1))
        | {"file_name": "response.json"},
        {"file_name": "nothing", "body": ""},
    )
    crash_once("sightings")
    with pytest.raises(InjectedFailure):
        ingest.ingest_poll(store, landing.read_files(spark, landing_dir), at_hour(4))
    for hour in (4, 4, 5):
        received_df = ingest.ingest_poll(
            store, landing.read_files(spark, landing_dir), at_hour(hour)
        )
        assert collect_tuples(received_df) == [(1, 3), (2, 1)]

    assert collect_tuples(store.listings.read(), "bid_silver", "first_seen") == [
        (1, at_hour(4)),
        (3, at_hour(4)),
    ]
    assert collect_tuples(store.sightings.read()) == [
        (key, at_hour(hour)) for key in (1, 2) for hour in (4, 5)
    ]
    quarantined = collect_tuples(
        store.table(specs.REJECTED_SNAPSHOTS).read(), "file_name", "reason"
    )
    assert quarantined == [
        (f"2024-01-01T0{hour}:00:00/nothing", "unreadable") for hour in (4, 5)
    ]


def test_validation_quarantines_invalid_files_without_loading_data(spark, store):
    truncated_file = make_snapshot_file(2) | {"body": '{"auctions": ['}
    ingest.validate_snapshots(
        store,
        files(spark, make_snapshot_file(1, make_auction_entry(1)), truncated_file),
    )
    quarantined = collect_tuples(store.table(specs.REJECTED_SNAPSHOTS).read())
    assert quarantined == [
        (truncated_file["file_name"], -1, "unreadable", truncated_file["body"])
    ]
    assert store.listings.read().isEmpty() and store.sightings.read().isEmpty()


def test_ingest_feed_is_idempotent_and_preserves_existing_listings(spark, store):
    store.load(market(spark, [make_listing(1, first_seen=at_hour(900))]))
    feed_df = feed(
        spark,
        make_feed_row(1, 1, bid=900),
        make_feed_row(2, 2, bid=500),
        make_feed_row(2, 2, bid=500),
        make_feed_row(2, 1, bid=300, late=70),
        make_feed_row(2, 0, item_id=None, time_left=None),
        make_feed_row(2, 0, item_id=None, time_left=None),
    )
    for _ in range(2):
        ingest.ingest_feed(store, feed_df)
        listings = collect_tuples(
            store.listings.read(), "auction_id", "bid_silver", "first_seen"
        )
        assert listings == [(1, 1, at_hour(900)), (2, 3, at_hour(1))]
        assert store.sightings.read().count() == 4
        quarantined = collect_tuples(
            store.table(specs.REJECTED_FEED_ROWS).read(), "seen_at", "reason"
        )
        assert quarantined == [(at_hour(0), "no valid item_id, time_left")]


def test_append_sightings_rerun_reports_rows_as_already_stored(spark, store):
    feed_df = feed(
        spark,
        make_feed_row(1, 1),
        make_feed_row(1, 1),
        make_feed_row(2, 1),
        make_feed_row(3, 1, bid=None),
    )
    assert collect_tuples(ingest.append_sightings(store, feed_df)) == [
        (at_hour(1), 4, 1, 1, 0, 2, 2)
    ]
    assert collect_tuples(ingest.append_sightings(store, feed_df)) == [
        (at_hour(1), 4, 1, 1, 2, 0, 2)
    ]


def test_repair_updates_only_listings_with_earlier_sightings(spark, store):
    store.load(
        market(spark, [make_listing(key, first_seen=at_hour(30)) for key in (1, 2)])
    )
    earlier_rows = [make_feed_row(1, 9, bid=900), make_feed_row(1, 5, bid=500)]
    feed_df = feed(
        spark, *earlier_rows, make_feed_row(2, 30, bid=700), make_feed_row(3, 1)
    )
    repaired_df = ingest.repair_first_sightings(store, feed_df)
    assert collect_tuples(repaired_df, "first_seen", "old_first_seen") == [
        (at_hour(5), at_hour(30))
    ]
    assert ingest.repair_first_sightings(store, feed_df).isEmpty()
    assert collect_tuples(store.listings.read(), "auction_id", "bid_silver") == [
        (1, 5),
        (2, 1),
    ]
