"""Tests for streaming jobs with late-arriving data, replayed batches and restarts."""

import os
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.feature import SQLTransformer

from gavel import schemas
from gavel.jobs import ingest
from gavel.jobs.pricing import Appraiser
from gavel.operators.signals import ITEM_DESCRIPTION_COLUMNS, PRICE_SIGNAL_COLUMNS
from gavel.runtime import CHECKPOINT_DIR_KEY
from gavel.sources import landing, specs
from gavel.sources.store import MarketStore
from gavel.streaming import events, health, loads, views
from gavel.streaming.replay import replay_rows
from gavel.streaming.runner import run_counting_stream, run_stream
from tests.builders import (
    InjectedFailure,
    collect_column,
    documents,
    make_auction_entry,
    feed,
    make_df,
    at_hour,
    item,
    make_item_document,
    write_landing_files,
    make_listing,
    market,
    make_feed_row,
    make_snapshot_file,
    collect_tuples,
)


@pytest.fixture
def catalogued_store(spark, store):
    store.load(market(spark, [], [item(10, sell_gold=0, sell_silver=50)]))
    return store


def test_replay_delivers_rows_exactly_once_in_order(spark):
    archive_df = feed(
        spark,
        *(make_feed_row(auction_id, at=auction_id % 10) for auction_id in range(40)),
    )
    batches = []
    job = partial(
        run_stream,
        lambda batch_df: batches.append(collect_column(batch_df, "landed_at")),
    )
    replay_rows(archive_df, "landed_at", job, deliveries=4)
    assert len(batches) == 4
    assert sum(batches, []) == collect_column(archive_df, "landed_at")


def test_restart_reprocesses_only_failed_batch(spark, store, tmp_path, crash_once):
    batch_sizes = []

    def process_batch(batch_df):
        batch_sizes.append(batch_df.count())
        loads.snapshot_load(store, str(tmp_path / "landing"))(batch_df)

    def run_job(*new_files):
        stream_df = landing.read_file_stream(
            spark, write_landing_files(tmp_path / "landing", *new_files)
        )
        run_stream(process_batch, stream_df, str(tmp_path / "progress"))

    run_job(make_snapshot_file(1, make_auction_entry(1)))
    crash_once("sightings")
    with pytest.raises(StreamingQueryException):
        run_job(
            make_snapshot_file(2, make_auction_entry(1, bid=900)),
            make_snapshot_file(2, make_auction_entry(2), part=1),
        )
    run_job()

    assert batch_sizes == [1, 2, 2]
    assert collect_tuples(store.listings.read(), "auction_id", "bid_silver") == [
        (1, 1),
        (2, 1),
    ]
    assert collect_tuples(store.sightings.read()) == [
        (1, at_hour(1)),
        (1, at_hour(2)),
        (2, at_hour(2)),
    ]


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    first_file = make_snapshot_file(1)
    second_file = make_snapshot_file(2)
    processed_names = []

    def process_batch(batch_df):
        processed_names.extend(collect_column(batch_df, "file_name"))
        if second_file["file_name"] in processed_names:
            raise InjectedFailure
        write_landing_files(tmp_path / "upload", second_file)
        (tmp_path / "upload" / second_file["file_name"]).rename(
            landing_dir / second_file["file_name"]
        )

    stream_df = landing.read_file_stream(
        spark, write_landing_files(landing_dir, first_file)
    )
    with pytest.raises(StreamingQueryException):
        run_stream(
            process_batch,
            stream_df,
            str(tmp_path / "progress"),
            every="100 milliseconds",
        )
    assert processed_names == [first_file["file_name"], second_file["file_name"]]


def backdate_files(*paths):
    month_ago = time.time() - 30 * 24 * 3600
    for path in paths:
        os.utime(path, (month_ago, month_ago))


def test_streaming_load_matches_batch_load_for_old_and_empty_files(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    old_file = make_snapshot_file(2, make_auction_entry(2))
    for snapshot_file in (
        make_snapshot_file(1, make_auction_entry(1)),
        old_file,
        make_snapshot_file(3) | {"body": ""},
    ):
        write_landing_files(landing_dir, snapshot_file)
        backdate_files(*landing_dir.glob(old_file["file_name"]))
        process_batch = loads.snapshot_load(store, str(landing_dir))
        run_stream(
            process_batch,
            landing.read_file_stream(spark, str(landing_dir)),
            str(tmp_path / "progress"),
        )

    batch_store = MarketStore(spark, str(tmp_path / "at once")).create()
    ingest.ingest_snapshots(batch_store, landing.read_files(spark, str(landing_dir)))
    stream_rows, batch_rows = (
        [collect_tuples(table.read()) for table in s.tables()]
        for s in (store, batch_store)
    )
    assert stream_rows == batch_rows and list(map(len, stream_rows)) == [2, 2, 0, 1]


def test_feed_health_counts_late_rows_in_old_files_exactly_once(
    spark, store, tmp_path, crash_once
):
    landing_dir = str(tmp_path / "landing")

    def run_job():
        stream_df = landing.read_row_stream(spark, landing_dir, schemas.AUCTION_FEED)
        run_counting_stream(
            partial(health.update_feed_health, store),
            stream_df,
            f"{landing_dir} progress",
        )

    feed(spark, make_feed_row(1, 0), make_feed_row(2, 720)).write.parquet(
        f"{landing_dir}/new"
    )
    run_job()
    feed(spark, make_feed_row(3, -2, late=2, bid=None)).write.parquet(
        f"{landing_dir}/old"
    )
    backdate_files(*Path(landing_dir).glob("old/*"))
    crash_once("feed_health", "upsert")
    with pytest.raises(StreamingQueryException):
        run_job()
    run_job()
    expected_df = health.aggregate_hourly_arrivals(
        landing.read_rows(spark, f"{landing_dir}/*", schemas.AUCTION_FEED)
    )
    assert collect_tuples(store.table(specs.FEED_HEALTH).read()) == collect_tuples(
        expected_df
    )
    assert collect_tuples(expected_df)[0] == (at_hour(0), 2, 1, 1, 7200)


def test_temp_directories_do_not_accumulate_across_batches(spark, store):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    dir_counts = []
    load_with_backfill = loads.with_backfill(
        loads.make_listing_loader(store), store, lambda: documents(spark)
    )

    def process_batch(batch_df):
        dir_counts.append(len(list(checkpoint_dir.glob("gavel-*"))))
        if len(dir_counts) % 5 == 1:
            load_with_backfill(batch_df)
        else:
            views.update_poll_competition(store, batch_df)

    archive_df = feed(spark, *(make_feed_row(i, i, item_id=i) for i in range(10)))
    replay_rows(
        archive_df, "landed_at", partial(run_stream, process_batch), deliveries=10
    )
    assert dir_counts == dir_counts[:1] * 10


def test_out_of_order_poll_adds_sighting_without_changing_first_seen(spark, store):
    loads.feed_load(store)(
        feed(spark, make_feed_row(1, 5), make_feed_row(1, 1, late=9))
    )
    assert collect_column(store.listings.read(), "first_seen") == [at_hour(5)]
    assert collect_column(store.sightings.read(), "seen_at") == [at_hour(1), at_hour(5)]


def test_missing_item_is_backfilled_when_document_becomes_available(spark, store):
    store.load(market(spark, [make_listing(1, item_id=1), make_listing(2, item_id=2)]))
    item_documents = [make_item_document(1, 1), make_item_document(3, 3)]
    process_batch = loads.with_backfill(
        loads.make_listing_loader(store),
        store,
        lambda: documents(spark, *item_documents),
    )
    process_batch(feed(spark, make_feed_row(5, 1, item_id=9)))
    assert collect_column(store.item_catalog.read(), "item_id") == [1]
    item_documents.append(make_item_document(2, 2))
    process_batch(feed(spark, make_feed_row(6, 2, item_id=3)))
    assert collect_column(store.item_catalog.read(), "item_id") == [1, 2, 3]


def test_new_listing_is_emitted_once_regardless_of_lifetime(spark, store):
    first_batch_df = feed(
        spark,
        make_feed_row(1, 60),
        make_feed_row(2, 10, late=50),
        make_feed_row(3, 10, late=50.001),
    )
    for batch_df in (
        first_batch_df,
        first_batch_df,
        feed(spark, make_feed_row(1, 5_000)),
    ):
        events.emit_new_listings(store, batch_df)
    emitted_df = store.table(specs.NEW_LISTINGS).read()
    assert collect_tuples(emitted_df, "auction_id", "first_seen") == [
        (1, at_hour(60)),
        (2, at_hour(10)),
    ]


def test_alert_is_raised_once_when_listing_first_becomes_underpriced(
    spark, catalogued_store
):
    for hour, buyout in enumerate([5_000, 4_900, 100]):
        batch_df = feed(spark, make_feed_row(1, hour, buyout=buyout))
        events.raise_underpriced_alerts(catalogued_store, batch_df)
    alerts_df = catalogued_store.table(specs.UNDERPRICED_ALERTS).read()
    assert collect_tuples(alerts_df) == [(1, at_hour(1), 10, "Item 10", 1, 0.49, 0.5)]


def test_quote_requests_are_deduplicated_within_and_across_batches(spark, store):
    signals_df = make_df(
        spark, specs.QUOTES.schema, [{"item_id": 10, "historical_price": 2.0}]
    )
    stub_model = SQLTransformer(
        statement="SELECT *, historical_price AS prediction FROM __THIS__"
    )
    appraiser = Appraiser(
        signals_df.select("item_id", *PRICE_SIGNAL_COLUMNS, *ITEM_DESCRIPTION_COLUMNS),
        stub_model,
    )
    for request_ids in ([1, 1], [2, 1]):
        requests = (
            dict(request_id=n, item_id=10, quantity=n, requested_at=at_hour(n))
            for n in request_ids
        )
        events.answer_requests(
            store, appraiser, make_df(spark, schemas.QUOTE_REQUESTS, requests)
        )
    quotes_df = store.table(specs.QUOTES).read()
    assert collect_tuples(quotes_df, "request_id", "recommended_price") == [
        (1, 2),
        (2, 4),
    ]


def test_live_market_contains_only_latest_poll(spark, store):
    def apply_batch(*rows):
        views.update_live_market(store, feed(spark, *rows))
        return collect_column(store.table(specs.LIVE_MARKET).read(), "auction_id")

    assert apply_batch() == []
    assert apply_batch(make_feed_row(1, 1), make_feed_row(2, 2)) == [2]
    assert apply_batch(
        make_feed_row(2, 2), make_feed_row(3, 2), make_feed_row(4, 1)
    ) == [2, 3]
    assert apply_batch(make_feed_row(3, 3)) == [3]
    assert apply_batch(make_feed_row(5, 5, buyout=0)) == []
    assert apply_batch(make_feed_row(6, 4)) == []


def test_live_market_recovers_on_replay_after_failed_bookmark_update(
    spark, store, crash_once
):
    batch_df = feed(spark, make_feed_row(1, 5))
    crash_once("live_market", "advance_bookmark")
    with pytest.raises(InjectedFailure):
        views.update_live_market(store, batch_df)
    views.update_live_market(store, batch_df)
    views.update_live_market(store, feed(spark, make_feed_row(2, 4)))
    assert collect_column(store.table(specs.LIVE_MARKET).read(), "auction_id") == [1]


def test_late_row_updates_competition_for_its_poll(spark, store):
    views.update_poll_competition(
        store, feed(spark, make_feed_row(1, 1), make_feed_row(1, 99))
    )
    views.update_poll_competition(
        store, feed(spark, make_feed_row(1, 1), make_feed_row(2, 1, buyout=30_000))
    )
    competition_df = store.table(specs.POLL_COMPETITION).read()
    assert collect_tuples(competition_df) == [
        (10, at_hour(1), 2, 2, 1),
        (10, at_hour(99), 1, 1, 1),
    ]


def test_outcomes_are_emitted_at_maturity_and_updated_or_deleted_by_late_rows(
    spark, catalogued_store, crash_once
):
    def apply_batch(batch_id, *rows):
        views.update_listing_outcomes(catalogued_store, feed(spark, *rows), batch_id)
        outcomes_df = catalogued_store.table(specs.LISTING_OUTCOMES).read()
        return collect_tuples(outcomes_df, "auction_id", "times_seen", "sold")

    def crash_and_retry_batch(table_name, method_name, *batch_args):
        crash_once(table_name, method_name)
        with pytest.raises(InjectedFailure):
            apply_batch(*batch_args)
        return apply_batch(*batch_args)

    initial_rows = [
        *(make_feed_row(1, hour) for hour in range(1, 13)),
        make_feed_row(2, 1),
        make_feed_row(3, 1),
    ]
    assert apply_batch("first", *initial_rows, make_feed_row(8, 48)) == []
    matured_outcomes = crash_and_retry_batch(
        "auction_states", "upsert", "second", make_feed_row(9, 49, bid=None)
    )
    assert matured_outcomes == [(1, 12, True), (2, 1, True), (3, 1, True)]
    late_rows = (
        initial_rows[0],
        make_feed_row(1, 13, late=40),
        make_feed_row(3, 0, late=53, time_left="LONG"),
    )
    corrected_outcomes = crash_and_retry_batch(
        "listing_outcomes", "sync", "third", *late_rows
    )
    assert corrected_outcomes == [(1, 13, False), (2, 1, True)]
