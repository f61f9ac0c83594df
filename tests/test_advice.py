"""Tests for quoting from stored tables and for the refresh from pending input to reports."""

from pathlib import Path

import pytest

from gavel.jobs import advice, refresh, training
from gavel.jobs.pricing import Appraiser
from gavel.models.regressors import build_linear_regression
from gavel.plans import common, sql, trading
from gavel.rules import SaleRules
from gavel.sources.dataset import Dataset
from gavel.streaming.views import update_live_market
from tests.builders import (
    InjectedFailure,
    feed,
    at_hour,
    item,
    make_listing,
    market,
    make_feed_row,
    collect_tuples,
    write_dataset,
)
from tests.sql_checks import run_sql

LOAD_QUERY_BY_TABLE = {
    "listings": "merge_feed_listings",
    "item_catalog": "backfill_all_items",
}


def test_quotes_reflect_stored_tables_without_reading_history(spark, store, tmp_path):
    rules = SaleRules(at_hour(99))
    model_path = str(tmp_path / "model")
    store.load(market(spark, [make_listing(1, silver=500)], [item(10)]))
    cohort = training.materialize_cohort(store.market(), rules)
    training.train_model(
        training.build_training_set(cohort), build_linear_regression(), model_path
    )
    with pytest.raises(FileNotFoundError, match="historical_prices and live_market"):
        Appraiser.from_store(model_path, store)

    refresh.refresh_historical_prices(store, rules)
    for table in (store.listings, store.sightings):
        for path in Path(table.folder.path).rglob("*.parquet"):
            path.write_text("deliberately unreadable")
    for hour, gold in ((100, 3), (101, 4)):
        update_live_market(
            store, feed(spark, make_feed_row(2, hour, buyout=10_000 * gold))
        )
        quote_df = Appraiser.from_store(model_path, store, item_id=10).quote_one(10, 2)
        prices = collect_tuples(
            quote_df, "historical_price", "lowest_competitor_price", "recommended_price"
        )
        assert prices == [(5, gold, 10)]


def build_dataset_with_sql(data_dir, folder):
    """Use the reference SQL to build a dataset with snapshots, feed and item documents ingested."""

    def query_rows(directory, statement):
        return run_sql(directory, statement).to_pylist()

    table_names = (
        "listings",
        "sightings",
        "item_catalog",
        "auction_feed",
        "item_documents",
    )
    tables = {name: query_rows(data_dir, f"FROM {name}") for name in table_names}
    tables["listings"] = query_rows(data_dir, sql.build_statement("ingest_snapshots"))
    tables["sightings"] = query_rows(
        data_dir,
        f"""FROM sightings
        UNION SELECT auction_id, seen_at FROM ({sql.build_statement("read_snapshot_entries")})
        UNION SELECT auction_id, seen_at FROM auction_feed
            WHERE COLUMNS(* EXCLUDE (item_rand, item_seed)) IS NOT NULL""",
    )
    for name, load_query in LOAD_QUERY_BY_TABLE.items():
        tables[name] = query_rows(
            write_dataset(folder, **tables), sql.build_statement(load_query)
        )
    return write_dataset(folder, **tables)


@pytest.mark.parametrize("dataset", ["small_dir", "awkward_dir"])
def test_advice_matches_sql_on_fully_loaded_store(spark, request, tmp_path, dataset):
    data_dir = request.getfixturevalue(dataset)
    loaded_dir = build_dataset_with_sql(data_dir, tmp_path)

    def query_by_key(key_column, query_name):
        statement = sql.build_statement(query_name).replace(
            "2024-01-10 12:10", "2024-01-17 12:10"
        )
        return {
            row[key_column]: row for row in run_sql(loaded_dir, statement).to_pylist()
        }

    live_listings = query_by_key("auction_id", "live_market")
    underpriced = query_by_key("auction_id", "underpriced_listings")
    signals = query_by_key("item_id", "relative_item_prices")
    items = query_by_key("item_id", "item_vendor_prices")
    advice_rows = trading.load_retrain_and_report(spark, data_dir).toArrow().to_pylist()
    assert sorted(row["auction_id"] for row in advice_rows) == sorted(live_listings)
    for row in advice_rows:
        expected = items.get(row["item_id"], {"name": None}) | signals[row["item_id"]]
        expected |= live_listings[row["auction_id"]] | {
            "underpriced": row["auction_id"] in underpriced
        }
        assert row | expected == expected | row
        margin = row["recommended_unit_price"] - row["buyout_price"]
        assert row["is_offer"] == (row["historical_price"] > 0 and margin >= 1)


def test_failed_refresh_completes_on_retry_without_duplicates(
    spark, awkward_dir, tmp_path, crash_once
):
    store = common.create_dataset_store(spark, awkward_dir)
    pending_input = advice.PendingInput.of(Dataset(spark, awkward_dir))
    refresh_args = (
        store,
        pending_input,
        common.RULES_AFTER_FEED,
        str(tmp_path / "model"),
        str(tmp_path / "reports"),
    )
    crash_once("item_catalog")
    with pytest.raises(InjectedFailure):
        advice.refresh_advice(*refresh_args)
    advice.refresh_advice(*refresh_args)

    loaded_dir = build_dataset_with_sql(awkward_dir, tmp_path)
    for table in store.core_tables:
        assert (
            table.read().count()
            == run_sql(loaded_dir, f"FROM {table.spec.name}").num_rows
        )
    report_names = {path.parts[-3] for path in tmp_path.glob("reports/*/*/*.csv")}
    assert report_names == {"quotes", "offers", "underpriced"}
