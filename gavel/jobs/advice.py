"""End-to-end job that ingests pending input, retrains the model and writes all three reports."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import ifnull, lit

from gavel.jobs import ingest, pricing
from gavel.jobs.backfill import CatalogBackfill
from gavel.jobs.pricing import Appraiser
from gavel.operators import polls
from gavel.operators.signals import PRICE_SIGNAL_COLUMNS
from gavel.rules import SaleRules
from gavel.runtime import repartition_to_cores, materialize, run_concurrently
from gavel.sources import landing
from gavel.sources.dataset import Dataset
from gavel.sources.store import MarketStore


class PendingInput(NamedTuple):
    """Raw input for one run. ``newest_poll`` is the subset of the feed used as the live market."""

    snapshot_files: DataFrame
    feed: DataFrame
    newest_poll: DataFrame
    item_documents: DataFrame
    request_files: DataFrame

    @classmethod
    def of(
        cls,
        dataset: Dataset,
        snapshots_dir: str | None = None,
        requests_dir: str | None = None,
    ) -> Self:
        """Read a dataset's raw tables, optionally overriding its archives with file directories."""
        spark = dataset.spark
        return cls(
            landing.read_files(spark, snapshots_dir or dataset.path("snapshot_files")),
            dataset.read("auction_feed"),
            landing.read_latest_poll(spark, dataset.path("auction_feed")),
            repartition_to_cores(dataset.read("item_documents")),
            landing.read_files(spark, requests_dir or dataset.path("request_files")),
        )


def refresh_advice(
    store: MarketStore,
    pending_input: PendingInput,
    rules: SaleRules,
    model_dir: str,
    reports_dir: str,
) -> DataFrame:
    """Run the job and return each live listing with its recommended price and both bargain flags.

    Overwrites the ``quotes``, ``offers`` and ``underpriced`` CSV reports under ``reports_dir``. All
    three are based on the same store state, live market and saved model. Every step is idempotent,
    so an interrupted run can be completed by rerunning it.
    """
    ingest.ingest_snapshots(store, pending_input.snapshot_files)
    ingest.ingest_feed(store, pending_input.feed)
    CatalogBackfill(store, limit=None).run(pending_input.item_documents)

    market = store.market()
    live_df = materialize(polls.get_buyable_listings(pending_input.newest_poll))
    appraiser = Appraiser.train(model_dir, market, live_df, rules)
    request_files_df = pending_input.request_files
    _, scored_df, underpriced_df = run_concurrently(
        store.spark,
        lambda: pricing.report_file_quotes(
            appraiser, store, request_files_df, f"{reports_dir}/quotes"
        ),
        lambda: pricing.report_best_offers(appraiser, live_df, f"{reports_dir}/offers"),
        lambda: pricing.report_underpriced(
            live_df, market.item_catalog, f"{reports_dir}/underpriced"
        ),
    )
    return (
        appraiser.quote(live_df)
        .join(scored_df.select("auction_id", "is_offer"), "auction_id", "left")
        .join(underpriced_df.select("auction_id", "underpriced"), "auction_id", "left")
        .select(
            "auction_id",
            "item_id",
            "name",
            "quantity",
            "buyout_price",
            "unit_price",
            *PRICE_SIGNAL_COLUMNS,
            "recommended_unit_price",
            *(
                ifnull(flag, lit(False)).alias(flag)
                for flag in ("is_offer", "underpriced")
            ),
        )
    )
