"""Incremental updates of the silver tables as raw documents land.

Each batch is landed first, then used only to identify the raw days that changed. New documents for
those days are parsed into the feed's ledger, and the silver partitions that gain or lose rows are
rewritten from the ledger. Days that no document has ever produced rows for are left untouched, so
empty or malformed documents cannot overwrite imported history.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.domain import CATEGORY_FEED, MARKET_FEED, REGION_FEED
from pricelake.ingest.landing import market_documents
from pricelake.lake import Lake
from pricelake.operators.frames import collect_distinct_values
from pricelake.schemas import BRANCH_TABLES, build_schema
from pricelake.session import run_concurrently
from pricelake.silver import category, market, region
from pricelake.sources.documents import DocumentTable
from pricelake.sources.parquet import day_partition, literal_table, should_rebalance
from pricelake.streaming.batches import StreamJob
from pricelake.streaming.ledger import DocumentLedger


@dataclass(frozen=True)
class _SilverUpdater:
    """Applies one feed's changes to its silver tables through the `write` callback."""

    lake: Lake
    feed: str
    ledger: DocumentLedger
    write: Callable[[], None]

    def refresh(self, raw_days: list[int]) -> None:
        self.ledger.catch_up(raw_days)
        if self.ledger.unwritten:
            self.write()
            self.ledger.mark_written()

    def absorb(self, documents: DataFrame) -> None:
        self.refresh(self.lake.raw.land(self.feed, documents))

    def follow(self, job_prefix: str, documents: DataFrame | None) -> None:
        """Process a document stream or, if None, the documents already landed in the raw store."""
        if documents is not None:
            job = StreamJob(self.lake, f"{job_prefix}-documents")
            job.drain(documents, lambda batch_df, _: self.absorb(batch_df))
            return

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self.refresh(
                collect_distinct_values(
                    DocumentTable(batch_df).of_feed(self.feed), "raw_dt"
                )
            )

        landed_keys = self.lake.raw.stream(self.feed).select("object_key")
        StreamJob(self.lake, f"{job_prefix}-landings").drain(landed_keys, process_batch)


def _aggregate_contributions(day: str, rows: DataFrame, digest: Column) -> DataFrame:
    return rows.groupBy(
        "raw_dt", F.lit("").alias("branch"), F.col(day).alias("dt")
    ).agg(digest)


def _build_category_updater(
    lake: Lake, code_names: DataFrame, region_names: DataFrame
) -> _SilverUpdater:
    ledger = DocumentLedger(
        lake,
        CATEGORY_FEED,
        category.priced_items,
        partial(_aggregate_contributions, "raw_dt"),
    )

    def write() -> None:
        changed_days = {entry.dt for entry in ledger.unwritten}
        enriched_df = category.enrich_category_prices(
            ledger.rows(changed_days), code_names, region_names
        )
        lake.table("category_prices").replace_partitions(
            enriched_df,
            map(day_partition, changed_days),
            should_rebalance(len(changed_days)),
        )
        lake.sync_catalog("category_prices")

    return _SilverUpdater(lake, CATEGORY_FEED, ledger, write)


def _build_market_updater(
    lake: Lake, region_names: DataFrame, product_dim: DataFrame
) -> _SilverUpdater:
    """Build the updater for market prices, which are partitioned by survey day.

    A day's history is replaced only by documents whose raw day matches that survey day.
    """
    ledger = DocumentLedger(
        lake, MARKET_FEED, market.shelf_quotes, partial(_aggregate_contributions, "dt")
    )

    def write() -> None:
        changed_days = {entry.dt for entry in ledger.unwritten}
        raw_days = {
            entry.raw_dt
            for entry in ledger.shares | ledger.unwritten
            if entry.dt in changed_days
        }
        replace_days = changed_days & {
            entry.dt for entry in ledger.shares if entry.dt == entry.raw_dt
        }
        quotes = ledger.rows(raw_days).filter(F.col("dt").isin(changed_days))
        enriched_df = market.enrich_market_prices(quotes, region_names, product_dim)
        merge_days = changed_days - replace_days
        rebalance = should_rebalance(len(changed_days))
        market.rewrite_market_days(
            lake, enriched_df, raw_days, replace_days, merge_days, rebalance
        )
        lake.sync_catalog("market_prices")

    return _SilverUpdater(lake, MARKET_FEED, ledger, write)


def _build_region_updater(lake: Lake, product_dim: DataFrame) -> _SilverUpdater:
    """Build the region updater. A branch's snapshot date can change as its documents arrive.

    Weekend raw days repeat Friday's snapshot, and the latest raw day is used as its source. A
    snapshot is rewritten when its source gets new documents, is superseded, or moves to another date.
    """
    ledger = DocumentLedger(
        lake,
        REGION_FEED,
        lambda documents: region.route_by_category(
            region.flatten_region_prices(documents)
        ),
        lambda rows, digest: rows.groupBy("raw_dt", "branch").agg(
            region.snapshot_dt(), digest
        ),
    )

    def write() -> None:
        latest_raw_days = {
            (entry.branch, entry.dt): entry.raw_dt for entry in sorted(ledger.shares)
        }
        stale_keys = {
            (entry.branch, entry.dt)
            for entry in ledger.unwritten
            if entry.raw_dt >= latest_raw_days.get((entry.branch, entry.dt), 0)
        }
        snapshot_sources = [
            (latest_raw_days[key], *key) for key in stale_keys & latest_raw_days.keys()
        ]
        snapshots = literal_table(
            lake.spark, snapshot_sources, build_schema("raw_dt branch dt")
        )
        routed_df = ledger.rows({raw_dt for raw_dt, _, _ in snapshot_sources})
        lake.table("region_branches").replace_partitions(
            region.build_region_snapshots(routed_df, snapshots, product_dim),
            [(branch, *day_partition(dt)) for branch, dt in stale_keys],
            should_rebalance(len(stale_keys)),
        )
        lake.sync_catalog(*BRANCH_TABLES)

    return _SilverUpdater(lake, REGION_FEED, ledger, write)


def follow_category_documents(
    lake: Lake,
    documents: DataFrame | None,
    code_names: DataFrame,
    region_names: DataFrame,
) -> None:
    """Update the silver category prices from a stream of raw documents."""
    _build_category_updater(lake, code_names, region_names).follow(
        "category", documents
    )


def follow_market_documents(
    lake: Lake,
    documents: DataFrame | None,
    region_names: DataFrame,
    product_dim: DataFrame,
) -> None:
    """Update the silver shelf prices from a stream of raw documents."""
    _build_market_updater(lake, region_names, product_dim).follow("market", documents)


def follow_region_documents(
    lake: Lake, documents: DataFrame | None, product_dim: DataFrame
) -> None:
    """Maintain one snapshot per raw day in the three branch tables from a raw document stream."""
    _build_region_updater(lake, product_dim).follow("region", documents)


def ingest_market_documents(
    lake: Lake, documents: DataFrame, region_names: DataFrame, product_dim: DataFrame
) -> None:
    """Land a batch of market documents and rewrite the affected daily partitions."""
    _build_market_updater(lake, region_names, product_dim).absorb(documents)


def follow_market_responses(
    lake: Lake, responses: DataFrame, region_names: DataFrame, product_dim: DataFrame
) -> None:
    """Update the silver shelf prices from a stream of feed responses.

    The current version of a document is determined by fetch time, not arrival order.
    """
    updater = _build_market_updater(lake, region_names, product_dim)
    StreamJob(lake, "market-responses").drain(
        responses, lambda batch_df, _: updater.absorb(market_documents(batch_df))
    )


def refresh_silver(lake: Lake) -> None:
    """Process the documents landed in the raw store since the last call, then stop."""
    code_names, region_names, product_dim = lake.dimensions(
        "code_names", "region_names", "product_dim"
    )
    jobs_by_feed = {
        CATEGORY_FEED: partial(
            follow_category_documents, lake, None, code_names, region_names
        ),
        MARKET_FEED: partial(
            follow_market_documents, lake, None, region_names, product_dim
        ),
        REGION_FEED: partial(follow_region_documents, lake, None, product_dim),
    }
    run_concurrently(
        lake.spark,
        lambda feed: jobs_by_feed[feed](),
        filter(lake.raw.days, jobs_by_feed),
    )
