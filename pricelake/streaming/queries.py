"""Streaming jobs that replay an exported table into a scratch lake and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.domain import CATEGORY_FEED, MARKET_FEED, REGION_FEED
from pricelake.lake import Lake
from pricelake.operators.frames import union_with_label
from pricelake.session import run_concurrently
from pricelake.sources.documents import DocumentTable
from pricelake.sources.parquet import read_table, read_tables
from pricelake.sources.raw_store import as_corrections
from pricelake.streaming import marts, silver
from pricelake.streaming.batches import StreamJob, replay

# Maps each refreshed table to its report label and price column.
_REFRESHED_TABLES = {
    "category_prices": ("category_prices", "base_pr"),
    "market_prices": ("market_prices", "price"),
    "region_prices": ("region_prices", "base_pr"),
    "livestock_prices": ("livestock", "base_pr"),
    "grocery_prices": ("grocery", "base_pr"),
}


def _replay_feed(documents: DataFrame, feed: str) -> DataFrame:
    return replay(DocumentTable(documents).of_feed(feed).drop("raw_dt"))


def stream_category_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the cleaned category prices from a stream of documents."""
    documents, *lookups = read_tables(
        spark, data_dir, "raw_documents", "code_names", "region_names"
    )
    lake = Lake.scratch(spark)
    silver.follow_category_documents(
        lake, _replay_feed(documents, CATEGORY_FEED), *lookups
    )
    return lake.read("category_prices")


def stream_market_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the cleaned shelf prices from a stream of documents."""
    documents, *lookups = read_tables(
        spark, data_dir, "raw_documents", "region_names", "product_dim"
    )
    lake = Lake.scratch(spark)
    silver.follow_market_documents(lake, _replay_feed(documents, MARKET_FEED), *lookups)
    return lake.read("market_prices")


def stream_region_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the three regional snapshot tables from a stream of documents."""
    documents, product_dim = read_tables(
        spark, data_dir, "raw_documents", "product_dim"
    )
    lake = Lake.scratch(spark)
    silver.follow_region_documents(
        lake, _replay_feed(documents, REGION_FEED), product_dim
    )
    return lake.read("region_branches")


def stream_market_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of refetched and corrected documents to the cleaned shelf prices."""
    documents, responses, *lookups = read_tables(
        spark,
        data_dir,
        "raw_documents",
        "feed_responses",
        "region_names",
        "product_dim",
    )
    lake = Lake.scratch(spark)
    silver.ingest_market_documents(lake, documents, *lookups)
    response_stream = replay(responses.filter(F.col("feed") == MARKET_FEED))
    silver.follow_market_responses(lake, response_stream, *lookups)
    return lake.read("market_prices")


def refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to the cleaned history and return totals by table, day and region."""
    feeds = (CATEGORY_FEED, MARKET_FEED, REGION_FEED)
    history_tables = ("category_prices", "market_prices", "region_prices")
    lake = Lake.scratch(spark)
    lake.adopt(
        data_dir, *feeds, *history_tables, "code_names", "region_names", "product_dim"
    )
    namespace = lake.register(names=[*_REFRESHED_TABLES])
    silver.refresh_silver(lake)

    def land_and_refresh(versions: DataFrame, _batch_id: int) -> None:
        run_concurrently(
            spark, lambda feed: lake.raw.land(feed, as_corrections(versions)), feeds
        )
        silver.refresh_silver(lake)

    corrections = replay(read_table(spark, data_dir, "raw_versions"))
    StreamJob(lake, "corrections").drain(corrections, land_and_refresh)
    totals = {
        label: spark.table(f"{namespace}.{name}")
        .groupBy("dt", "country_cd")
        .agg(F.count("*").alias("row_count"), F.sum(price_col).alias("price_sum"))
        for name, (label, price_col) in _REFRESHED_TABLES.items()
    }
    return union_with_label(totals, "table_name")


def stream_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the daily channel mart from shelf prices, including late data."""
    prices = read_table(spark, data_dir, "market_prices").select(
        *marts.CHANNEL_INPUT_COLUMNS
    )
    lake = Lake.scratch(spark)
    marts.follow_channel_daily(lake, replay(prices))
    return lake.read("live_channel_daily").drop("created_at")


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest price and its direction of change for each market and product."""
    prices = read_table(spark, data_dir, "market_prices").select(
        *marts.LATEST_QUOTES_INPUT_COLUMNS
    )
    lake = Lake.scratch(spark)
    marts.follow_latest_quotes(lake, replay(prices))
    return lake.read("latest_quotes").drop("bucket")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly collector calls, retries, timeouts, errors and response time per feed."""
    calls = read_table(spark, data_dir, "feed_responses").select(
        *marts.HEALTH_INPUT_COLUMNS
    )
    lake = Lake.scratch(spark)
    marts.follow_feed_health(lake, replay(calls))
    return lake.read("feed_health").drop("fetch_day")
