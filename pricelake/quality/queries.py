"""Data quality audits over an export."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake.domain import MARKET_FEED
from pricelake.ingest.queries import plan_feed_requests
from pricelake.quality import collection, documents, tables
from pricelake.schemas import CLEANED_TABLES
from pricelake.silver.market import clean_market_prices
from pricelake.sources.documents import exported_documents
from pricelake.sources.parquet import read_table, read_tables


def find_duplicate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate shelf price keys and flag those with conflicting prices."""
    return tables.find_duplicate_quote_keys(
        read_table(spark, data_dir, "market_prices")
    )


def check_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the manually maintained dimensions, which would cause join fan-out."""
    dimensions = read_tables(
        spark, data_dir, "product_dim", "product_seasons", "region_coords"
    )
    return tables.find_duplicate_dimension_keys(*dimensions)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows missing a value required by the marts, per silver table and day."""
    return tables.count_missing_values(
        {name: read_table(spark, data_dir, name) for name in CLEANED_TABLES}
    )


def find_unlisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product codes that have shelf prices but still need adding to the product dimension."""
    return tables.find_unmatched_product_codes(
        *read_tables(spark, data_dir, "market_prices", "product_dim")
    )


def audit_price_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published price changes that are inconsistent with the underlying prices.

    The top mover rankings use the published changes as is.
    """
    return tables.find_inconsistent_price_changes(
        read_table(spark, data_dir, "region_prices")
    )


def reconcile_feed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published regional price with the mean of its underlying shelf prices."""
    price_dfs = read_tables(spark, data_dir, "category_prices", "market_prices")
    return tables.compare_published_and_shelf_prices(*price_dfs)


def market_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shelf prices that reloading the raw documents would insert, delete or update."""
    existing_df, *dimensions = read_tables(
        spark, data_dir, "market_prices", "region_names", "product_dim"
    )
    raw_df = exported_documents(spark, data_dir).scan(MARKET_FEED)
    return tables.find_price_revisions(
        existing_df, clean_market_prices(raw_df, *dimensions)
    )


def raw_store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw store files, bytes, non-JSON files and malformed documents per feed and day."""
    return documents.summarize_raw_store(read_table(spark, data_dir, "raw_documents"))


def audit_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize strict and lenient parsing outcomes for the market feed's price strings."""
    return documents.count_price_parse_outcomes(exported_documents(spark, data_dir))


def reconcile_market_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw market document and element counts with the expected silver row counts."""
    product_dim_df = read_table(spark, data_dir, "product_dim")
    return documents.reconcile_market_load_counts(
        exported_documents(spark, data_dir), product_dim_df
    )


def find_missing_documents(
    spark: SparkSession,
    data_dir: str,
    start_date: datetime.date = datetime.date(2025, 12, 31),
    end_date: datetime.date = datetime.date(2026, 1, 9),
) -> DataFrame:
    """Find the date ranges that need a market backfill, per major city and product."""
    dimensions = read_tables(spark, data_dir, "product_tree", "region_names")
    source = exported_documents(spark, data_dir)
    return documents.find_missing_market_ranges(
        source, *dimensions, start_date, end_date
    )


def find_unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled requests with no accepted response, along with the failure reason."""
    responses_df = read_table(spark, data_dir, "feed_responses")
    return collection.get_unanswered_requests(
        plan_feed_requests(spark, data_dir), responses_df
    )


def find_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions missing from a snapshot, and therefore from its downstream marts."""
    return collection.get_snapshot_gaps(read_table(spark, data_dir, "region_prices"))
