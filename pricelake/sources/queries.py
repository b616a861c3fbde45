"""Jobs for storage maintenance, catalog registration and exporting the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.domain import FEEDS
from pricelake.lake import Lake
from pricelake.operators.frames import conform_columns, union_with_label, union_batches
from pricelake.schemas import CLEANED_TABLES, build_schema
from pricelake.session import run_concurrently
from pricelake.sources.catalog import count_rows_by_partition
from pricelake.sources.csv_files import read_csv_table, write_csv_table
from pricelake.sources.parquet import read_table, read_tables
from pricelake.sources.raw_store import UNKNOWN_FEED, as_corrections, as_versions
from pricelake.sources.scratch import scratch_path

CSV_EXPORT = build_schema("""
    res_dt country_cd country_nm market_nm product_no item_nm kind_cd kind_nm rank_cd
    product_cls_unit price
""")
ALL_PRICES = build_schema("""
    dt res_dt country_cd market_nm product_no category_cd item_cd kind_cd rank_cd product_cls_unit
    price
""")

# Feeds that publish prices use different names for the price and unit columns.
_COLUMN_RENAMES = {"base_pr": "price", "unit": "product_cls_unit"}


def register_silver_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Register the cleaned tables in the catalog and query it for row counts per partition.

    If no namespace is given, a new one is created to avoid replacing existing table definitions.
    """
    namespace = Lake.scratch(spark).adopt(data_dir, *CLEANED_TABLES).register(namespace)
    row_counts = {
        name: count_rows_by_partition(spark, f"{namespace}.{name}")
        for name in CLEANED_TABLES
    }
    return union_with_label(row_counts, "table_name")


def export_market_prices_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the shelf prices to CSV and read the export back."""
    path = scratch_path(spark, "market-prices-csv")
    write_csv_table(
        read_table(spark, data_dir, "market_prices").select(CSV_EXPORT.names), path
    )
    return read_csv_table(spark, path, CSV_EXPORT)


def union_price_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four cleaned tables into one price table, filling missing columns with null."""
    tables = {
        name: conform_columns(
            read_table(spark, data_dir, name), _COLUMN_RENAMES, ALL_PRICES.names
        )
        for name in CLEANED_TABLES
    }
    return union_with_label(tables, "source")


def compact_raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a raw store and return each key's retained version and reclaimed space."""
    documents, raw_versions = read_tables(
        spark, data_dir, "raw_documents", "raw_versions"
    )
    versions = as_versions(documents).union(
        as_corrections(raw_versions.dropDuplicates(["version_id"]))
    )
    store = Lake.scratch(spark).raw

    def land_and_compact(feed: str) -> DataFrame:
        store.land(feed, versions)
        return store.compact(feed)

    stats_df = union_batches(
        run_concurrently(spark, land_and_compact, (*FEEDS, UNKNOWN_FEED))
    )
    return stats_df.withColumnRenamed("response_id", "version_id")
