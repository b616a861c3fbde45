"""Gold-layer queries over an export. Each mart is written to a scratch lake and read back."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricelake.gold import snapshots
from pricelake.gold.checks import CHECKED_MARTS, mart_checks
from pricelake.gold.refresh import build_marts, refresh_marts
from pricelake.lake import Lake
from pricelake.quality.checks import count_violations
from pricelake.sources.parquet import read_table, read_tables


def _build_and_read_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake = Lake.scratch(spark)
    build_marts(lake, [name], partial(read_table, spark, data_dir))
    return lake.read(name).drop("created_at")


def mart_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest regional prices with the prices a day, a month and a year earlier."""
    return _build_and_read_mart(spark, data_dir, "mart_latest_prices")


def mart_top_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three products with the largest day-over-day price drops per region."""
    return _build_and_read_mart(spark, data_dir, "mart_top_price_drops")


def mart_top_price_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three products with the largest day-over-day price rises per region."""
    return _build_and_read_mart(spark, data_dir, "mart_top_price_rises")


def mart_in_season_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's in-season products with their locations and prices."""
    return _build_and_read_mart(spark, data_dir, "mart_in_season_products")


def mart_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily price statistics per product for supermarkets and traditional markets."""
    return _build_and_read_mart(spark, data_dir, "mart_channel_daily")


def mart_region_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily price statistics per product and region."""
    return _build_and_read_mart(spark, data_dir, "mart_region_daily")


def mart_eco_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics for eco-certified items per survey date and outlet type."""
    return _build_and_read_mart(spark, data_dir, "mart_eco_stats")


def mart_item_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 row counts by day and item for one month of the category feed."""
    return _build_and_read_mart(spark, data_dir, "mart_item_record_counts")


def rank_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all price drops and rises in the latest snapshot within each region."""
    region_prices = read_table(spark, data_dir, "region_prices")
    return snapshots.rank_moves(snapshots.get_latest_snapshot(region_prices))


def top_movers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest price drops and rises per region and snapshot."""
    return snapshots.top_moves_per_snapshot(
        read_table(spark, data_dir, "region_prices")
    )


def tag_snapshot_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full latest snapshot enriched with coordinates and season tags."""
    prices, coords, seasons = read_tables(
        spark, data_dir, "region_prices", "region_coords", "product_seasons"
    )
    return snapshots.tag_seasons(snapshots.get_latest_snapshot(prices), coords, seasons)


def check_gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-mover, season and snapshot marts and count violations per quality check."""
    lake = Lake.scratch(spark)
    read = partial(read_table, spark, data_dir)
    build_marts(lake, CHECKED_MARTS, read)
    return count_violations(mart_checks(lake, read("region_prices")), "mart")


def refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate all eight marts, returning their row and violation counts."""
    return refresh_marts(Lake.scratch(spark), partial(read_table, spark, data_dir))
