"""Analytical queries over the shelf price history of an export."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.lake import Lake
from pricelake.operators.frames import union_batches
from pricelake.sources.parquet import read_table
from pricelake.trends import series, sketches, weekly


def price_lookbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive lookback prices and the daily price change from the shelf prices."""
    return series.compute_price_lookbacks(read_table(spark, data_dir, "market_prices"))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and four-week lows and highs per product and region."""
    return series.compute_rolling_stats(read_table(spark, data_dir, "market_prices"))


def fill_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill prices over weekends, holidays and missed surveys for up to six days."""
    return series.forward_fill_prices(read_table(spark, data_dir, "market_prices"))


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each market's price history into spells (periods of constant price)."""
    return series.compute_price_spells(read_table(spark, data_dir, "market_prices"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shelf prices far from their product's weekly median, such as data entry errors."""
    return weekly.detect_weekly_outliers(read_table(spark, data_dir, "market_prices"))


def weekly_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly price statistics at every level of the product hierarchy."""
    return weekly.compute_hierarchy_rollup(read_table(spark, data_dir, "market_prices"))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly chained price index per category from matched series only."""
    return weekly.compute_chained_index(read_table(spark, data_dir, "market_prices"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 prices per item and channel."""
    return sketches.compute_price_quantiles(
        read_table(spark, data_dir, "market_prices")
    )


def approx_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shop counts per item, monthly and overall, from stored sketches."""
    table = Lake.scratch(spark).table("shop_sketches")
    table.overwrite(
        sketches.build_monthly_shop_sketches(
            read_table(spark, data_dir, "market_prices")
        )
    )
    sketch_df = table.read()
    return union_batches(
        [
            sketches.estimate_distinct_shops(sketch_df, "year", "month"),
            sketches.estimate_distinct_shops(sketch_df),
        ]
    )


def approx_most_quoted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently quoted items with approximate counts."""
    return sketches.find_frequent_items(read_table(spark, data_dir, "market_prices"))
