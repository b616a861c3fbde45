"""Filtering and aggregation helpers shared by the channel and region reports."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.domain import ALL_CATEGORIES

PRODUCT_NAME_KEY = ("item_nm", "kind_nm")

DayFilter = datetime.date | str | None


def filter_prices(
    df: DataFrame,
    day: DayFilter = None,
    category: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Filter by survey date, category and region. Empty values and `ALL_CATEGORIES` are ignored."""
    if day:
        date = datetime.date.fromisoformat(day) if isinstance(day, str) else day
        df = df.filter(F.col("res_dt") == date)
    if category and category != ALL_CATEGORIES:
        df = df.filter(F.col("category_nm") == category)
    if region:
        df = df.filter(F.col("country_nm") == region)
    return df


def aggregate_daily_stats(daily_stats: DataFrame, *key: str) -> DataFrame:
    """Aggregate a daily mart to one row per key.

    `avg_price` is the unweighted mean of the daily means, so a day or grade with many quotes
    has the same weight as one with few.
    """
    return daily_stats.groupBy(*key).agg(
        F.avg("avg_price").alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("record_count").alias("total_records"),
    )
