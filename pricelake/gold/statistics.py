"""Daily price statistics marts by sales channel, region and market category.

Each mart is a simple group-by that benefits from map-side partial aggregation. The exact distinct
count of markets cancels that benefit, so callers that need it should first pass the prices through
`repartition_by_day_and_product`.
"""

import contextlib
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.domain import SUPERMARKET, TRADITIONAL
from pricelake.operators.frames import not_null
from pricelake.operators.ranking import ascending
from pricelake.operators.sizing import task_count

_CALENDAR_COLUMNS = (
    "res_dt",
    "year",
    "month",
    "week_of_year",
    "weekday_nm",
    "weekend_yn",
)

PRODUCT_NAME_COLUMNS = ("category_nm", "item_nm", "kind_nm", "rank_nm")
CHANNEL_DAILY_KEY = (*_CALENDAR_COLUMNS, "channel_type", *PRODUCT_NAME_COLUMNS)
REGION_DAILY_KEY = (
    *_CALENDAR_COLUMNS,
    "country_cd",
    "country_nm",
    *PRODUCT_NAME_COLUMNS,
)


def tag_channel(prices: DataFrame) -> DataFrame:
    """Add `channel_type`. Markets without the supermarket suffix are classified as traditional."""
    is_supermarket = F.col("market_nm").endswith(f"-{SUPERMARKET}")
    channel = F.when(is_supermarket, SUPERMARKET).otherwise(TRADITIONAL)
    return prices.withColumn("channel_type", channel)


def tag_market_category(prices: DataFrame) -> DataFrame:
    """Add `market_category`: the second part of a "shop-outlet" name, otherwise the full name."""
    outlet = F.trim(F.get(F.split("market_nm", "-", 3), 1))
    return prices.withColumn("market_category", F.coalesce(outlet, "market_nm"))


def price_aggregates() -> list[Column]:
    """Return aggregate expressions for the average, minimum and maximum `price`."""
    return [
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def record_count() -> Column:
    """Return an aggregate expression that counts the rows in each group."""
    return F.count("*").alias("record_count")


def repartition_by_day_and_product(
    market_prices: DataFrame, *extra_keys: str
) -> DataFrame:
    """Range-partition prices so aggregating and writing by month need no further shuffle.

    Otherwise, counting distinct markets takes two shuffles, one per market and one per group, each
    moving nearly every row. A market quotes a product about once a day, so even a high-volume
    product or day is spread over many tasks. `extra_keys` adds grouping columns that further split
    a single day of a high-volume product.
    """
    partition_keys = ("year", "month", "res_dt", *PRODUCT_NAME_COLUMNS, *extra_keys)
    return market_prices.repartitionByRange(task_count(market_prices), *partition_keys)


@contextlib.contextmanager
def shared_by_day_and_product(market_prices: DataFrame) -> Iterator[DataFrame]:
    """Yield cached, repartitioned prices so channel and region statistics share one shuffle.

    Partitions are cached in memory until the context exits. Those that do not fit are reread from
    the existing shuffle output, so no row is shuffled or written to disk twice.
    """
    # Put the columns that vary between rows last to improve shuffle compression.
    projected_df = market_prices.select(*REGION_DAILY_KEY, "price", "market_nm")
    cached_df = (
        repartition_by_day_and_product(projected_df)
        .filter(not_null("price"))
        .persist(StorageLevel.MEMORY_ONLY)
    )
    try:
        # Trigger the shuffle now so concurrent jobs can reuse its output.
        cached_df.isEmpty()
        yield cached_df
    finally:
        cached_df.unpersist()


def _aggregate_daily_stats(prices: DataFrame, group_keys: tuple[str, ...]) -> DataFrame:
    market_count = F.count_distinct("market_nm").alias("market_count")
    return prices.groupBy(*group_keys).agg(
        *price_aggregates(), record_count(), market_count
    )


def get_channel_prices(market_prices: DataFrame) -> DataFrame:
    """Filter to rows with a non-null price and market name, and add `channel_type`."""
    return tag_channel(market_prices.filter(not_null("price", "market_nm")))


def channel_daily_stats(market_prices: DataFrame) -> DataFrame:
    """Compute price statistics per day, channel and product."""
    return _aggregate_daily_stats(get_channel_prices(market_prices), CHANNEL_DAILY_KEY)


def region_daily_stats(market_prices: DataFrame) -> DataFrame:
    """Compute price statistics per day, region and product, including rows with a null market."""
    return _aggregate_daily_stats(
        market_prices.filter(not_null("price", "country_nm")), REGION_DAILY_KEY
    )


def compute_eco_price_stats(eco_prices: DataFrame) -> DataFrame:
    """Compute eco price statistics per day, item and market category, across kinds and units."""
    group_keys = ("res_dt", "item_cd", "item_nm", "market_category", "year", "month")
    tagged_prices = tag_market_category(eco_prices.filter(not_null("price")))
    return tagged_prices.groupBy(*group_keys).agg(record_count(), *price_aggregates())


def item_record_counts(
    category_prices: DataFrame, year: int = 2025, month: int = 12, limit: int = 100
) -> DataFrame:
    """Return the first `limit` row counts by day, product class and item for the given month."""
    return (
        category_prices.filter((F.col("year") == year) & (F.col("month") == month))
        .groupBy("res_dt", "year", "month", "product_cls_nm", "item_nm")
        .agg(record_count())
        .orderBy(ascending("res_dt", "product_cls_nm", "item_nm"))
        .limit(limit)
    )
