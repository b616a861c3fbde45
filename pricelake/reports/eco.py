"""Reports on eco-certified products: prices by outlet type and the premium over regular products."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.domain import ECO_OUTLETS
from pricelake.functions.numbers import round_for_stability
from pricelake.operators.frames import (
    filter_to_max,
    not_null,
    filter_to_matching_days,
    filter_valid_prices,
)
from pricelake.operators.ranking import ascending, add_row_numbers, top_rows

_ITEM_KEY = ("res_dt", "item_cd", "item_nm")


def newest_eco_stats(eco_stats: DataFrame) -> DataFrame:
    """Return the statistics for the latest survey date."""
    return filter_to_max(eco_stats, "res_dt").select(
        *_ITEM_KEY,
        "market_category",
        "record_count",
        "avg_price",
        "min_price",
        "max_price",
    )


def summarize_eco(latest_stats: DataFrame) -> DataFrame:
    """Return one row with the date, row count, distinct item name count and mean `avg_price`."""
    return latest_stats.agg(
        F.max("res_dt").alias("res_dt"),
        F.count("*").alias("row_count"),
        F.count_distinct("item_nm").alias("item_count"),
        F.avg("avg_price").alias("avg_price"),
    )


def compute_outlet_prices(latest_stats: DataFrame) -> DataFrame:
    """Return the mean price per item and outlet type, excluding rows with null keys.

    One survey date may span several month partitions, so the mean is weighted by record count.
    """
    weighted_mean = F.sum(F.col("avg_price") * F.col("record_count")) / F.sum(
        "record_count"
    )
    valid_stats = latest_stats.filter(not_null(*_ITEM_KEY, "market_category"))
    return valid_stats.groupBy(*_ITEM_KEY, "market_category").agg(
        weighted_mean.alias("avg_price")
    )


def _price_spread() -> Column:
    return round_for_stability(F.max("avg_price") - F.min("avg_price")).alias(
        "price_spread"
    )


def pivot_outlets(
    prices: DataFrame, outlets: Mapping[str, str] | Iterable[str] = ECO_OUTLETS
) -> DataFrame:
    """Pivot to one price column per listed outlet type, plus the spread over all types in the data.

    `outlets` lists outlet types, or maps them to column name prefixes. Explicit pivot values keep
    the schema stable and avoid an extra scan to discover them.
    """
    column_prefixes = (
        outlets if isinstance(outlets, Mapping) else {name: name for name in outlets}
    )
    outlet = F.col("market_category")
    price_columns = [
        F.max(F.when(outlet == name, F.col("avg_price"))).alias(f"{prefix}_price")
        for name, prefix in column_prefixes.items()
    ]
    return prices.groupBy(*_ITEM_KEY).agg(*price_columns, _price_spread())


def get_top_spreads(prices: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` items with the largest price spread across outlet types."""
    spreads = prices.groupBy(*_ITEM_KEY).agg(
        _price_spread(), F.count("*").alias("category_count")
    )
    return top_rows(
        spreads, [F.desc("price_spread"), *ascending("item_cd", "item_nm")], k
    )


def rank_outlets_by_price(prices: DataFrame, k: int = 5) -> DataFrame:
    """Rank outlet types by ascending price for the `k` items with the largest spreads.

    A shop whose name contains no outlet type counts as its own type, so the number of rows per
    item is not fixed.
    """
    top_items = F.broadcast(get_top_spreads(prices, k))
    item_columns = ("ranking", "item_cd", "item_nm", "price_spread")
    outlet_prices = prices.join(top_items, list(_ITEM_KEY)).select(
        *item_columns,
        "market_category",
        round_for_stability("avg_price").alias("avg_price"),
    )
    ranked = add_row_numbers(
        outlet_prices,
        ["ranking"],
        ascending("avg_price", "market_category"),
        "position",
    )
    return ranked.select(*item_columns, "position", "market_category", "avg_price")


def compute_certified_premium(
    eco_prices: DataFrame, market_prices: DataFrame
) -> DataFrame:
    """Compare mean certified and regular prices, matched on day, item, kind and unit."""
    key = ["res_dt", "item_cd", "kind_cd", "product_cls_unit"]

    def aggregate_prices(prices: DataFrame, prefix: str) -> DataFrame:
        measures = F.avg("price").alias(f"{prefix}_price"), F.count("*").alias(
            f"{prefix}_records"
        )
        return filter_valid_prices(prices, *key).groupBy(*key).agg(*measures)

    regular_prices = aggregate_prices(
        filter_to_matching_days(market_prices, eco_prices), "regular"
    )
    joined = aggregate_prices(eco_prices, "eco").join(regular_prices, key)
    ratio = (F.col("eco_price") / F.col("regular_price")).alias("premium_ratio")
    return joined.select(
        *key, "eco_price", "regular_price", "eco_records", "regular_records", ratio
    )
