"""Approximate aggregations over the full price history, using bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.gold.statistics import get_channel_prices, record_count
from pricelake.operators.frames import not_null

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# 2^13 registers give a standard error of about 1.1%, in at most a few kilobytes per sketch.
_SHOP_SKETCH_BITS = 13

# A frequent-items sketch tracking m items over n rows has a maximum count error of 3.5 n / m, and
# may omit items whose count is up to twice that bound.
_FREQUENT_ITEMS_ERROR = 7

# Number of per-task sketches merged in each group. Counts are then summed across groups.
_SKETCHES_PER_MERGE = 200


def compute_price_quantiles(
    market_prices: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the p10, p50 and p90 prices per item and channel. Each is an observed price."""
    quantiles = F.percentile_approx(
        "price", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        get_channel_prices(market_prices.filter(not_null("item_cd")))
        .groupBy("item_cd", "channel_type")
        .agg(
            record_count(),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def build_monthly_shop_sketches(market_prices: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the shops that priced each item in each month.

    Chain names repeat across regions, so a shop is identified by region and market name.
    """
    shop_hash = F.xxhash64("country_cd", "market_nm")
    return (
        market_prices.filter(not_null("price", "item_cd", "country_cd", "market_nm"))
        .groupBy("item_cd", "year", "month")
        .agg(
            record_count(),
            F.hll_sketch_agg(shop_hash, _SHOP_SKETCH_BITS).alias("shop_sketch"),
        )
    )


def estimate_distinct_shops(sketches: DataFrame, *period_cols: str) -> DataFrame:
    """Estimate the distinct shop count per item and period from any set of monthly sketches."""
    return sketches.groupBy("item_cd", *period_cols).agg(
        F.sum("record_count").alias("record_count"),
        F.hll_sketch_estimate(F.hll_union_agg("shop_sketch")).alias("shop_count"),
    )


def find_frequent_items(
    market_prices: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Return all items with a row frequency of at least `min_support`, and none below half of it.

    Each task shuffles one sketch regardless of item cardinality. The sketch is sized for an error
    of at most `min_support / 4`, and the filter threshold is midway between the two guarantees.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_support / 4))
    top_k_counts = F.expr(
        f"approx_top_k(item_cd, {max_items_tracked}, {max_items_tracked})"
    )
    items = market_prices.filter(not_null("item_cd"))
    return (
        items.groupBy(F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(top_k_counts.alias("counts"))
        .select(F.inline("counts").alias("item_cd", "record_count"))
        .groupBy("item_cd")
        .agg(F.sum("record_count").alias("record_count"))
        .withColumn("total_records", items.select(F.count("*")).scalar())
        .filter(F.col("record_count") >= 0.75 * min_support * F.col("total_records"))
    )
