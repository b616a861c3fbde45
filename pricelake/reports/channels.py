"""Price comparisons between supermarkets and traditional markets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.domain import SUPERMARKET, TRADITIONAL
from pricelake.functions.numbers import round_for_stability
from pricelake.gold.statistics import tag_channel
from pricelake.operators.cleaning import round_measures
from pricelake.operators.frames import not_null, filter_valid_prices
from pricelake.operators.ranking import (
    ascending,
    add_row_numbers,
    top_per_group,
    top_rows,
)
from pricelake.reports.filters import (
    PRODUCT_NAME_KEY,
    DayFilter,
    filter_prices,
    aggregate_daily_stats,
)


def _value_for_channel(channel: str, column: str) -> Column:
    return F.when(F.col("channel_type") == channel, F.col(column))


def stats_by_channel(
    channel_daily: DataFrame, day: DayFilter = None, category: str | None = None
) -> DataFrame:
    """Return the mean, minimum and maximum price per product and channel."""
    return aggregate_daily_stats(
        filter_prices(channel_daily, day, category), *PRODUCT_NAME_KEY, "channel_type"
    )


def compute_channel_gaps(
    channel_daily: DataFrame, day: DayFilter = None, category: str | None = None
) -> DataFrame:
    """Return the channel prices and their difference for each named product sold in both channels.

    `price_diff` is negative where supermarkets are cheaper. The result is unordered.
    """
    supermarket_price = F.avg(_value_for_channel(SUPERMARKET, "avg_price"))
    traditional_price = F.avg(_value_for_channel(TRADITIONAL, "avg_price"))
    return (
        filter_prices(channel_daily, day, category)
        .filter(not_null("item_nm"))
        .groupBy(*PRODUCT_NAME_KEY)
        .agg(
            round_for_stability(supermarket_price).alias("supermarket_price"),
            round_for_stability(traditional_price).alias("traditional_price"),
            round_for_stability(supermarket_price - traditional_price).alias(
                "price_diff"
            ),
            F.sum(_value_for_channel(SUPERMARKET, "record_count")).alias(
                "supermarket_records"
            ),
            F.sum(_value_for_channel(TRADITIONAL, "record_count")).alias(
                "traditional_records"
            ),
        )
        .filter(not_null("price_diff"))
    )


def _order_by_gap_desc() -> list[Column]:
    return [F.abs("price_diff").desc(), *ascending(*PRODUCT_NAME_KEY)]


def rank_channel_gaps(
    channel_daily: DataFrame,
    day: DayFilter = None,
    category: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the largest channel gaps with a 1-based `position`, or all if `limit` is 0 or None."""
    gaps = compute_channel_gaps(channel_daily, day, category)
    if limit:
        return top_rows(gaps, _order_by_gap_desc(), limit, "position")
    ranked = add_row_numbers(gaps, [], _order_by_gap_desc(), "position")
    return ranked.select("position", *gaps.columns).orderBy("position")


def compare_channels(
    channel_daily: DataFrame,
    day: DayFilter = None,
    category: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return channel gaps, largest first. Setting `limit`, even to 0 (unlimited), adds `position`."""
    if limit is None:
        return compute_channel_gaps(channel_daily, day, category).orderBy(
            _order_by_gap_desc()
        )
    return rank_channel_gaps(channel_daily, day, category, limit)


def summarize_channels(gaps: DataFrame) -> DataFrame:
    """Return one row of means across products, using prices rounded to whole won as displayed."""
    measures = ("supermarket_price", "traditional_price", "price_diff")
    avg_exprs = [F.avg(name).alias(f"avg_{name}") for name in measures]
    return round_measures(gaps).agg(F.count("*").alias("product_count"), *avg_exprs)


def get_top_savings_by_channel(gaps: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` products with the largest savings in each channel, in whole won."""
    price_diff = F.col("price_diff")
    cheaper_channel = F.when(price_diff < 0, SUPERMARKET).otherwise(TRADITIONAL)
    savings = (
        round_measures(gaps)
        .filter(price_diff != 0)
        .withColumns({"cheaper_channel": cheaper_channel, "saving": F.abs(price_diff)})
    )
    top_savings = top_per_group(
        savings,
        ["cheaper_channel"],
        [F.desc("saving"), *ascending(*PRODUCT_NAME_KEY)],
        k,
    )
    return top_savings.select(
        "cheaper_channel",
        "ranking",
        *PRODUCT_NAME_KEY,
        "supermarket_price",
        "traditional_price",
        "saving",
    )


def compute_matched_channel_gaps(market_prices: DataFrame) -> DataFrame:
    """Compare the channels using only prices matched on product, region and day.

    Matched pairs avoid the bias in overall means from where and when each channel was surveyed.
    `price_ratio` is the geometric mean of the supermarket-to-traditional price ratio.
    """
    pair_key = ("product_no", "country_cd", "res_dt")
    matched_pairs = (
        tag_channel(filter_valid_prices(market_prices, *pair_key, "market_nm"))
        .groupBy(*pair_key)
        .agg(
            F.avg(_value_for_channel(SUPERMARKET, "price")).alias("supermarket"),
            F.avg(_value_for_channel(TRADITIONAL, "price")).alias("traditional"),
        )
        .filter(not_null("supermarket", "traditional"))
    )
    supermarket_price = round_for_stability("supermarket")
    traditional_price = round_for_stability("traditional")
    return matched_pairs.groupBy("product_no").agg(
        F.count("*").alias("pair_count"),
        F.count_distinct("country_cd").alias("region_count"),
        F.count_if(supermarket_price < traditional_price).alias("supermarket_wins"),
        F.count_if(traditional_price < supermarket_price).alias("traditional_wins"),
        F.exp(F.avg(F.log("supermarket") - F.log("traditional"))).alias("price_ratio"),
    )
