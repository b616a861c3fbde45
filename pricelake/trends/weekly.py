"""Weekly (Monday to Sunday) price metrics: rollups, a price index and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.dates import week_start
from pricelake.operators.frames import join_groups, not_null, filter_valid_prices
from pricelake.operators.medians import compute_median_and_mad
from pricelake.trends.series import SHELF_SERIES

_HIERARCHY = ("category_cd", "item_cd", "kind_cd")

# Level names, indexed by the number of rolled-up hierarchy columns.
_LEVELS = ["kind", "item", "category", "total"]


def compute_hierarchy_rollup(market_prices: DataFrame) -> DataFrame:
    """Compute weekly price statistics at the kind, item, category and total levels.

    Prices are pre-aggregated by kind and region, so few rows are expanded for each grouping set.
    """
    region_stats = (
        market_prices.filter(not_null("price", "res_dt"))
        .groupBy(week_start("res_dt").alias("week_start"), *_HIERARCHY, "country_cd")
        .agg(
            F.count("*").alias("records"),
            F.sum("price").alias("total"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
    grouping_sets = [
        ["week_start", *_HIERARCHY[:depth]] for depth in range(len(_LEVELS))
    ]
    measures = {
        "record_count": F.sum("records"),
        "avg_price": F.sum("total") / F.sum("records"),
        "min_price": F.min("low"),
        "max_price": F.max("high"),
        "region_count": F.count_distinct("country_cd"),
    }
    level = F.get(F.lit(_LEVELS), F.bit_count(F.grouping_id())).alias("level")
    return (
        region_stats.groupingSets(grouping_sets, "week_start", *_HIERARCHY)
        .agg(level, *[measure.alias(name) for name, measure in measures.items()])
        .select("week_start", "level", *_HIERARCHY, *measures)
    )


def compute_chained_index(market_prices: DataFrame) -> DataFrame:
    """Compute a weekly chained Jevons index per category, starting at 100.

    Each link compares only series priced in both weeks, so products and markets entering or
    leaving the sample do not affect the index.
    """
    series_cols = ("category_cd", *SHELF_SERIES)
    series_window = Window.partitionBy(*series_cols).orderBy("week_start")
    is_consecutive = F.lag("week_start").over(series_window) == F.date_sub(
        "week_start", 7
    )
    log_ratio = F.when(
        is_consecutive, F.log(F.col("price") / F.lag("price").over(series_window))
    )
    links = (
        filter_valid_prices(market_prices, "res_dt", *series_cols)
        .groupBy(*series_cols, week_start("res_dt").alias("week_start"))
        .agg(F.avg("price").alias("price"))
        .withColumn("log_ratio", log_ratio)
        .groupBy("category_cd", "week_start")
        .agg(
            F.count("log_ratio").alias("matched_series"),
            F.zeroifnull(F.avg("log_ratio")).alias("log_link"),
        )
    )
    log_index = F.sum("log_link").over(
        Window.partitionBy("category_cd").orderBy("week_start")
    )
    index_cols = {"link": F.exp("log_link"), "price_index": 100 * F.exp(log_index)}
    return links.withColumns(index_cols).drop("log_link")


def detect_weekly_outliers(
    market_prices: DataFrame,
    mad_factor: float = 6.0,
    min_relative_deviation: float = 0.5,
) -> DataFrame:
    """Return shelf prices that are outliers relative to their product's weekly median.

    A price is flagged if its deviation exceeds both `mad_factor` median absolute deviations and
    `min_relative_deviation` times the median. The second threshold avoids false positives for
    products with near-constant prices.
    """
    group_cols = ["product_no", "week_start"]
    quotes = market_prices.filter(not_null("price", "res_dt", "product_no"))
    quotes = quotes.withColumn("week_start", week_start("res_dt"))
    median = F.col("median")
    deviation = F.abs(F.col("price") - median)
    return (
        join_groups(
            quotes, compute_median_and_mad(quotes, group_cols, "price"), group_cols
        )
        .filter(
            (deviation > mad_factor * F.col("mad"))
            & (deviation > min_relative_deviation * median)
        )
        .select("res_dt", *SHELF_SERIES, "price", median.alias("median_price"), "mad")
    )
