"""Price comparisons between regions. Regions with the same name are aggregated together."""

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.domain import MAJOR_CITIES
from pricelake.gold.snapshots import attach_coordinates
from pricelake.operators.cleaning import round_measures
from pricelake.operators.frames import join_groups, not_null
from pricelake.reports.channels import get_top_savings_by_channel
from pricelake.reports.filters import (
    PRODUCT_NAME_KEY,
    DayFilter,
    filter_prices,
    aggregate_daily_stats,
)
from pricelake.sources.parquet import literal_table

# Lower bounds of the middle and high colour bands, as fractions of a product's price range.
_MIDDLE_BAND, _DEAR_BAND = 0.33, 0.67

# Base marker radius, and the additional radius at the product's maximum price.
_BASE_RADIUS, _RADIUS_GROWTH = 12.0, 15.0


def stats_by_region(
    region_daily: DataFrame, day: DayFilter = None, category: str | None = None
) -> DataFrame:
    """Return the mean, minimum and maximum price per product and region."""
    return aggregate_daily_stats(
        filter_prices(region_daily, day, category), "country_nm", *PRODUCT_NAME_KEY
    )


def compare_regions(
    region_daily: DataFrame,
    regions: Mapping[str, str] | Iterable[str] = MAJOR_CITIES,
    day: DayFilter = None,
    category: str | None = None,
) -> DataFrame:
    """Pivot to one mean price column per listed region.

    Only products priced in at least two regions, listed or not, are included.
    `regions` lists region names, or maps them to column name prefixes.
    """
    column_prefixes = (
        regions if isinstance(regions, Mapping) else {name: name for name in regions}
    )
    price_columns = [
        F.max(F.when(F.col("country_nm") == name, F.col("avg_price"))).alias(
            f"{prefix}_avg_price"
        )
        for name, prefix in column_prefixes.items()
    ]
    return (
        stats_by_region(region_daily, day, category)
        .filter(not_null("item_nm"))
        .groupBy(*PRODUCT_NAME_KEY)
        .agg(F.count("*").alias("region_count"), *price_columns)
        .filter(F.col("region_count") >= 2)
        .drop("region_count")
    )


def get_item_region_prices(
    region_stats: DataFrame, products: Iterable[tuple[str, str | None]]
) -> DataFrame:
    """Return regional prices, in whole won, for a small set of (item name, kind name) pairs."""
    predicates = (
        (F.col("item_nm") == item) & F.col("kind_nm").eqNullSafe(kind)
        for item, kind in products
    )
    filtered_stats = region_stats.filter(
        functools.reduce(operator.or_, predicates, F.lit(False))
    )
    return round_measures(filtered_stats).select(
        *PRODUCT_NAME_KEY, "country_nm", "avg_price", "min_price", "max_price"
    )


def get_top_savings_by_region(
    gaps: DataFrame, region_stats: DataFrame, k: int = 3
) -> DataFrame:
    """Return regional prices for each channel's top `k` products by savings.

    These products (at most `2 * k`) are collected to the driver first, so the filter on their
    names can be pushed down to the file scan, ahead of any aggregation.
    """
    top_savings = get_top_savings_by_channel(gaps, k).select(
        "cheaper_channel", "ranking", *PRODUCT_NAME_KEY
    )
    savings_rows = top_savings.collect()
    prices = get_item_region_prices(
        region_stats, [(row.item_nm, row.kind_nm) for row in savings_rows]
    )
    ranked = join_groups(
        prices,
        literal_table(gaps.sparkSession, savings_rows, top_savings.schema),
        PRODUCT_NAME_KEY,
    )
    return ranked.select("cheaper_channel", "ranking", *prices.columns)


def add_price_bands(
    prices: DataFrame, group_key: tuple[str, ...] = PRODUCT_NAME_KEY
) -> DataFrame:
    """Add a colour `band` and a marker `radius` based on `avg_price` relative to its group."""
    price = F.col("avg_price")
    low = F.col("low")
    high = F.col("high")
    price_bounds = prices.groupBy(*group_key).agg(
        F.min(price).alias("low"), F.max(price).alias("high")
    )
    normalized_price = F.when(high > low, (price - low) / (high - low)).otherwise(0.0)
    band = (
        F.when(price.isNull(), "gray")
        .when(normalized_price < _MIDDLE_BAND, "green")
        .when(normalized_price < _DEAR_BAND, "orange")
        .otherwise("red")
    )
    radius = _BASE_RADIUS + F.when(high > 0, _RADIUS_GROWTH * price / high).otherwise(
        0.0
    )
    return join_groups(prices, price_bounds, group_key).select(
        *prices.columns, band.alias("band"), radius.alias("radius")
    )


def build_price_markers(region_stats: DataFrame, region_coords: DataFrame) -> DataFrame:
    """Build map markers for every product with a non-null item name.

    Regions without coordinates get no marker but still count towards the price scale.
    """
    prices = region_stats.filter(not_null("item_nm")).select(
        *PRODUCT_NAME_KEY, "country_nm", "avg_price"
    )
    location_columns = ("country_nm", "latitude", "longitude")
    locations = (
        region_coords.filter(not_null(*location_columns))
        .select(*location_columns)
        .distinct()
    )
    return (
        add_price_bands(round_measures(prices))
        .transform(attach_coordinates, locations, on="country_nm", how="inner")
        .select(*PRODUCT_NAME_KEY, *location_columns, "avg_price", "band", "radius")
    )
