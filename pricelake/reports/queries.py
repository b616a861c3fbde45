"""Report queries over exported tables. Marts are computed on demand, only as each report requires."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricelake.domain import ECO_OUTLETS, MAJOR_CITIES
from pricelake.gold import snapshots, statistics
from pricelake.gold.refresh import build_marts
from pricelake.lake import Lake
from pricelake.operators.frames import union_with_label
from pricelake.operators.ranking import ascending
from pricelake.reports import channels, eco, movers, regions
from pricelake.reports.filters import PRODUCT_NAME_KEY, DayFilter
from pricelake.reports.published import REPORTS, run_report
from pricelake.sources.parquet import read_table, read_tables


def _load_channel_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.channel_daily_stats(read_table(spark, data_dir, "market_prices"))


def _load_region_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.region_daily_stats(read_table(spark, data_dir, "market_prices"))


def _load_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.get_latest_snapshot(read_table(spark, data_dir, "region_prices"))


def _load_latest_eco_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    eco_stats = statistics.compute_eco_price_stats(
        read_table(spark, data_dir, "eco_prices")
    )
    return eco.newest_eco_stats(eco_stats)


def channel_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare supermarket and traditional market prices per product, largest gap first."""
    return channels.compare_channels(_load_channel_daily_stats(spark, data_dir))


def channel_comparison_for_day(
    spark: SparkSession,
    data_dir: str,
    day: DayFilter = "2025-12-29",
    category: str | None = "푸성귀류",
    limit: int = 20,
) -> DataFrame:
    """Return the largest channel gaps for one day and category."""
    return channels.rank_channel_gaps(
        _load_channel_daily_stats(spark, data_dir), day, category, limit
    )


def channel_stats(
    spark: SparkSession,
    data_dir: str,
    day: DayFilter = None,
    category: str | None = None,
) -> DataFrame:
    """Return the mean, minimum and maximum price per product and channel."""
    return channels.stats_by_channel(
        _load_channel_daily_stats(spark, data_dir), day, category
    )


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean supermarket price, traditional market price and gap across all products."""
    return channels.summarize_channels(
        channels.compute_channel_gaps(_load_channel_daily_stats(spark, data_dir))
    )


def cheapest_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three products with the largest savings in each channel."""
    return channels.get_top_savings_by_channel(
        channels.compute_channel_gaps(_load_channel_daily_stats(spark, data_dir))
    )


def matched_channel_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the channels using only prices matched on product, region and day."""
    return channels.compute_matched_channel_gaps(
        read_table(spark, data_dir, "market_prices")
    )


def bargain_region_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regional prices for each channel's top three products by savings."""
    gaps = channels.compute_channel_gaps(_load_channel_daily_stats(spark, data_dir))
    return regions.get_top_savings_by_region(gaps, region_stats(spark, data_dir))


def region_comparison(
    spark: SparkSession,
    data_dir: str,
    region_names: Iterable[str] = MAJOR_CITIES,
    day: DayFilter = None,
    category: str | None = None,
) -> DataFrame:
    """Pivot each product's mean price by the given regions, which default to the major cities."""
    return regions.compare_regions(
        _load_region_daily_stats(spark, data_dir), region_names, day, category
    )


def region_stats(
    spark: SparkSession,
    data_dir: str,
    day: DayFilter = None,
    category: str | None = None,
) -> DataFrame:
    """Return the mean, minimum and maximum price per product and region."""
    return regions.stats_by_region(
        _load_region_daily_stats(spark, data_dir), day, category
    )


def region_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map marker per product and region, with price, colour band, radius and coordinates."""
    region_coords = read_table(spark, data_dir, "region_coords")
    return regions.build_price_markers(region_stats(spark, data_dir), region_coords)


def region_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions available on the movers page, with their display order."""
    return movers.list_regions(
        snapshots.top_price_drops(_load_latest_snapshot(spark, data_dir))
    )


def region_movers(
    spark: SparkSession, data_dir: str, region: str | None = None
) -> DataFrame:
    """Return the top price drops and rises for a region.

    `region` defaults to the first region in sort order. An empty string selects all regions.
    """
    snapshot = _load_latest_snapshot(spark, data_dir)
    drops = snapshots.top_price_drops(snapshot)
    rises = snapshots.top_price_rises(snapshot)
    selected_region = movers.default_region(drops) if region is None else region
    return movers.get_region_movers(drops, rises, selected_region)


def seasonal_bargains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest region and year-over-year price ratio for each in-season product."""
    product_seasons = read_table(spark, data_dir, "product_seasons")
    return movers.get_best_seasonal_prices(
        _load_latest_snapshot(spark, data_dir), product_seasons
    )


def latest_eco_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return certified item statistics for the latest survey date, by item and outlet type."""
    latest_stats = _load_latest_eco_stats(spark, data_dir)
    return latest_stats.orderBy(ascending("item_nm", "market_category", "avg_price"))


def eco_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for certified products on the latest survey date."""
    return eco.summarize_eco(_load_latest_eco_stats(spark, data_dir))


def eco_price_pivot(
    spark: SparkSession, data_dir: str, outlets: Iterable[str] = ECO_OUTLETS
) -> DataFrame:
    """Pivot the latest certified item prices by outlet type and add the spread across types."""
    return eco.pivot_outlets(
        eco.compute_outlet_prices(_load_latest_eco_stats(spark, data_dir)), outlets
    )


def eco_widest_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five certified items with the largest price spread across outlet types."""
    return eco.get_top_spreads(
        eco.compute_outlet_prices(_load_latest_eco_stats(spark, data_dir))
    )


def eco_outlet_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank outlet types by ascending price for the five items with the largest spreads."""
    return eco.rank_outlets_by_price(
        eco.compute_outlet_prices(_load_latest_eco_stats(spark, data_dir))
    )


def eco_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same-day price premium of certified products over regular products."""
    return eco.compute_certified_premium(
        *read_tables(spark, data_dir, "eco_prices", "market_prices")
    )


def reports_from_marts(
    spark: SparkSession,
    data_dir: str,
    day: DayFilter = "2026-01-06",
    category: str | None = "푸성귀류",
    region: str | None = "가온벌",
) -> DataFrame:
    """Publish four marts to a scratch lake and union the filtered reports read only from them."""
    lake = Lake.scratch(spark)
    marts = [REPORTS[name].mart for name in ("channels", "regions", "drops", "rises")]
    build_marts(lake, marts, partial(read_table, spark, data_dir))
    lake.register(names=marts)
    mover_exprs = (
        "country_nm",
        *PRODUCT_NAME_KEY,
        "ranking",
        "base_pr AS price",
        "prev_1d_pr AS other_price",
    )
    results = {
        "drops": run_report(lake, "drops", region=region).selectExpr(*mover_exprs),
        "rises": run_report(lake, "rises", region=region).selectExpr(*mover_exprs),
        "regions": run_report(lake, "regions", day, category).selectExpr(
            "country_nm",
            *PRODUCT_NAME_KEY,
            "avg_price AS price",
            "total_records AS record_count",
        ),
        "channels": run_report(lake, "channels", day, category).selectExpr(
            *PRODUCT_NAME_KEY,
            "supermarket_price AS price",
            "traditional_price AS other_price",
            "supermarket_records + traditional_records AS record_count",
        ),
    }
    return union_with_label(results, "report")
