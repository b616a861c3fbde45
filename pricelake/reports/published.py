"""Filtered dashboard reports that read only from the published marts."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from pricelake.lake import Lake
from pricelake.reports import channels, eco, regions
from pricelake.reports.filters import DayFilter, filter_prices


class ReportSpec(NamedTuple):
    """A report's source mart, supported filters and the transformation applied after filtering."""

    mart: str
    filters: tuple[str, ...]
    shape: Callable[[DataFrame], DataFrame] = lambda df: df


REPORTS = {
    "channels": ReportSpec(
        "mart_channel_daily", ("day", "category"), channels.compare_channels
    ),
    "channel-stats": ReportSpec(
        "mart_channel_daily", ("day", "category"), channels.stats_by_channel
    ),
    "regions": ReportSpec(
        "mart_region_daily", ("day", "category", "region"), regions.stats_by_region
    ),
    "cities": ReportSpec(
        "mart_region_daily", ("day", "category"), regions.compare_regions
    ),
    "drops": ReportSpec("mart_top_price_drops", ("region",)),
    "rises": ReportSpec("mart_top_price_rises", ("region",)),
    "latest": ReportSpec("mart_latest_prices", ("category", "region")),
    "in-season": ReportSpec("mart_in_season_products", ("category", "region")),
    "eco": ReportSpec("mart_eco_stats", ("day",), eco.newest_eco_stats),
}


def run_report(
    lake: Lake,
    name: str,
    day: DayFilter = None,
    category: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Run a report from `REPORTS`, applying only the filters it supports.

    No silver table is read and no mart is rebuilt. Empty filters are ignored, and a filter that
    matches no rows produces an empty report.
    """
    if name not in REPORTS:
        raise ValueError(f"There is no report {name}; choose from {', '.join(REPORTS)}")
    report = REPORTS[name]
    filter_values = {"day": day, "category": category, "region": region}
    if not lake.table(report.mart).exists():
        raise FileNotFoundError(
            f"The lake at {lake.root} has no {report.mart}; build it first"
        )
    filters = {name: filter_values[name] for name in report.filters}
    return report.shape(filter_prices(lake.read(report.mart), **filters))
