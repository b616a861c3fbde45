"""Data quality checks for the materialized marts."""

from pyspark.sql import DataFrame

from pricelake.lake import Lake
from pricelake.operators.frames import filter_to_max
from pricelake.quality.checks import (
    Checks,
    check_columns_equal,
    check_not_empty,
    check_not_null,
    check_row_counts,
    check_unique,
)

CHECKED_MARTS = (
    "mart_top_price_drops",
    "mart_top_price_rises",
    "mart_in_season_products",
    "mart_latest_prices",
)


def _mover_checks(movers: DataFrame) -> dict[str, DataFrame]:
    return {
        "not_null_country_cd": check_not_null(movers, "country_cd"),
        "not_null_ranking": check_not_null(movers, "ranking"),
        "unique_ranking": check_unique(movers, ["country_cd", "ranking"]),
        "not_empty": check_not_empty(movers),
    }


def mart_checks(lake: Lake, region_prices: DataFrame) -> Checks:
    """Return lazily evaluated DataFrames of violations, keyed by mart and check name."""
    drops, rises, in_season, latest_prices = map(lake.read, CHECKED_MARTS)
    return {
        "mart_top_price_drops": _mover_checks(drops),
        "mart_top_price_rises": _mover_checks(rises),
        "mart_in_season_products": {
            "not_null_latitude": check_not_null(in_season, "latitude"),
            "not_null_longitude": check_not_null(in_season, "longitude"),
            "months_equal": check_columns_equal(
                in_season, "present_month", "season_month"
            ),
            "not_empty": check_not_empty(in_season),
        },
        "mart_latest_prices": {
            "row_count_matches": check_row_counts(
                latest_prices, filter_to_max(region_prices, "dt")
            ),
        },
    }
