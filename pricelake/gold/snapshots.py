"""Marts of the region feed: the newest prices, the largest moves and what is in season."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.domain import DIRECTION_DOWN, DIRECTION_UP
from pricelake.functions.dates import month_from_date_key
from pricelake.functions.numbers import percentage
from pricelake.operators.frames import filter_to_max
from pricelake.operators.ranking import ascending, add_row_numbers, top_per_group
from pricelake.schemas import LATEST_PRICES, SEASON_PRODUCTS, TOP_MOVES

_CHANGE_PCT_COLUMN = "prev_1d_dir_pct"


def build_price_comparisons(region_prices: DataFrame) -> DataFrame:
    """Select each price with its prior day, month and year values and parsed percentage change."""
    change_columns = {
        "prev_1d_dir_tp": F.col("direction_tp"),
        _CHANGE_PCT_COLUMN: percentage("direction_pct"),
    }
    return region_prices.withColumns(change_columns).selectExpr(*LATEST_PRICES.names)


def get_latest_snapshot(region_prices: DataFrame) -> DataFrame:
    """Return price comparisons for the latest snapshot. Regions missing from it are omitted."""
    return build_price_comparisons(filter_to_max(region_prices, "dt"))


def _order_by_change_desc(tie_breakers: Sequence[str]) -> list[Column]:
    """Order by percentage change, descending for both drops and rises because it is unsigned."""
    return [
        F.desc_nulls_last(_CHANGE_PCT_COLUMN),
        *ascending("product_no", *tie_breakers),
    ]


def _filter_price_moves(comparisons: DataFrame) -> DataFrame:
    direction_code = F.col("prev_1d_dir_tp")
    direction = F.when(direction_code == DIRECTION_DOWN, "drop").otherwise("rise")
    return comparisons.filter(
        direction_code.isin(DIRECTION_DOWN, DIRECTION_UP)
    ).withColumn("direction", direction)


def _get_top_moves(snapshot: DataFrame, direction_code: str, k: int) -> DataFrame:
    tie_breakers = [
        name
        for name in TOP_MOVES.names
        if name not in ("country_cd", _CHANGE_PCT_COLUMN, "ranking")
    ]
    moves = snapshot.filter(F.col("prev_1d_dir_tp") == direction_code)
    return top_per_group(
        moves, ["country_cd"], _order_by_change_desc(tie_breakers), k
    ).select(*TOP_MOVES.names)


def top_price_drops(snapshot: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` largest price drops per region."""
    return _get_top_moves(snapshot, DIRECTION_DOWN, k)


def top_price_rises(snapshot: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` largest price rises per region."""
    return _get_top_moves(snapshot, DIRECTION_UP, k)


def rank_moves(snapshot: DataFrame) -> DataFrame:
    """Rank all price drops and rises within each region and direction."""
    group_keys = ["country_cd", "direction"]
    price_columns = ["base_pr", "prev_1d_pr"]
    moves = _filter_price_moves(snapshot).select(
        *group_keys, "product_no", *price_columns, _CHANGE_PCT_COLUMN
    )
    ranked_moves = add_row_numbers(
        moves, group_keys, _order_by_change_desc(price_columns)
    )
    return ranked_moves.select(
        *group_keys, "ranking", "product_no", *price_columns, _CHANGE_PCT_COLUMN
    )


def top_moves_per_snapshot(region_prices: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` largest price drops and rises per region and snapshot."""
    group_keys = ["dt", "country_cd", "direction"]
    moves = _filter_price_moves(build_price_comparisons(region_prices))
    top_moves = top_per_group(moves, group_keys, _order_by_change_desc(["base_pr"]), k)
    return top_moves.select(
        *group_keys, "ranking", "product_no", "base_pr", _CHANGE_PCT_COLUMN
    )


def attach_coordinates(
    rows: DataFrame, region_coords: DataFrame, on: str = "country_cd", how: str = "left"
) -> DataFrame:
    """Add `latitude` and `longitude` by joining on region code or name."""
    return rows.join(region_coords.select(on, "latitude", "longitude"), on, how)


def with_present_month(snapshot: DataFrame) -> DataFrame:
    """Add the snapshot month, which may differ from the survey month for stale rows."""
    return snapshot.withColumn("present_month", month_from_date_key(F.col("dt")))


def tag_seasons(
    snapshot: DataFrame, region_coords: DataFrame, product_seasons: DataFrame
) -> DataFrame:
    """Left-join coordinates and seasons to the snapshot. Out-of-season rows get a null season."""
    seasons = product_seasons.selectExpr(
        "product_no", "month AS present_month", "season", "month AS season_month"
    )
    return (
        with_present_month(snapshot)
        .join(seasons, ["product_no", "present_month"], "left")
        .transform(attach_coordinates, region_coords)
        .select(*SEASON_PRODUCTS.names)
    )


def in_season_products(
    snapshot: DataFrame, region_coords: DataFrame, product_seasons: DataFrame
) -> DataFrame:
    """Return the snapshot rows for in-season products, with their coordinates."""
    return tag_seasons(snapshot, region_coords, product_seasons).filter(
        F.col("season").isNotNull()
    )
