"""Reports on the largest price changes per region and the lowest prices for in-season products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.gold.snapshots import with_present_month
from pricelake.operators.frames import not_null, union_with_label
from pricelake.operators.ranking import ascending, add_row_numbers
from pricelake.reports.filters import PRODUCT_NAME_KEY, filter_prices


def list_regions(top_drops: DataFrame) -> DataFrame:
    """Return the distinct names of regions with a price drop, numbered in ascending order."""
    region_names = top_drops.select("country_nm").distinct()
    numbered = add_row_numbers(region_names, [], ascending("country_nm"), "position")
    return numbered.select("position", "country_nm")


def default_region(top_drops: DataFrame) -> Column:
    """Return a scalar subquery for the first region name in sort order (null if there is none)."""
    return top_drops.select(F.min("country_nm")).scalar()


def get_region_movers(
    top_drops: DataFrame, top_rises: DataFrame, region: str | Column | None = None
) -> DataFrame:
    """Return the top price drops and rises for regions named `region`, or for all if it is empty."""
    movers = union_with_label({"drop": top_drops, "rise": top_rises}, "direction")
    if isinstance(region, Column):
        movers = movers.filter(F.col("country_nm") == region)
    else:
        movers = filter_prices(movers, region=region)
    price_columns = (
        "base_dt",
        "base_pr",
        "prev_1d_dt",
        "prev_1d_pr",
        "prev_1d_dir_pct",
    )
    product_columns = (*PRODUCT_NAME_KEY, "product_cls_unit")
    return movers.select(
        "direction", "country_cd", "ranking", *product_columns, *price_columns
    )


def get_best_seasonal_prices(
    snapshot: DataFrame, product_seasons: DataFrame
) -> DataFrame:
    """Return cross-region price statistics and the cheapest region for each in-season product.

    `year_ratio` is the year-over-year price ratio, using only regions with a prior-year price.
    """
    price = F.col("base_pr")
    prev_year_price = F.col("prev_1y_pr")
    in_season = product_seasons.filter(not_null("season"))
    in_season = in_season.withColumnRenamed("month", "present_month")
    has_prev_year = prev_year_price > 0
    return (
        with_present_month(snapshot.filter((price > 0) & not_null("country_cd")))
        .join(in_season, ["product_no", "present_month"], "left_semi")
        .groupBy("product_no")
        .agg(
            F.count_distinct("country_cd").alias("region_count"),
            F.avg(price).alias("avg_price"),
            F.min(price).alias("min_price"),
            F.min(F.struct(price, "country_cd"))["country_cd"].alias(
                "cheapest_country_cd"
            ),
            (
                F.sum(F.when(has_prev_year, price))
                / F.sum(F.when(has_prev_year, prev_year_price))
            ).alias("year_ratio"),
        )
    )
