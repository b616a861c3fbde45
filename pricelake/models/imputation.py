"""Impute missing shelf prices.

A log price is modelled as the product's weekly level plus a shelf offset, falling back to the shop
offset if the shelf has no observed prices. Shelf prices also change infrequently, so the estimate
is the median of the fitted, forward-filled and backward-filled values. If the two fills agree,
their value is used; if one is a data entry error, the median rejects it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.dates import week_start
from pricelake.functions.numbers import clip, median_of_three
from pricelake.models.evaluation import absolute_log_error, compute_mean_errors
from pricelake.operators.frames import join_groups, not_null
from pricelake.sources.scratch import materialize
from pricelake.trends.series import SHELF_SERIES

# Prices on these days of the month are held out for evaluation.
HOLDOUT_DAYS = (10, 20, 30)

# Larger log differences are treated as data entry errors.
_MAX_DEVIATION = 0.5

_SHOP = ["country_cd", "market_nm"]
_PRODUCT_WEEK = ["product_no", "week_start"]


def _build_price_cells(
    market_prices: DataFrame, holdout_days: tuple[int, ...]
) -> DataFrame:
    """Build one row per shelf and day. `seen` is the log price, or null if missing or held out."""
    keys = ("res_dt", *SHELF_SERIES)
    price = F.col("price")
    cells = market_prices.filter(not_null(*keys)).groupBy(*keys)
    cells = materialize(
        cells.agg(F.avg(F.when(price > 0, price)).alias("actual_price")), "cells"
    )
    observed_log_price = F.when(
        ~F.dayofmonth("res_dt").isin(list(holdout_days)), F.log("actual_price")
    )
    return cells.withColumns(
        {"seen": observed_log_price, "week_start": week_start("res_dt")}
    )


def _compute_product_levels(cells: DataFrame) -> DataFrame:
    """Compute each product's overall mean log price and its `level` for each week.

    The level is a trimmed mean: the week's minimum and maximum are dropped as possible outliers.
    """
    total, count = F.sum("seen"), F.count("seen")
    trimmed_mean = F.when(
        count > 2, (total - F.min("seen") - F.max("seen")) / (count - 2)
    )
    weekly_stats = cells.groupBy(_PRODUCT_WEEK).agg(
        total.alias("total"),
        count.alias("cells"),
        trimmed_mean.otherwise(F.avg("seen")).alias("typical"),
    )
    product_window = Window.partitionBy("product_no")
    overall_mean = F.try_divide(
        F.sum("total").over(product_window), F.sum("cells").over(product_window)
    )
    return (
        weekly_stats.withColumn("overall", overall_mean)
        .filter(not_null("overall"))
        .select(
            *_PRODUCT_WEEK, "overall", F.coalesce("typical", "overall").alias("level")
        )
    )


def estimate_blank_prices(
    market_prices: DataFrame, holdout_days: tuple[int, ...] = HOLDOUT_DAYS
) -> DataFrame:
    """Impute each missing or held-out price whose product has at least one observed price."""
    cells = _build_price_cells(market_prices, holdout_days)
    with_levels = join_groups(
        cells, materialize(_compute_product_levels(cells), "levels"), _PRODUCT_WEEK
    )
    with_levels = with_levels.withColumn(
        "offset", clip(F.col("seen") - F.col("level"), _MAX_DEVIATION)
    )
    shop_offsets = with_levels.groupBy(_SHOP).agg(
        F.zeroifnull(F.avg("offset")).alias("shop_offset")
    )

    shelf_window = Window.partitionBy(*SHELF_SERIES)
    shelf_cols = {
        "before": F.last("seen", ignorenulls=True).over(shelf_window.orderBy("res_dt")),
        "after": F.last("seen", ignorenulls=True).over(
            shelf_window.orderBy(F.desc("res_dt"))
        ),
        "shelf_offset": F.avg("offset").over(shelf_window),
    }
    missing_cells = with_levels.withColumns(shelf_cols).filter(F.isnull("seen"))
    fitted = F.col("level") + F.coalesce("shelf_offset", "shop_offset")
    estimate = median_of_three(
        F.coalesce("before", fitted), F.coalesce("after", fitted), fitted
    )
    return join_groups(missing_cells, shop_offsets, _SHOP).select(
        "res_dt",
        *SHELF_SERIES,
        "actual_price",
        F.exp("overall").alias("baseline_price"),
        F.exp(estimate).alias("estimated_price"),
    )


def evaluate_imputation(estimates: DataFrame) -> DataFrame:
    """Compute the holdout error of the estimates and of a per-product geometric mean baseline."""
    errors = absolute_log_error("estimated_price"), absolute_log_error("baseline_price")
    return compute_mean_errors(estimates, "absolute log error", *errors)
