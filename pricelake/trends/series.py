"""Window calculations over price time series.

Shelf prices are first aggregated to one value per series and day. Each window partition then holds
at most one row per calendar day, regardless of how many quotes a product has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.numbers import price_direction_code, round_for_stability
from pricelake.operators.frames import filter_valid_prices

REGION_SERIES = ("product_no", "country_cd")
SHELF_SERIES = (*REGION_SERIES, "market_nm")

_MONTH_LENGTHS = (28, 29, 30, 31)


def aggregate_region_daily_prices(market_prices: DataFrame) -> DataFrame:
    """Return the mean `price` per product, region and survey day."""
    group_cols = (*REGION_SERIES, "res_dt")
    return (
        filter_valid_prices(market_prices, *group_cols)
        .groupBy(*group_cols)
        .agg(F.avg("price").alias("price"))
    )


def aggregate_shelf_daily_prices(market_prices: DataFrame) -> DataFrame:
    """Return the minimum `price` per product, market and survey day."""
    group_cols = (*SHELF_SERIES, "res_dt")
    return (
        filter_valid_prices(market_prices, *group_cols)
        .groupBy(*group_cols)
        .agg(F.min("price").alias("price"))
    )


def compute_price_lookbacks(market_prices: DataFrame) -> DataFrame:
    """Return each regional price with the prices as of 1, 7 and 14 days and one month earlier.

    All lookbacks are window frames that share one sort, avoiding a self-join. A calendar month has
    28 to 31 days, so the monthly lookback selects one of four frames.
    """
    series_window = Window.partitionBy(*REGION_SERIES).orderBy("day")

    def price_as_of(lookback_days: int) -> Column:
        return F.last("price").over(
            series_window.rangeBetween(Window.unboundedPreceding, -lookback_days)
        )

    month_length = F.datediff("res_dt", F.add_months("res_dt", -1))
    prev_month_price = F.get(
        F.array(*map(price_as_of, _MONTH_LENGTHS)), month_length - _MONTH_LENGTHS[0]
    )
    price_change = round_for_stability(F.col("base_pr") - F.col("prev_1d_pr"))
    return (
        aggregate_region_daily_prices(market_prices)
        .withColumn("day", F.unix_date("res_dt"))
        .select(
            *REGION_SERIES,
            "res_dt",
            F.col("price").alias("base_pr"),
            price_as_of(1).alias("prev_1d_pr"),
            price_as_of(7).alias("prev_1w_pr"),
            price_as_of(14).alias("prev_2w_pr"),
            prev_month_price.alias("prev_1m_pr"),
        )
        .withColumn("direction_tp", price_direction_code(price_change))
        .withColumn("direction_pct", 100 * F.abs(price_change) / F.col("prev_1d_pr"))
    )


def compute_rolling_stats(market_prices: DataFrame) -> DataFrame:
    """Return each regional price with its 7- and 28-day means and its 28-day low and high."""
    series_window = Window.partitionBy(*REGION_SERIES).orderBy("day")
    window_7d = series_window.rangeBetween(-6, 0)
    window_28d = series_window.rangeBetween(-27, 0)
    return (
        aggregate_region_daily_prices(market_prices)
        .withColumn("day", F.unix_date("res_dt"))
        .select(
            *REGION_SERIES,
            "res_dt",
            F.col("price").alias("day_price"),
            F.avg("price").over(window_7d).alias("avg_7d"),
            F.avg("price").over(window_28d).alias("avg_28d"),
            F.min("price").over(window_28d).alias("low_28d"),
            F.max("price").over(window_28d).alias("high_28d"),
            F.count("*").over(window_28d).alias("days_28d"),
        )
    )


def forward_fill_prices(market_prices: DataFrame, max_age_days: int = 6) -> DataFrame:
    """Forward-fill prices per market and product for up to `max_age_days` calendar days.

    Prices are never filled past the latest survey day in the table.
    """
    max_survey_date = (
        filter_valid_prices(market_prices, *SHELF_SERIES)
        .select(F.max("res_dt"))
        .scalar()
    )
    next_survey_date = F.lead("res_dt").over(
        Window.partitionBy(*SHELF_SERIES).orderBy("res_dt")
    )
    fill_end_date = F.least(
        F.col("next_survey") - 1, F.col("res_dt") + max_age_days, max_survey_date
    )
    return (
        aggregate_shelf_daily_prices(market_prices)
        .withColumn("next_survey", next_survey_date)
        .withColumn("holds_for", F.datediff(fill_end_date, "res_dt"))
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "holds_for")))
        .withColumn("price_dt", F.date_add("res_dt", "age_days"))
        .select(*SHELF_SERIES, "price_dt", "price", "age_days")
    )


def compute_price_spells(market_prices: DataFrame) -> DataFrame:
    """Return constant-price spells per market and product, with the prior price and next start date.

    Only the first row of each spell is kept. Its end date comes from the first row of the next
    spell, so the whole history needs one sort and no second aggregation.
    """
    series_window = Window.partitionBy(*SHELF_SERIES).orderBy("res_dt")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_prices = aggregate_shelf_daily_prices(market_prices).withColumns(
        {
            "prev_price": F.lag("price").over(series_window),
            "day_before": F.lag("res_dt").over(series_window),
            "days_before": F.row_number().over(series_window) - 1,
            "final_day": F.max("res_dt").over(unbounded_window),
            "day_count": F.count("*").over(unbounded_window),
        }
    )
    spell_end_index = F.coalesce(F.lead("days_before").over(series_window), "day_count")
    return daily_prices.filter(~F.equal_null("price", "prev_price")).select(
        *SHELF_SERIES,
        F.col("res_dt").alias("first_dt"),
        F.coalesce(F.lead("day_before").over(series_window), "final_day").alias(
            "last_dt"
        ),
        "price",
        (spell_end_index - F.col("days_before")).alias("survey_days"),
        "prev_price",
        F.lead("res_dt").over(series_window).alias("next_dt"),
    )
