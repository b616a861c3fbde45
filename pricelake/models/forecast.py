"""Forecast each product's regional price up to one week ahead.

One linear model is pooled across all series, since a single series is too short and noisy to fit.
Its features are weekly lags of the log price relative to the series' last price, both per series
and averaged over the product's regions. From these it learns how much of a local change is
mean-reverting noise and how much of a product-wide change persists.
"""

import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.numbers import clip, median_of_three
from pricelake.models.evaluation import absolute_log_error, compute_mean_errors
from pricelake.operators.frames import join_groups, not_null, filter_valid_prices
from pricelake.sources.scratch import materialize
from pricelake.trends.series import REGION_SERIES, aggregate_region_daily_prices

_WEEK_DAYS = 7

# Maps each lag, in weeks, to the column holding that week's median log price.
_PAST_WEEKS = {lag: f"back_{lag}" for lag in (1, 2, 3, 4)}

# Larger log differences are treated as data entry errors rather than price changes.
_MAX_MOVE = 0.25

_RIDGE = 1e-4


def get_holdout_cutoff(market_prices: DataFrame) -> datetime.date | None:
    """Return the last training date when holding out the latest week, or None without prices."""
    latest_date = (
        filter_valid_prices(market_prices, *REGION_SERIES)
        .agg(F.max("res_dt"))
        .first()[0]
    )
    return latest_date and latest_date - datetime.timedelta(_WEEK_DAYS)


def _aggregate_weekly_series(
    market_prices: DataFrame, cutoff: datetime.date | None
) -> DataFrame:
    """Aggregate to one row per series and `week`, where week 0 starts the day after the cutoff.

    Every series gets a week 0 row, even without prices, so post-cutoff data cannot affect which
    series enter a product's average. Downstream windows reuse the partitioning by series.
    """
    daily_prices = aggregate_region_daily_prices(market_prices)
    week = F.floor((F.datediff("res_dt", F.lit(cutoff)) - 1) / _WEEK_DAYS)
    is_observation_week = F.col("week") == week
    return (
        daily_prices.filter(week <= 0)
        .repartition(*REGION_SERIES)
        .withColumn("week", F.explode(F.array_distinct(F.array(week, F.lit(0)))))
        .withColumn("day", F.when(is_observation_week, F.struct("res_dt", "price")))
        .groupBy(*REGION_SERIES, "week")
        .agg(F.collect_list("day").alias("days"))
    )


def _add_lag_features(weekly_series: DataFrame) -> DataFrame:
    """Add the last price before each week and the lagged weekly medians relative to `anchor`.

    The anchor is the log of the last price, or the series' recent median if that is an outlier.
    """
    series_window = Window.partitionBy(*REGION_SERIES).orderBy("week")
    prices = F.sort_array("days.price")
    log_median = F.log(F.get(prices, ((F.size(prices) - 1) / 2).cast("int")))
    history_window = series_window.rangeBetween(Window.unboundedPreceding, -1)
    last_price = F.last(F.array_max("days")["price"]).over(history_window)
    lag_cols = {
        name: F.max(log_median).over(series_window.rangeBetween(-lag, -lag))
        for lag, name in _PAST_WEEKS.items()
    }
    log_last = F.log("last_price")
    recent_median = median_of_three(
        log_last,
        F.coalesce("back_1", log_last),
        F.coalesce("back_2", "back_1", log_last),
    )
    return (
        weekly_series.withColumns({"last_price": last_price, **lag_cols})
        .filter(not_null("last_price"))
        .withColumn(
            "anchor",
            F.when(
                F.abs(log_last - recent_median) > _MAX_MOVE, recent_median
            ).otherwise(log_last),
        )
        .withColumns(
            {name: clip(F.col(name) - F.col("anchor"), _MAX_MOVE) for name in lag_cols}
        )
        .withColumn("days", F.map_from_entries("days"))
    )


def _add_product_lag_features(weekly_series: DataFrame) -> DataFrame:
    """Add each lag's mean across the product's regions, and use it to fill missing lags."""
    product_keys = ["product_no", "week"]
    lag_cols = _PAST_WEEKS.values()
    means = weekly_series.groupBy(product_keys).agg(
        *[F.zeroifnull(F.avg(n)).alias(f"all_{n}") for n in lag_cols]
    )
    filled_lags = {name: F.coalesce(name, f"all_{name}") for name in lag_cols}
    return join_groups(weekly_series, means, product_keys).withColumns(filled_lags)


def _build_examples(
    weekly_series: DataFrame, cutoff: datetime.date | None, every_day: bool
) -> DataFrame:
    """Build one row per series and day with its `features` and its price, if known."""
    lag_features = [
        F.col(column)
        for name in _PAST_WEEKS.values()
        for column in (name, f"all_{name}")
    ]
    prev_week_end = F.date_add(F.lit(cutoff), (F.col("week") * _WEEK_DAYS).cast("int"))
    week_dates = F.sequence(prev_week_end + 1, prev_week_end + _WEEK_DAYS)
    forecast_dates = F.when(F.lit(every_day) & (F.col("week") == 0), week_dates)
    horizon = F.datediff("res_dt", prev_week_end) / _WEEK_DAYS
    return (
        weekly_series.withColumn(
            "res_dt", F.explode(F.coalesce(forecast_dates, F.map_keys("days")))
        )
        .withColumn("price", F.try_element_at("days", "res_dt"))
        .withColumn(
            "features",
            array_to_vector(
                F.array(*lag_features, *[lag * horizon for lag in lag_features])
            ),
        )
    )


def forecast_after(
    market_prices: DataFrame, cutoff: datetime.date | None, every_day: bool = False
) -> DataFrame:
    """Train on data up to and including the cutoff, and forecast the following week.

    By default, only days with an actual price are returned, for evaluation. Set `every_day` to
    return all seven days, as needed when forecasting from the latest date.
    """
    weekly_series = _add_product_lag_features(
        _add_lag_features(_aggregate_weekly_series(market_prices, cutoff))
    )
    examples = _build_examples(
        materialize(weekly_series, "series-weeks"), cutoff, every_day
    )
    train_df = examples.filter("week < 0").select(
        "features", clip(F.log("price") - F.col("anchor"), _MAX_MOVE).alias("label")
    )
    scoring_df = examples.filter("week = 0")
    has_label_variance = bool(train_df.agg(F.stddev("label")).first()[0])
    if has_label_variance:
        regression = LinearRegression(
            solver="normal", fitIntercept=False, regParam=_RIDGE
        )
        predictions = regression.fit(train_df).transform(scoring_df)
    else:
        predictions = scoring_df.withColumn("prediction", F.lit(0.0))
    forecast = F.exp(F.col("anchor") + clip(F.col("prediction"), _MAX_MOVE))
    return predictions.select(
        *REGION_SERIES,
        "res_dt",
        F.col("price").alias("actual_price"),
        "last_price",
        forecast.alias("forecast_price"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the error of the forecasts and of a naive last-price baseline."""
    errors = absolute_log_error("forecast_price"), absolute_log_error("last_price")
    return compute_mean_errors(forecasts, "absolute log error", *errors)
