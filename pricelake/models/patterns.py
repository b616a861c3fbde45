"""Cluster products by their weekly price movements, independent of price level."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.dates import week_start
from pricelake.operators.frames import collect_distinct_values, filter_valid_prices
from pricelake.session import run_concurrently
from pricelake.sources.scratch import materialize


class PricePatterns(NamedTuple):
    """Cluster assignments with squared distance to the centroid, and the centroids by week."""

    members: DataFrame
    mean_profiles: DataFrame


def _compute_weekly_deviations(market_prices: DataFrame) -> DataFrame:
    """Build a map per product from week to log price, centred on the product's mean over weeks."""
    product_mean = F.avg("log_price").over(Window.partitionBy("product_no"))
    return (
        filter_valid_prices(market_prices, "res_dt", "product_no")
        .groupBy("product_no", week_start("res_dt").alias("week_start"))
        .agg(F.avg(F.log("price")).alias("log_price"))
        .withColumn("deviation", F.col("log_price") - product_mean)
        .groupBy("product_no")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("week_start", "deviation"))
            ).alias("weeks")
        )
    )


def _assign_clusters(profiles: DataFrame, k: int, restarts: int) -> DataFrame:
    """Add `cluster_id` from the lowest-cost k-means restart, as any run may hit a local minimum."""
    points = profiles.withColumn("features", array_to_vector("profile"))

    def fit(seed: int):
        return KMeans(k=k, seed=seed, maxIter=100, predictionCol="cluster_id").fit(
            points
        )

    models = run_concurrently(profiles.sparkSession, fit, range(restarts))
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)


def cluster_products(
    market_prices: DataFrame, k: int = 6, restarts: int = 3
) -> PricePatterns:
    """Group the products into at most `k` clusters. Weeks without a price get zero deviation."""
    deviations = materialize(_compute_weekly_deviations(market_prices), "profiles")
    weeks = collect_distinct_values(deviations, F.explode(F.map_keys("weeks")))
    week_array = F.lit(weeks).cast("array<date>")
    profiles = deviations.withColumn(
        "profile",
        F.transform(
            week_array, lambda week: F.zeroifnull(F.try_element_at("weeks", week))
        ),
    )
    if weeks:
        assignments = _assign_clusters(profiles, k, restarts)
    else:
        assignments = profiles.withColumn("cluster_id", F.lit(0))

    weekly_means = F.array(
        *[F.avg(F.col("profile")[index]) for index in range(len(weeks))]
    )
    centroids = assignments.groupBy("cluster_id").agg(
        weekly_means.cast("array<double>").alias("mean")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda value, mean: (value - mean) * (value - mean)
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    by_week = F.inline(F.arrays_zip(week_array, "mean")).alias(
        "week_start", "log_deviation"
    )
    return PricePatterns(
        members=assignments.join(F.broadcast(centroids), "cluster_id").select(
            "product_no",
            F.size("weeks").cast("bigint").alias("week_count"),
            "cluster_id",
            squared_distance.alias("distance"),
        ),
        mean_profiles=centroids.select("cluster_id", by_week),
    )
