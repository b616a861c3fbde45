"""Estimate regional price levels, controlling for each region's product mix.

The mean log price of a product in a region is fitted as a product effect plus a region effect,
with a ridge penalty of 1 on the region effects. Eliminating the product effects leaves a linear
system A b = c in the region effects b, where for each region

    (A b) = (1 + its number of products) b - the sum over its products of their regions' mean b

and c is the sum over its products of its log price minus the product's mean. A widely sold product
links all regions, so A is dense and is never materialized. Conjugate gradients only need a
matrix-vector product, which takes two joins and two aggregations of the sparse table; vectors are
also DataFrames. The table is pre-partitioned for each join, so iterations only shuffle vectors.
"""

import contextlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricelake.operators.frames import cached, join_groups, filter_valid_prices
from pricelake.sources.scratch import materialize, replace_materialized
from pricelake.trends.series import REGION_SERIES


class NotConvergedError(RuntimeError):
    """The fit did not reach its tolerance within the allowed number of iterations."""


@dataclass(frozen=True)
class Striped:
    """Pairs partitioned by `key`, with hot keys salted into buckets of about `stripe_rows` rows."""

    pairs: DataFrame
    key: str
    stripe_rows: int

    @classmethod
    @contextlib.contextmanager
    def of(cls, pairs: DataFrame, key: str, stripe_rows: int) -> Iterator["Striped"]:
        """Salt and repartition the pairs, and cache them for the duration of the context."""
        num_partitions = int(
            pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        with_counts = join_groups(pairs, pairs.groupBy(key).count(), [key])
        salt = F.pmod(F.xxhash64(*REGION_SERIES), F.ceil(F.col("count") / stripe_rows))
        salted = with_counts.select(*REGION_SERIES, salt.alias("stripe"))
        partitioned = salted.repartition(
            num_partitions, key, "stripe"
        ).sortWithinPartitions(key, "stripe")
        with cached(partitioned):
            yield cls(partitioned, key, stripe_rows)

    def join(self, vector: DataFrame, count_col: str) -> DataFrame:
        """Join the pairs to `vector` on the salted key. `count_col` holds each key's pair count."""
        salts = F.sequence(F.lit(0), F.ceil(F.col(count_col) / self.stripe_rows) - 1)
        replicated = vector.withColumn("stripe", F.explode(salts))
        return self.pairs.join(replicated, [self.key, "stripe"])


def _build_initial_state(pairs: DataFrame) -> DataFrame:
    """Build the initial solver state per region: zero effect, residual c and the diagonal of A."""
    product_stats = pairs.groupBy("product_no").agg(
        F.avg("log_price").alias("product_mean"), F.count("*").alias("region_count")
    )
    return (
        join_groups(pairs, product_stats, ["product_no"])
        .groupBy("country_cd")
        .agg(
            F.count("*").alias("product_count"),
            (1 + F.sum(1 - 1 / F.col("region_count"))).alias("diagonal"),
            F.sum(F.col("log_price") - F.col("product_mean")).alias("residual"),
            *[
                F.lit(0.0).alias(name)
                for name in ("effect", "direction", "a_direction")
            ],
        )
    )


def _scaled_residual() -> Column:
    return F.col("residual") / F.col("diagonal")


def _multiply_scaled_residual(
    state: DataFrame, by_region: Striped, by_product: Striped
) -> tuple[DataFrame, Observation]:
    """Add `a_scaled` (A times the scaled residual) and observe solver metrics when materialized."""
    scaled = _scaled_residual()
    product_means = (
        by_region.join(state, "product_count")
        .groupBy("product_no")
        .agg(F.avg(scaled).alias("mean"), F.count("*").alias("region_count"))
    )
    region_sums = (
        by_product.join(product_means, "region_count")
        .groupBy("country_cd")
        .agg(F.sum("mean").alias("pull"))
    )
    a_scaled = (1 + F.col("product_count")) * scaled - F.col("pull")
    observation = Observation()
    updated_state = (
        state.join(region_sums, "country_cd")
        .withColumn("a_scaled", a_scaled)
        .drop("pull")
        .observe(
            observation,
            F.sum(scaled * F.col("residual")).alias("norm"),
            F.sum(scaled * F.col("a_scaled")).alias("curvature"),
            F.zeroifnull(F.max(F.abs("residual"))).alias("largest_residual"),
        )
    )
    return updated_state, observation


def _solve_conjugate_gradient(
    initial_state: DataFrame,
    by_region: Striped,
    by_product: Striped,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve with Chronopoulos-Gear conjugate gradients, using one Spark action per iteration."""
    state = checkpoint = materialize(initial_state, "price-levels")
    alpha, prev_norm = 1.0, float("inf")
    for _ in range(max_iterations):
        updated_state, observation = _multiply_scaled_residual(
            state, by_region, by_product
        )
        state = checkpoint = replace_materialized(
            checkpoint, updated_state, "price-levels"
        )
        metrics = observation.get
        if metrics["largest_residual"] <= tolerance:
            return state.select(
                "country_cd", "product_count", F.exp("effect").alias("price_level")
            )
        norm = metrics["norm"]
        beta = norm / prev_norm
        alpha = norm / (metrics["curvature"] - beta * norm / alpha)
        prev_norm = norm
        direction = _scaled_residual() + beta * F.col("direction")
        a_direction = F.col("a_scaled") + beta * F.col("a_direction")
        state = state.withColumns(
            {
                "direction": direction,
                "a_direction": a_direction,
                "effect": F.col("effect") + alpha * direction,
                "residual": F.col("residual") - alpha * a_direction,
            }
        )
    raise NotConvergedError(
        f"Price levels were not within {tolerance} after {max_iterations} iterations"
    )


def fit_price_levels(
    market_prices: DataFrame,
    tolerance: float = 1e-8,
    max_iterations: int = 500,
    stripe_rows: int = 1_000_000,
) -> DataFrame:
    """Fit each region's `price_level`; values above 1 are more expensive than average.

    Every row of A sums to 1 and is negative off the diagonal, so the error in each log level is
    bounded by the largest residual, which is reduced to within `tolerance`. A region or product
    with more than `stripe_rows` pairs is salted across several tasks.
    """
    grouped = filter_valid_prices(market_prices, *REGION_SERIES).groupBy(*REGION_SERIES)
    pairs = materialize(grouped.agg(F.avg(F.log("price")).alias("log_price")), "pairs")
    with (
        Striped.of(pairs, "country_cd", stripe_rows) as by_region,
        Striped.of(pairs, "product_no", stripe_rows) as by_product,
    ):
        return _solve_conjugate_gradient(
            _build_initial_state(pairs),
            by_region,
            by_product,
            tolerance,
            max_iterations,
        )
