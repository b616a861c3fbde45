"""Exact per-group medians that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.frames import join_groups
from pricelake.operators.ranking import get_weighted_median_rows
from pricelake.sources.scratch import materialize


def _median_from_counts(
    counts_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute each group's median from value counts by averaging its one or two middle values."""
    median_rows_df = get_weighted_median_rows(
        counts_df, keys, [F.col("value")], "count"
    )
    return median_rows_df.groupBy(*keys).agg(F.avg("value").alias(output_col))


def compute_median_and_mad(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute each group's exact `median` and median absolute deviation (`mad`).

    The column must be non-null. The input is scanned once and aggregated to value counts. Unlike
    Spark's built-in exact percentile, no step collects a group's values in a single task.
    """
    counts_df = materialize(
        df.groupBy(*keys, F.col(column).alias("value")).count(), "value-counts"
    )
    deviation = F.abs(F.col("value") - F.col("median")).alias("value")
    deviations_df = (
        join_groups(counts_df, _median_from_counts(counts_df, keys, "median"), keys)
        .groupBy(*keys, "median", deviation)
        .agg(F.sum("count").alias("count"))
    )
    return _median_from_counts(
        materialize(deviations_df, "deviation-counts"), [*keys, "median"], "mad"
    )
