"""Skew-tolerant ranking operators that never require a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.frames import join_groups
from pricelake.sources.scratch import materialize


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last (Spark defaults to nulls first)."""
    return [F.asc_nulls_last(column) for column in columns]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    output_col: str = "ranking",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1.

    Spark keeps only `k` rows per group and task before the shuffle, which limits skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top_rows(
    df: DataFrame, order_by: Sequence[Column], k: int, output_col: str = "ranking"
) -> DataFrame:
    """Return the global top `k` rows, numbered from 1 in the first column.

    Only those `k` rows are coalesced into one partition, where ids are consecutive from 0.
    """
    top_df = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias(output_col), "*"
    )


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition and sort, adding the partition id `_range` and a row counter `_index`.

    A large group spans many partitions. So do duplicate rows, because the source partition id is
    used as a tiebreaker. Range boundaries are sampled, so the result is materialized to keep them
    stable across reads.
    """
    sort_keys = [*keys, *order_by, "_source"]
    sorted_df = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_index": F.monotonically_increasing_id(),
            }
        )
    )
    return materialize(sorted_df.drop("_source"), "ranges")


def _sum_preceding_ranges(keys: Sequence[str], amount: Column) -> Column:
    """Sum a per-group, per-partition amount over the group's preceding range partitions."""
    return F.sum(amount).over(Window.partitionBy(*keys).orderBy("_range")) - amount


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_col: str = "ranking",
) -> DataFrame:
    """Number each group's rows from 1, avoiding the single-task sort that `row_number` needs.

    A row's number is its position in its partition plus the group's row count in preceding ones.
    """
    sorted_df = _range_partition_and_sort(df, keys, order_by)
    range_keys = [*keys, "_range"]
    range_stats_df = sorted_df.groupBy(range_keys).agg(
        F.count("*").alias("size"), F.min("_index").alias("first")
    )
    offset = _sum_preceding_ranges(keys, F.col("size")) - F.col("first") + 1
    joined_df = join_groups(
        sorted_df,
        range_stats_df.select(*range_keys, offset.alias("_shift")),
        range_keys,
    )
    row_number = F.col("_index") + F.col("_shift")
    return joined_df.select(*df.columns, row_number.cast("int").alias(output_col))


def get_weighted_median_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], weight_col: str
) -> DataFrame:
    """Return the one or two rows at each group's weighted median. Weights must be positive.

    Per-partition totals locate the median, so row-level cumulative sums are only computed for the
    partitions that contain it.
    """

    def contains_median(preceding_weight: Column, weight: Column) -> Column:
        return F.col("_size").between(
            2 * preceding_weight, 2 * (preceding_weight + weight)
        )

    sorted_df = _range_partition_and_sort(df, keys, order_by)
    range_keys = [*keys, "_range"]
    total = F.col("_total")
    range_stats_df = sorted_df.groupBy(range_keys).agg(
        F.sum(weight_col).alias("_total")
    )
    group_weight = F.sum(total).over(Window.partitionBy(*keys))
    offsets_df = range_stats_df.withColumns(
        {"_before": _sum_preceding_ranges(keys, total), "_size": group_weight}
    )
    candidates_df = join_groups(
        sorted_df,
        offsets_df.filter(contains_median(F.col("_before"), total)),
        range_keys,
    )
    local_offset = F.sum(weight_col).over(
        Window.partitionBy(range_keys).orderBy("_index")
    ) - F.col(weight_col)
    cumulative_df = candidates_df.withColumn("_before", F.col("_before") + local_offset)
    return cumulative_df.filter(
        contains_median(F.col("_before"), F.col(weight_col))
    ).select(df.columns)
