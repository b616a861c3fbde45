"""Helpers for reshaping, combining and filtering DataFrames."""

import contextlib
import functools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def not_null(*columns: str) -> Column:
    """Build a predicate that all columns are non-null. Unlike `dropna`, it can be pushed down."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_valid_prices(prices: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows with a positive price and no nulls in the required columns."""
    return prices.filter((F.col("price") > 0) & not_null(*required_cols))


def conform_columns(
    rows: DataFrame,
    renames: Mapping[str, str],
    order: Sequence[str],
    drop: Sequence[str] = (),
    keep_extra: bool = False,
) -> DataFrame:
    """Rename, drop and reorder columns. Listed columns missing from the input are skipped."""
    renamed = rows.drop(*drop).withColumnsRenamed(dict(renames))
    ordered_cols = [name for name in order if name in renamed.columns]
    extra_cols = (
        [name for name in renamed.columns if name not in order] if keep_extra else []
    )
    return renamed.select(*ordered_cols, *extra_cols)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return functools.reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending each one's mapping key as `label_col`."""
    return union_batches(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def replace_days(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the result of a dynamic partition overwrite on `dt`, without writing anything."""
    retained = existing.filter(
        ~F.col("dt").isin(collect_distinct_values(incoming, "dt"))
    )
    return retained.unionByName(incoming)


def filter_to_matching_days(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Keep rows whose survey date is in `other`. Distinct dates are few enough to broadcast."""
    return rows.join(
        F.broadcast(other.select("res_dt").distinct()), "res_dt", "left_semi"
    )


def filter_to_max(rows: DataFrame, column: str) -> DataFrame:
    """Keep all rows where the column equals its maximum.

    A scalar subquery allows partition and row group pruning at run time, whereas a global ranking
    window would shuffle all rows into one task.
    """
    return rows.filter(F.col(column) == rows.select(F.max(column)).scalar())


def join_groups(
    rows: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates onto rows using null-safe keys, matching `groupBy` semantics.

    Use this instead of a window over potentially large groups. A plain join would reuse the
    aggregation's partitioning and leave a hot key in one task. The null-safe keys force a separate
    shuffle, which lets adaptive query execution (AQE) split skewed partitions.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(per_group.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def cross_join_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the Cartesian product of the left and right rows within each key.

    A join on low-cardinality keys would run in only a few tasks. Each side is therefore salted by
    row hash and replicated across the other's salts, making each salt pair a separate join key. The
    partition count is fixed, as Spark would size it from the small inputs rather than the output.
    Neither side is broadcast, since parallelism would then depend on the other side's file splits.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = math.isqrt(4 * num_partitions)

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salt = F.pmod(F.hash(*rows.columns), F.lit(num_salts))
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        return rows.select("*", salt.alias(salt_col), all_salts.alias(other_salt_col))

    salt_cols = ["_left_stripe", "_right_stripe"]
    salted_left = salt_and_replicate(left, *salt_cols).repartition(
        num_partitions, *keys, *salt_cols
    )
    return salted_left.join(
        salt_and_replicate(right, *salt_cols[::-1]).hint("merge"), [*keys, *salt_cols]
    ).drop(*salt_cols)


def decode_codes(
    rows: DataFrame, names: DataFrame, code: str, name: str, default: str
) -> DataFrame:
    """Add the column `name` from a code-to-name lookup table; unmatched codes get `default`.

    Lookup tables grow with the data, so Spark decides whether one is small enough to broadcast.
    """
    decoded = rows.join(names.toDF(code, name), code, "left")
    return decoded.withColumn(name, F.coalesce(name, F.lit(default)))


def collect_distinct_values(rows: DataFrame, column: Column | str) -> list:
    """Collect the sorted, distinct non-null values of a low-cardinality column, such as a date."""
    values = rows.select(column).distinct().collect()
    return sorted(value for (value,) in values if value is not None)
