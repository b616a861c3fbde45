"""Generic data quality checks. Each returns the violating rows, so an empty result is a pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.operators.frames import not_null, union_with_label, union_batches

# Violating rows, keyed by table name and then by check name.
Checks = Mapping[str, Mapping[str, DataFrame]]


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a null in any of the given columns."""
    return df.filter(~not_null(*columns))


def check_unique(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return duplicate keys with their count `cnt` and any extra aggregates."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("cnt"), *extra_aggs)
        .filter(F.col("cnt") > 1)
    )


def check_columns_equal(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return rows where the two columns differ. Rows with a null in either column pass."""
    return df.filter(F.col(left_col) != F.col(right_col))


def check_row_counts(actual_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return a single row with both row counts if they differ."""
    labeled_df = union_with_label(
        {"actual": actual_df.select(), "expected": expected_df.select()}, "side"
    )
    counts_df = labeled_df.selectExpr(
        "count_if(side = 'actual') AS actual_rows",
        "count_if(side = 'expected') AS expected_rows",
    )
    return check_columns_equal(counts_df, "actual_rows", "expected_rows")


def check_not_empty(df: DataFrame) -> DataFrame:
    """Return a single row if the DataFrame is empty."""
    return df.limit(1).selectExpr("count(*) AS row_count").filter("row_count = 0")


def count_violations(checks: Checks, label_col: str = "table_name") -> DataFrame:
    """Return one row per check with its `violations` count. All checks run even if some fail."""
    counts_df = union_batches(
        violations_df.agg(
            F.lit(table_name).alias(label_col),
            F.lit(check_name).alias("check_name"),
            F.count("*").alias("violations"),
        )
        for table_name, table_checks in checks.items()
        for check_name, violations_df in table_checks.items()
    )
    return counts_df.withColumn("passed", F.col("violations") == 0)
