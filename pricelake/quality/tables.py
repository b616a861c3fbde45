"""Data quality audits for the silver tables and the manually maintained dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.domain import NATIONWIDE_CODE, PRODUCT_CODES
from pricelake.functions.numbers import (
    price_direction_code,
    percentage,
    round_for_stability,
)
from pricelake.operators.frames import (
    collect_distinct_values,
    not_null,
    filter_to_matching_days,
    union_with_label,
)
from pricelake.operators.sizing import task_count
from pricelake.quality.checks import check_not_null, check_unique
from pricelake.silver.products import restore_leading_zeros
from pricelake.sources.scratch import materialize

# Columns that the marts require to be non-null in each silver table.
_ALWAYS_REQUIRED = ("res_dt", "country_cd", "item_nm")
REQUIRED_COLUMNS = {
    "market_prices": (*_ALWAYS_REQUIRED, "product_no", "market_nm", "price"),
    "region_prices": (*_ALWAYS_REQUIRED, "product_no", "base_pr"),
    "category_prices": (*_ALWAYS_REQUIRED, "base_pr"),
    "eco_prices": (*_ALWAYS_REQUIRED, "market_nm", "price"),
}

# Percentages are published to one decimal place, so differences up to this are rounding error.
_PERCENT_TOLERANCE = 0.1


def find_rows_with_missing_values(table_name: str, df: DataFrame) -> DataFrame:
    """Return the rows of a silver table that have a null in any required column."""
    return check_not_null(df, *REQUIRED_COLUMNS[table_name])


def _count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    null_counts = [F.count_if(F.isnull(column)).alias(column) for column in columns]
    per_day = df.groupBy("dt").agg(F.count("*").alias("row_count"), *null_counts)
    per_column = per_day.unpivot(
        ["dt", "row_count"], list(columns), "column_name", "null_count"
    )
    return per_column.filter("null_count > 0").select(
        "dt", "column_name", "null_count", "row_count"
    )


def count_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls in each required column per table and day, scanning each table once."""
    counts = {
        name: _count_nulls(df, REQUIRED_COLUMNS[name]) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def find_duplicate_quote_keys(market_prices: DataFrame) -> DataFrame:
    """Return duplicate market price keys. A `price_count` above 1 means conflicting prices.

    The key is nearly unique, so one shuffle on it serves both the row and distinct price counts.
    Each task holds all of its keys in memory, so the partition count scales with the table size.
    """
    key = ["res_dt", "country_cd", "market_nm", *PRODUCT_CODES]
    return check_unique(
        market_prices.repartition(task_count(market_prices), *key),
        key,
        F.count_distinct("price").alias("price_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def find_duplicate_dimension_keys(
    product_dim: DataFrame, product_seasons: DataFrame, region_coords: DataFrame
) -> DataFrame:
    """Return duplicate keys that would fan out a join, ignoring keys with nulls as they never match."""

    def find_duplicates(dimension: DataFrame, *key: str) -> DataFrame:
        duplicates = check_unique(dimension.filter(not_null(*key)), key)
        return duplicates.select(F.concat_ws("|", *key).alias("key_value"), "cnt")

    checks = {
        "product_no": find_duplicates(product_dim, "product_no"),
        "product_codes": find_duplicates(
            restore_leading_zeros(product_dim), *PRODUCT_CODES
        ),
        "season_month": find_duplicates(product_seasons, "product_no", "month"),
        "region_code": find_duplicates(region_coords, "country_cd"),
    }
    return union_with_label(checks, "check_name")


def find_unmatched_product_codes(
    market_prices: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Return product codes that have market prices but no match in the product dimension."""
    product_stats = market_prices.groupBy(*PRODUCT_CODES).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("country_cd").alias("region_count"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    return product_stats.join(
        restore_leading_zeros(product_dim), list(PRODUCT_CODES), "left_anti"
    )


def find_inconsistent_price_changes(region_prices: DataFrame) -> DataFrame:
    """Return rows whose published direction or percentage disagrees with the computed change."""
    prev_price = F.col("prev_1d_pr")
    change = F.col("base_pr") - F.col("prev_1d_pr")
    given_pct = F.col("given_pct")
    expected_pct = F.col("expected_pct")
    problem = (
        F.when(~F.col("direction_tp").eqNullSafe(F.col("expected_tp")), "direction")
        .when(given_pct.isNull(), "unreadable")
        .when(
            round_for_stability(F.abs(given_pct - expected_pct)) > _PERCENT_TOLERANCE,
            "percent",
        )
    )
    return (
        region_prices.filter(not_null("base_pr") & (prev_price > 0))
        .select(
            *(
                "dt",
                "country_cd",
                "product_no",
                "base_pr",
                "prev_1d_pr",
                "direction_tp",
            ),
            price_direction_code(change).alias("expected_tp"),
            percentage("direction_pct").alias("given_pct"),
            F.try_divide(100 * F.abs(change), prev_price).alias("expected_pct"),
        )
        .withColumn("problem", problem)
        .filter(not_null("problem"))
    )


def compare_published_and_shelf_prices(
    category_prices: DataFrame, market_prices: DataFrame
) -> DataFrame:
    """Compare each published price with the mean market price for its day, product and region.

    Market prices are pre-aggregated per region, and those sums feed both the regional and the
    nationwide mean, so the large table is scanned once.
    """
    key = ["res_dt", "country_cd", *PRODUCT_CODES]
    published_prices = (
        category_prices.filter(not_null(*key))
        .groupBy(key)
        .agg(F.avg("base_pr").alias("published_price"))
    )
    nationwide = F.lit(NATIONWIDE_CODE)
    rollup_codes = F.array(nationwide, F.nullif("country_cd", nationwide))
    market_totals = (
        filter_to_matching_days(
            market_prices.filter(not_null("price")), category_prices
        )
        .groupBy(key)
        .agg(F.sum("price").alias("total"), F.count("*").alias("records"))
        .withColumn("country_cd", F.explode(rollup_codes))
        .groupBy(key)
        .agg(F.sum("total").alias("total"), F.sum("records").alias("records"))
    )
    market_price = F.col("total") / F.col("records")
    return published_prices.join(market_totals, key, "left").select(
        *key,
        "published_price",
        market_price.alias("market_price"),
        F.zeroifnull("records").alias("market_records"),
        F.try_divide("published_price", market_price).alias("price_ratio"),
    )


def find_price_revisions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the market prices a reload would add, remove or change, for dates in both inputs.

    Only those dates are read from the stored table. The inputs are unioned and grouped rather than
    joined, so duplicates are aggregated before the shuffle and null codes compare as equal.
    """
    key = ["dt", "country_cd", "market_nm", *PRODUCT_CODES]
    new_prices = materialize(incoming.select(*key, "price"), "incoming-prices")
    old_prices = stored.filter(
        F.col("dt").isin(collect_distinct_values(new_prices, "dt"))
    ).select(*key, "price")
    new_prices = new_prices.filter(
        F.col("dt").isin(collect_distinct_values(old_prices, "dt"))
    )

    is_old = F.col("side") == "old"
    comparison = (
        union_with_label({"old": old_prices, "new": new_prices}, "side")
        .groupBy(key)
        .agg(
            F.bool_or(is_old).alias("was_stored"),
            F.bool_or(~is_old).alias("is_incoming"),
            F.min(F.when(is_old, F.col("price"))).alias("old_price"),
            F.min(F.when(~is_old, F.col("price"))).alias("new_price"),
        )
    )
    change_type = (
        F.when(~F.col("was_stored"), "added")
        .when(~F.col("is_incoming"), "removed")
        .when(~F.equal_null("old_price", "new_price"), "changed")
    )
    changes = comparison.select(
        *key, change_type.alias("change_type"), "old_price", "new_price"
    )
    return changes.filter(not_null("change_type"))
