"""Build, write and validate the marts."""

import contextlib
import functools
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.gold import snapshots, statistics
from pricelake.gold.checks import mart_checks
from pricelake.lake import Lake
from pricelake.operators.sizing import SMALL_SPLITS
from pricelake.quality.checks import count_violations
from pricelake.session import configured, run_concurrently
from pricelake.sources.parquet import day_partition

# Reads a cleaned table or dimension by name, as of the time of the call.
TableReader = Callable[[str], DataFrame]


def _build_snapshot(read: TableReader) -> DataFrame:
    return snapshots.get_latest_snapshot(read("region_prices"))


def _build_channel_daily(read: TableReader) -> DataFrame:
    return statistics.channel_daily_stats(
        statistics.repartition_by_day_and_product(read("market_prices"))
    )


def _build_region_daily(read: TableReader) -> DataFrame:
    prices = statistics.repartition_by_day_and_product(
        read("market_prices"), "country_cd", "country_nm"
    )
    return statistics.region_daily_stats(prices)


MARTS: dict[str, Callable[[TableReader], DataFrame]] = {
    "mart_channel_daily": _build_channel_daily,
    "mart_region_daily": _build_region_daily,
    "mart_eco_stats": lambda read: statistics.compute_eco_price_stats(
        read("eco_prices")
    ),
    "mart_item_record_counts": lambda read: statistics.item_record_counts(
        read("category_prices")
    ),
    "mart_latest_prices": _build_snapshot,
    "mart_top_price_drops": lambda read: snapshots.top_price_drops(
        _build_snapshot(read)
    ),
    "mart_top_price_rises": lambda read: snapshots.top_price_rises(
        _build_snapshot(read)
    ),
    "mart_in_season_products": lambda read: snapshots.in_season_products(
        _build_snapshot(read), read("region_coords"), read("product_seasons")
    ),
}

# These marts are already ordered by month, so each task writes its output without a rebalance.
_WRITTEN_IN_PLACE = ("mart_channel_daily", "mart_region_daily")

# Spark's two-level hash aggregation probes a small first-level map first. The daily marts overflow
# that map, so their wide grouping keys would be hashed twice.
_HIGH_CARDINALITY_AGG_CONF = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}


def with_created_at(df: DataFrame) -> DataFrame:
    """Add a `created_at` timestamp. Only the four aggregate marts declare and store this column."""
    return df.withColumn("created_at", F.current_timestamp())


@contextlib.contextmanager
def _iter_mart_dataframes(
    names: Sequence[str], read: TableReader
) -> Iterator[dict[str, DataFrame]]:
    """Yield mart DataFrames by name. The daily marts share one shuffle if both are requested."""
    with contextlib.ExitStack() as stack:
        daily_marts = {}
        if "mart_channel_daily" in names and "mart_region_daily" in names:
            prices = stack.enter_context(
                statistics.shared_by_day_and_product(read("market_prices"))
            )
            daily_marts["mart_channel_daily"] = statistics.channel_daily_stats(prices)
            daily_marts["mart_region_daily"] = statistics.region_daily_stats(prices)
        yield {
            name: with_created_at(
                daily_marts[name] if name in daily_marts else MARTS[name](read)
            )
            for name in names
        }


def build_marts(
    lake: Lake, names: Iterable[str] = MARTS, read: TableReader | None = None
) -> None:
    """Fully rebuild marts concurrently from the lake's cleaned tables, or from `read` if given.

    Each source table's files are listed once per call, so added and deleted partitions are picked
    up and all marts see the same files.
    """
    cached_read = functools.cache(read or lake.read)
    spark_conf = SMALL_SPLITS | _HIGH_CARDINALITY_AGG_CONF

    def write_mart(name: str, df: DataFrame) -> None:
        lake.table(name).overwrite(df, rebalance=name not in _WRITTEN_IN_PLACE)

    with configured(lake.spark, spark_conf), _iter_mart_dataframes(
        list(names), cached_read
    ) as marts:
        run_concurrently(lake.spark, lambda name: write_mart(name, marts[name]), marts)
    lake.sync_catalog(*marts)


def refresh_marts(lake: Lake, read: TableReader | None = None) -> DataFrame:
    """Rebuild and validate all marts, returning the row count and violation count of each.

    Violations do not fail the job. Per-check results are written to the lake's `mart_checks` table.
    """
    cached_read = functools.cache(read or lake.read)
    build_marts(lake, MARTS, cached_read)
    checks_table = lake.table("mart_checks")
    checks_table.overwrite(
        count_violations(mart_checks(lake, cached_read("region_prices")), "mart")
    )
    violation_counts = (
        checks_table.read()
        .groupBy("mart")
        .agg(F.sum("violations").alias("violation_count"))
    )
    row_counts = lake.row_counts(MARTS).withColumnRenamed("table_name", "mart")
    return row_counts.join(violation_counts, "mart", "left").fillna(
        0, "violation_count"
    )


def update_daily_mart(lake: Lake, name: str, loaded_date_keys: Iterable[int]) -> None:
    """Recompute the monthly partitions of a mart that contain any of the loaded dates.

    Year and month are among these marts' grouping keys, so each month can be rebuilt independently.
    """
    month_partitions = {day_partition(dt)[:2] for dt in loaded_date_keys}
    mart_df = MARTS[name](
        lambda table: lake.table(table).read_partitions(month_partitions)
    )
    with configured(lake.spark, SMALL_SPLITS):
        lake.table(name).replace_partitions(
            with_created_at(mart_df),
            rebuilt=month_partitions,
            rebalance=name not in _WRITTEN_IN_PLACE,
        )
    lake.sync_catalog(name)
