"""End-to-end jobs over an export. Each runs in a scratch lake seeded with the exported tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.domain import BACKFILL, ECO_FEED, FEEDS, MARKET_FEED, REGION_FEED
from pricelake.gold.refresh import build_marts, update_daily_mart
from pricelake.ingest.landing import land_responses
from pricelake.ingest.planning import LEAF_CODES
from pricelake.ingest.recordings import (
    ReplayTransport,
    replay_fetches,
    build_replay_policy,
)
from pricelake.lake import Lake
from pricelake.operators.frames import (
    collect_distinct_values,
    union_with_label,
    union_batches,
)
from pricelake.plans.runs import (
    LOADED_TABLES,
    DayRange,
    run_day,
    run_eco_week,
    run_market_backfill,
    run_region_feed,
)
from pricelake.reports.channels import compare_channels
from pricelake.schemas import CLEANED_TABLES, ECO_RUN_REPORT, REQUEST_FIELDS
from pricelake.session import run_concurrently
from pricelake.silver.queries import load_exported_market_days
from pricelake.sources.parquet import literal_table, read_table


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: datetime.date = datetime.date(2026, 1, 13),
) -> DataFrame:
    """Run the daily pipeline from responses to marts and return each output table's row count."""
    dimensions = (
        "code_names",
        "region_names",
        "product_dim",
        "region_coords",
        "product_seasons",
    )
    lake = Lake.scratch(spark).adopt(
        data_dir, *LOADED_TABLES, *CLEANED_TABLES, *dimensions
    )
    report_df = run_day(
        spark, lake.root, run_date, read_table(spark, data_dir, "feed_responses")
    )
    return report_df.select("table_name", "row_count")


def eco_weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded weekly eco run from planning to mart and return one summary per run."""
    lake = Lake.scratch(spark).adopt(
        data_dir, "eco_prices", "product_tree", "code_names"
    )
    lake.raw.land(ECO_FEED, read_table(spark, data_dir, "eco_documents"))
    lake.register(names=["eco_prices"])
    responses_df = read_table(spark, data_dir, "eco_responses")
    transport = ReplayTransport(
        responses_df, ["run_date", *(f"request.{code}" for code in LEAF_CODES)]
    )
    report_dfs = [
        run_eco_week(spark, lake.root, run_date, transport, build_replay_policy(spark))
        for run_date in collect_distinct_values(responses_df, "run_date")
    ]
    return union_batches([literal_table(spark, [], ECO_RUN_REPORT), *report_dfs])


def market_backfill_run(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = (datetime.date(2025, 12, 8), datetime.date(2026, 1, 2)),
) -> DataFrame:
    """Run a market backfill for all regions, from planning to marts, and return its totals."""
    tables = ("market_prices", "region_names", "product_tree", "product_dim")
    lake = Lake.scratch(spark).adopt(data_dir, MARKET_FEED, *tables)
    lake.register(names=["market_prices"])
    responses_df = read_table(spark, data_dir, "feed_responses").filter(
        F.col("run_mode") == BACKFILL
    )
    transport = ReplayTransport(
        responses_df, ["feed", *(f"request.{field}" for field in REQUEST_FIELDS)]
    )
    return run_market_backfill(
        spark, lake.root, days, transport, build_replay_policy(spark)
    )


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded requests, land the responses and return one row per stored document."""
    lake = Lake.scratch(spark)
    replay_fetches(
        lake.table("fetch_outcomes"), read_table(spark, data_dir, "feed_responses")
    )
    land_responses(lake.raw, lake.read("fetch_outcomes"))
    documents_by_feed = dict(
        zip(FEEDS, run_concurrently(spark, lake.raw.read, FEEDS), strict=True)
    )
    return union_with_label(documents_by_feed, "feed").select(
        "object_key", "feed", "response_id"
    )


def region_feed_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the region feed, clean its latest day and aggregate by branch, snapshot and region."""
    lake = Lake.scratch(spark).adopt(
        data_dir, REGION_FEED, "region_prices", "product_dim"
    )
    run_region_feed(lake, read_table(spark, data_dir, "feed_responses"))
    return (
        lake.read("region_branches")
        .groupBy("branch", "dt", "country_cd")
        .agg(
            F.count("*").alias("row_count"),
            F.count("item_cd").alias("coded_count"),
            F.sum("base_pr").alias("base_pr_sum"),
        )
    )


def raw_to_channel_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel comparison from raw market documents via the silver and gold layers."""
    lake = Lake.scratch(spark)
    load_exported_market_days(lake, data_dir)
    build_marts(lake, ["mart_channel_daily"])
    return compare_channels(lake.read("mart_channel_daily"))


def refresh_region_mart_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw market days, then overwrite only the affected months of the daily region mart."""
    lake = Lake.scratch(spark).adopt(data_dir, "market_prices")
    build_marts(lake, ["mart_region_daily"])
    update_daily_mart(
        lake, "mart_region_daily", load_exported_market_days(lake, data_dir)
    )
    return lake.read("mart_region_daily").drop("created_at")
