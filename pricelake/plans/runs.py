"""Entry points for a scheduler.

Stages exchange data only through persisted tables, and each overwrites exactly its own output.
Runs are therefore idempotent: a run that fails at any stage can be recovered by rerunning it.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.domain import (
    BACKFILL,
    CATEGORY_FEED,
    ECO_FEED,
    MAJOR_CITIES,
    MARKET_FEED,
    REGION_FEED,
    SCHEDULED,
)
from pricelake.gold.refresh import build_marts, refresh_marts
from pricelake.ingest import planning
from pricelake.ingest.fetching import OK, FetchPolicy, Provider, fetch_and_store
from pricelake.ingest.landing import (
    eco_documents,
    with_eco_object_key,
    land_responses,
    landing_audit,
)
from pricelake.ingest.recordings import ReplayTransport
from pricelake.ingest.validation import filter_accepted_responses
from pricelake.lake import Lake
from pricelake.operators.frames import union_batches
from pricelake.schemas import build_schema
from pricelake.session import run_concurrently
from pricelake.silver.category import load_category_days
from pricelake.silver.eco import load_eco_days
from pricelake.silver.market import Misdated, load_market_days, upsert_market_days
from pricelake.silver.region import load_latest_snapshot
from pricelake.sources.documents import Days, day_numbers, day_range
from pricelake.sources.parquet import literal_table
from pricelake.sources.scratch import materialize

# Start and end dates, both inclusive.
DayRange = tuple[datetime.date, datetime.date]

# Target silver table for each daily feed. The eco feed runs separately, once a week.
LOADED_TABLES = {
    CATEGORY_FEED: "category_prices",
    MARKET_FEED: "market_prices",
    REGION_FEED: "region_prices",
}


def _filter_to_run(
    responses_df: DataFrame, run_date: datetime.date, run_mode: str
) -> DataFrame:
    return responses_df.filter(
        (F.col("run_date") == run_date) & (F.col("run_mode") == run_mode)
    )


def _read_fetch_outcomes(lake: Lake, run_date: datetime.date) -> DataFrame:
    return lake.table("fetch_outcomes").read_partitions([(run_date,)])


def _plan_requests(
    lake: Lake, schedule_df: DataFrame, run_mode: str, cities: planning.Cities
) -> DataFrame:
    dimensions = lake.dimensions("code_names", "region_names", "product_tree")
    grid_df = planning.build_request_grid(
        schedule_df, planning.build_request_targets(*dimensions, cities)
    )
    return planning.grid_to_requests(grid_df, run_mode)


def _build_target_requests(
    targets_df: DataFrame,
    feed: str,
    run_date: datetime.date,
    days: DayRange,
    run_mode: str,
) -> DataFrame:
    """Build one request per target, all for the same date range."""
    request_params = {
        "feed": feed,
        "run_date": run_date,
        "start_day": days[0],
        "end_day": days[1],
    }
    grid_df = targets_df.withColumns(
        {name: F.lit(value) for name, value in request_params.items()}
    )
    return planning.grid_to_requests(grid_df, run_mode)


def _plan_market_requests(
    lake: Lake,
    run_date: datetime.date,
    days: DayRange,
    cities: planning.Cities,
    candidates_df: DataFrame | None = None,
) -> DataFrame:
    regions_df, tree_df = lake.dimensions("region_names", "product_tree")
    targets_df = planning.cross_join_cities(
        planning.get_distinct_products(tree_df), regions_df, cities, candidates_df
    )
    return _build_target_requests(targets_df, MARKET_FEED, run_date, days, BACKFILL)


def _sum_counts_by_key(metric_dfs: list[DataFrame], *keys: str) -> DataFrame:
    """Union the DataFrames and sum their columns by key. Missing counts default to 0.

    The result is materialized so that a later run cannot change it by modifying the source tables.
    """
    combined_df = union_batches(metric_dfs)
    sums = {name: F.sum(name) for name in combined_df.columns if name not in keys}
    agg_exprs = [
        (total if name == "price_sum" else F.zeroifnull(total)).alias(name)
        for name, total in sums.items()
    ]
    return materialize(combined_df.groupBy(*keys).agg(*agg_exprs), "run-report")


def fetch_day(
    lake: Lake,
    run_date: datetime.date,
    transport: Provider,
    policy: FetchPolicy | None = None,
    cities: planning.Cities = MAJOR_CITIES,
) -> None:
    """Plan and fetch a date's scheduled requests, storing the outcomes for `run_day`."""
    runs_df = literal_table(lake.spark, [(run_date,)], build_schema("run_date"))
    requests_df = _plan_requests(
        lake, planning.build_feed_schedule(runs_df), SCHEDULED, cities
    )
    fetch_and_store(lake.table("fetch_outcomes"), requests_df, transport, policy)


def clean_feed(
    lake: Lake, feed: str, days: Days = None, misdated: Misdated = Misdated.ADD
) -> None:
    """Load a feed's raw days (default: all) into silver. The region feed loads only its latest."""
    if feed == CATEGORY_FEED:
        load_category_days(
            lake, lake.raw, *lake.dimensions("code_names", "region_names"), days
        )
    elif feed == MARKET_FEED:
        dimensions = lake.dimensions("region_names", "product_dim")
        load_market_days(lake, lake.raw, *dimensions, days, misdated)
    elif feed == ECO_FEED:
        load_eco_days(lake, lake.raw, *lake.dimensions("code_names"), days)
    elif feed == REGION_FEED:
        load_latest_snapshot(lake, lake.raw, *lake.dimensions("product_dim"))
    else:
        raise ValueError(f"There is no feed {feed}")


def run_region_feed(lake: Lake, responses: DataFrame) -> None:
    """Land the region feed's responses, then load its latest raw day into silver."""
    land_responses(lake.raw, responses, [REGION_FEED])
    clean_feed(lake, REGION_FEED)


def run_backfill(
    lake: Lake,
    run_date: datetime.date,
    feed: str,
    days: DayRange,
    transport: Provider,
    policy: FetchPolicy | None = None,
    cities: planning.Cities = None,
) -> DataFrame:
    """Fetch, land and clean a date range of the category or market feed; return the request plan.

    All regions are requested unless `cities` is given. A market backfill keeps existing prices for
    unanswered requests, and quarantines prices dated outside the range for review.
    """
    if feed == MARKET_FEED:
        plan_df = requests_df = _plan_market_requests(lake, run_date, days, cities)
        if isinstance(transport, ReplayTransport):
            # A replay only issues recorded requests, so there is no need to build the full grid.
            recorded_df = transport.recorded_values(
                ["country_cd", *planning.LEAF_CODES]
            )
            requests_df = _plan_market_requests(
                lake, run_date, days, cities, recorded_df
            )
    elif feed == CATEGORY_FEED:
        schema = build_schema("run_date feed start_day end_day")
        ranges_df = literal_table(lake.spark, [(run_date, feed, *days)], schema)
        plan_df = requests_df = _plan_requests(
            lake, planning.build_backfill_schedule(ranges_df), BACKFILL, cities
        )
    else:
        raise ValueError(f"Feed {feed} only answers with its newest prices")
    fetch_and_store(lake.table("fetch_outcomes"), requests_df, transport, policy)
    land_responses(
        lake.raw,
        _filter_to_run(_read_fetch_outcomes(lake, run_date), run_date, BACKFILL),
        [feed],
    )
    if feed == MARKET_FEED:
        dimensions = lake.dimensions("region_names", "product_dim")
        upsert_market_days(lake, lake.raw, *dimensions, day_range(*days))
    else:
        clean_feed(lake, feed, day_range(*days))
    return plan_df


def run_market_backfill(
    spark: SparkSession,
    root: str,
    days: DayRange,
    transport: Provider,
    policy: FetchPolicy | None = None,
) -> DataFrame:
    """Backfill the market feed for all regions and rebuild its two downstream marts.

    Returns per-region counts of planned requests, answered requests and quarantined prices, plus
    the row count and price sum of the region's full history. Outcomes are logged under the range's
    end date, so a run resumed on another day still finds them.
    """
    lake, (start_date, end_date) = Lake(spark, root), days
    run_backfill(lake, end_date, MARKET_FEED, days, transport, policy)
    build_marts(lake, ["mart_channel_daily", "mart_region_daily"])
    outcomes_df = _filter_to_run(
        _read_fetch_outcomes(lake, end_date), end_date, BACKFILL
    )
    range_outcomes_df = outcomes_df.filter(
        F.col("request.start_day") == str(start_date)
    )
    accepted_df = filter_accepted_responses(range_outcomes_df, MARKET_FEED)
    quarantined_df = lake.table("set_aside_prices").read_partitions(
        zip(day_numbers(day_range(*days)))
    )
    regions_df, tree_df = lake.dimensions("region_names", "product_tree")
    requests_per_region = F.lit(planning.get_distinct_products(tree_df).count())
    metric_dfs = [
        regions_df.select("country_cd", requests_per_region.alias("planned_count")),
        accepted_df.select("request.*")
        .distinct()
        .selectExpr("country_cd", "1 AS answered_count"),
        quarantined_df.selectExpr("country_cd", "1 AS set_aside_count"),
        lake.read("market_prices").selectExpr(
            "country_cd", "1 AS row_count", "price AS price_sum"
        ),
    ]
    return _sum_counts_by_key(metric_dfs, "country_cd")


def run_eco_week(
    spark: SparkSession,
    root: str,
    run_date: datetime.date,
    transport: Provider,
    policy: FetchPolicy | None = None,
) -> DataFrame:
    """Plan, fetch, land and clean the eco feed, rebuild its mart and return one row of metrics.

    Documents are counted as new or overwritten relative to the raw store before this run. Each
    version records its run date, so a rerun reports the same metrics.
    """
    lake = Lake(spark, root)
    products_df = planning.get_distinct_products(
        *lake.dimensions("product_tree"), "eco_codes"
    )
    nationwide_df = products_df.withColumn("country_cd", F.lit(None))
    plan_df = _build_target_requests(
        nationwide_df, ECO_FEED, run_date, (run_date, run_date), SCHEDULED
    )
    fetch_and_store(lake.table("fetch_outcomes"), plan_df, transport, policy)

    outcomes_df = _filter_to_run(
        _read_fetch_outcomes(lake, run_date), run_date, SCHEDULED
    )
    clean_feed(lake, ECO_FEED, lake.raw.land(ECO_FEED, eco_documents(outcomes_df)))
    build_marts(lake, ["mart_eco_stats"])

    successful_df = outcomes_df.filter(
        (F.col("feed") == ECO_FEED) & (F.col("outcome") == OK)
    )
    is_prior_version = F.col("run_date").isNull() | (F.col("run_date") < run_date)
    prior_versions_df = lake.raw.versions(ECO_FEED).filter(is_prior_version)
    audit_df = landing_audit(with_eco_object_key(outcomes_df), prior_versions_df)
    metric_dfs = [
        plan_df.selectExpr("1 AS planned_count"),
        plan_df.join(successful_df, "request", "left_anti").selectExpr(
            "1 AS unanswered_count"
        ),
        audit_df.drop("run_date"),
        lake.read("eco_prices").selectExpr("1 AS row_count", "price AS price_sum"),
        lake.read("mart_eco_stats").selectExpr("1 AS mart_rows"),
    ]
    return _sum_counts_by_key(metric_dfs).select(F.lit(run_date).alias("run_date"), "*")


def run_day(
    spark: SparkSession,
    root: str,
    run_date: datetime.date,
    responses: DataFrame | None = None,
) -> DataFrame:
    """Land a date's scheduled responses, clean each feed's target day, and rebuild and test marts.

    `responses` defaults to the outcomes stored by `fetch_day`. A shelf price dated outside the
    target day is added under its own date without deleting existing rows. Returns the row count of
    each output table, plus the data test violations for the marts.
    """
    lake = Lake(spark, root)
    responses = _read_fetch_outcomes(lake, run_date) if responses is None else responses
    land_responses(
        lake.raw, _filter_to_run(responses, run_date, SCHEDULED), LOADED_TABLES
    )
    target_days = {
        feed: run_date - datetime.timedelta(lag)
        for feed, lag in planning.CLEAN_LAGS.items()
    }
    run_concurrently(
        spark, lambda feed: clean_feed(lake, feed, target_days.get(feed)), LOADED_TABLES
    )
    mart_report_df = refresh_marts(lake).withColumnRenamed("mart", "table_name")
    return union_batches([lake.row_counts(LOADED_TABLES.values()), mart_report_df])
