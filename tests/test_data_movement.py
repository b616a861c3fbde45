"""Tests for the number of rows each job shuffles. All input data is synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from pricelake.gold import refresh, statistics
from pricelake.gold.queries import refresh_gold
from pricelake.ingest import planning
from pricelake.ingest.recordings import ReplayTransport, build_replay_policy
from pricelake.plans.runs import run_market_backfill
from pricelake.quality.tables import find_duplicate_quote_keys
from pricelake.reports.queries import reports_from_marts
from pricelake.schemas import REQUEST_FIELDS
from pricelake.silver.queries import load_exported_market_days
from pricelake.sources.parquet import read_table
from pricelake.streaming.batches import replay
from pricelake.streaming.marts import follow_channel_daily
from pricelake.streaming.silver import refresh_silver
from tests import builders
from tests.builders import row_multiset, day, table

REGIONS, PRODUCTS, PRICES = 500, 400, 20_000
DAILY_MARTS = ["mart_channel_daily", "mart_region_daily"]
BACKFILL_REQUEST = {
    "start_day": "2026-01-02",
    "end_day": "2026-01-03",
    "country_cd": "1",
    "category_cd": "200",
    "item_cd": "211",
    "kind_cd": "06",
    "rank_cd": "04",
}


@pytest.fixture
def stages(spark):
    """Return a function that gets the metrics of each stage run since its previous call."""
    context = spark.sparkContext._jsc.sc()
    status_store, scheduler = context.statusStore(), context.dagScheduler()
    next_stage_id = int(str(scheduler.nextStageId()))

    def get_new_stage_metrics() -> list:
        nonlocal next_stage_id
        context.listenerBus().waitUntilEmpty()
        first_stage_id, next_stage_id = next_stage_id, int(str(scheduler.nextStageId()))
        stage_ids = filter(
            spark.sparkContext.statusTracker().getStageInfo,
            range(first_stage_id, next_stage_id),
        )
        return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]

    return get_new_stage_metrics


@pytest.fixture
def shuffled(stages):
    """Return a function that counts shuffle records written since its previous call."""
    return lambda: sum(stage.shuffleWriteRecords() for stage in stages())


@pytest.fixture
def wide_lake(spark, stocked, configure):
    """Return a lake with many regions and products, with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = {
        item: {"varieties": {"06": {"retail_codes": ["04"]}}}
        for item in range(PRODUCTS)
    }
    for name, rows in {
        "product_tree": [{"payload": json.dumps({"200": {"products": items}})}],
        "region_names": [
            {"country_cd": str(code), "country_nm": "x"} for code in range(REGIONS)
        ],
    }.items():
        stocked.table(name).overwrite(table(spark, name, rows))
    return stocked


def backfill_responses(spark, *request_overrides: dict):
    body = builders.items_body([builders.market_element("01/02", 7)])
    rows = [
        builders.response(
            n, "api-17", body, run_mode="backfill", request=BACKFILL_REQUEST | override
        )
        for n, override in enumerate(request_overrides)
    ]
    return table(spark, "feed_responses", rows)


def test_replayed_backfill_does_not_shuffle_full_request_grid(
    spark, wide_lake, shuffled
):
    unplanned_requests = (
        {"country_cd": "unlisted"},
        {"item_cd": "unlisted"},
        {"end_day": "2026-01-04"},
    )
    match_keys = ["feed", *(f"request.{field}" for field in REQUEST_FIELDS)]
    transport = ReplayTransport(
        backfill_responses(spark, {}, {}, *unplanned_requests), match_keys
    )
    date_range = day("2026-01-02"), day("2026-01-03")
    report_df = run_market_backfill(
        spark, wide_lake.root, date_range, transport, build_replay_policy(spark)
    )
    assert 0 < shuffled() < REGIONS * PRODUCTS / 10
    assert row_multiset(report_df, "planned_count", "answered_count", "price_sum") == {
        (PRODUCTS, 1, 7): 1,
        (PRODUCTS, 0, None): REGIONS - 1,
    }
    assert row_multiset(wide_lake.read("fetch_outcomes"), "request_id") == {0: 1, 1: 1}


def test_replay_without_region_match_key_does_not_prune_plan(spark):
    transport = ReplayTransport(backfill_responses(spark, {}), ["request.item_cd"])
    assert transport.recorded_values(["country_cd", "item_cd"]) is None


def test_writing_backfill_plan_does_not_shuffle_request_grid(
    spark, wide_lake, shuffled, tmp_path
):
    dimensions = wide_lake.dimensions("code_names", "region_names", "product_tree")
    schedule_df = planning.build_backfill_schedule(
        planning.get_backfill_ranges(backfill_responses(spark, {}))
    )
    grid_df = planning.build_request_grid(
        schedule_df, planning.build_request_targets(*dimensions, cities=None)
    )
    grid_df.write.parquet(str(tmp_path / "plan"))
    assert 0 < shuffled() < REGIONS * PRODUCTS / 10
    plan_df = spark.read.parquet(str(tmp_path / "plan"))
    assert plan_df.count() == plan_df.distinct().count() == REGIONS * PRODUCTS
    assert len(plan_df.inputFiles()) > 4


@pytest.fixture
def export_prices(spark, lake, tmp_path):
    """Return a function that exports prices for 10 products at many markets and returns the directory."""

    def write_export(days: int) -> str:
        generated_df = spark.range(0, PRICES, numPartitions=4).selectExpr(
            f"make_date(2026, 1, int(id div 10 % {days}) + 1) AS res_dt",
            "2026 AS year",
            "1 AS month",
            "20260100 + day(res_dt) AS dt",
            "'North' AS country_nm",
            "string(id % 10) AS item_cd",
            "item_cd AS item_nm",
            "string(id div 10) AS market_nm",
            "5D AS price",
        )
        prices_df = lake.read("market_prices").unionByName(
            generated_df, allowMissingColumns=True
        )
        prices_df.write.parquet(f"{tmp_path}/export/market_prices.parquet")
        return f"{tmp_path}/export"

    return write_export


def test_history_clustered_by_day_is_imported_without_repartitioning(
    spark, lake, export_prices, shuffled
):
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    lake.adopt(export_prices(days=2), "market_prices")
    assert shuffled() < PRICES / 100
    assert row_multiset(lake.read("market_prices"), "dt") == {
        20260101: PRICES / 2,
        20260102: PRICES / 2,
    }
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes


def test_unclustered_history_is_imported_as_one_file_per_day(lake, export_prices):
    lake.adopt(export_prices(days=20), "market_prices")
    assert len(lake.read("market_prices").inputFiles()) == 20


@pytest.mark.parametrize("name", ["mart_channel_daily", "mart_region_daily"])
def test_daily_mart_shuffles_prices_once(lake, export_prices, shuffled, name):
    mart_df = refresh.MARTS[name](
        lake.adopt(export_prices(days=2), "market_prices").read
    )
    shuffled()
    assert row_multiset(mart_df, "record_count", "market_count") == {(1000, 1000): 20}
    assert shuffled() == PRICES


def test_duplicate_check_scales_task_count_with_row_count(
    spark, export_prices, monkeypatch
):
    monkeypatch.setattr("pricelake.operators.sizing.ROWS_PER_TASK", 1000)
    prices_df = read_table(spark, export_prices(days=2), "market_prices")
    duplicates_df = find_duplicate_quote_keys(prices_df.union(prices_df))
    keys_per_task = row_multiset(
        duplicates_df.withColumn("task", F.spark_partition_id()), "task"
    )
    assert keys_per_task.total() == PRICES and max(keys_per_task.values()) < 1000


def test_channel_stream_shuffles_micro_batch_once(spark, lake, export_prices, shuffled):
    prices_df = read_table(spark, export_prices(days=2), "market_prices")
    follow_channel_daily(lake, replay(prices_df, batches=1))
    assert PRICES <= shuffled() < 1.1 * PRICES
    assert row_multiset(
        lake.read("live_channel_daily"), "avg_price", "market_count"
    ) == {(5, 1000): 20}


@pytest.fixture
def thin_export(spark, export_prices, tmp_path) -> str:
    """Write an export with only eight prices, from eight markets, per daily mart group."""
    prices_df = read_table(spark, export_prices(days=2), "market_prices")
    prices_df = prices_df.withColumn("kind_nm", F.expr("string(int(market_nm) div 16)"))
    prices_df.write.parquet(f"{tmp_path}/thin/market_prices.parquet")
    silver_tables = ("region_prices", "category_prices", "eco_prices")
    dimension_tables = (
        "region_coords",
        "product_seasons",
        "region_names",
        "product_dim",
    )
    for name in (*silver_tables, *dimension_tables):
        table(spark, name, []).write.parquet(f"{tmp_path}/thin/{name}.parquet")
    return f"{tmp_path}/thin"


def test_full_refresh_shuffles_prices_at_most_once_per_daily_mart(
    spark, thin_export, shuffled
):
    row_counts = dict(
        builders.values(refresh_gold(spark, thin_export), "mart", "row_count")
    )
    assert (
        row_counts["mart_channel_daily"]
        == row_counts["mart_region_daily"]
        == PRICES / 8
    )
    assert shuffled() < 2 * 1.2 * PRICES


def test_full_refresh_does_not_shuffle_daily_aggregates(spark, thin_export, shuffled):
    refresh_gold(spark, thin_export)
    assert PRICES <= shuffled() < 1.005 * PRICES


@pytest.mark.parametrize("name", ["mart_channel_daily", "mart_region_daily"])
def test_each_task_writes_contiguous_date_range_to_one_file(
    lake, export_prices, monkeypatch, name
):
    monkeypatch.setattr("pricelake.gold.statistics.task_count", lambda rows: 10)
    refresh.build_marts(lake.adopt(export_prices(days=20), "market_prices"), [name])
    grouped_by_file = lake.read(name).groupBy(F.input_file_name())
    date_spans = row_multiset(
        grouped_by_file.agg(F.expr("datediff(max(res_dt), min(res_dt)) AS span")),
        "span",
    )
    assert date_spans.total() == 10 and max(date_spans) <= 4


def test_large_price_file_is_split_across_map_tasks(spark, lake, configure, stages):
    # Simulate having enough files to occupy every core, so Spark would not split any by default.
    configure({"spark.sql.files.openCostInBytes": "128m"})
    prices_df = spark.range(0, 20 * PRICES, numPartitions=1).selectExpr(
        "'North' AS country_nm", "sha2(string(id), 256) AS market_nm", "5D AS price"
    )
    writer = prices_df.write.option("parquet.block.size", 2**20).option(
        "compression", "none"
    )
    writer.parquet(f"{lake.table('market_prices').path}/year=2026/month=1/dt=20260101")
    refresh.build_marts(lake, ["mart_region_daily"])
    (scan_stage,) = [
        s
        for s in stages()
        if s.inputRecords() == s.shuffleWriteRecords() == 20 * PRICES
    ]
    assert scan_stage.numTasks() >= 3
    assert row_multiset(lake.read("mart_region_daily"), "market_count") == {
        20 * PRICES: 1
    }


def test_incremental_mart_update_shuffles_prices_once(lake, thin_export, shuffled):
    lake.adopt(thin_export, "market_prices")
    shuffled()
    refresh.update_daily_mart(lake, "mart_region_daily", [20260101])
    assert shuffled() < 1.2 * PRICES
    assert row_multiset(lake.read("mart_region_daily"), "market_count") == {
        8: PRICES / 8
    }


def test_incremental_mart_update_does_not_shuffle_aggregates(
    lake, thin_export, shuffled
):
    lake.adopt(thin_export, "market_prices")
    shuffled()
    refresh.update_daily_mart(lake, "mart_region_daily", [20260101])
    assert PRICES <= shuffled() < 1.01 * PRICES


def test_update_with_null_prices_clears_only_loaded_months(lake, thin_export):
    refresh.build_marts(lake.adopt(thin_export, "market_prices"), ["mart_region_daily"])
    null_prices_df = read_table(lake.spark, thin_export, "market_prices").replace(
        5, None, "price"
    )
    lake.table("market_prices").overwrite(null_prices_df)
    for days, expected_count in (
        ([], PRICES / 8),
        ([20251201], PRICES / 8),
        ([20260101], 0),
    ):
        refresh.update_daily_mart(lake, "mart_region_daily", days)
        assert lake.read("mart_region_daily").count() == expected_count


def test_large_document_file_is_split_across_map_tasks(
    lake, thin_export, configure, stages
):
    configure({"spark.sql.files.openCostInBytes": "128m"})
    payload = json.dumps([builders.market_element("1/5", 5)]).ljust(1500)
    docs_df = lake.spark.range(0, PRICES, numPartitions=1).select(
        F.lit(builders.market_key("2026-01-05")).alias("object_key"),
        F.current_timestamp().alias("landed_at"),
        F.lit(payload).alias("payload"),
    )
    parquet_options = {"parquet.block.size": 2**20, "parquet.enable.dictionary": False}
    writer = docs_df.write.options(compression="none", **parquet_options)
    writer.parquet(f"{thin_export}/raw_documents.parquet")
    stages()
    assert load_exported_market_days(lake, thin_export) == [20260105]
    (scan_stage,) = [
        s for s in stages() if s.inputRecords() == s.shuffleWriteRecords() == PRICES
    ]
    assert scan_stage.numTasks() >= 3


def test_publishing_marts_shuffles_prices_at_most_once_per_daily_mart(
    spark, thin_export, shuffled
):
    reports_df = reports_from_marts(spark, thin_export, day="2026-01-01", category=None)
    assert shuffled() < 2 * 1.2 * PRICES
    assert row_multiset(reports_df.filter("report = 'regions'"), "record_count") == {
        8: PRICES / 16
    }


def test_publishing_marts_does_not_shuffle_daily_aggregates(
    spark, thin_export, shuffled
):
    reports_df = reports_from_marts(spark, thin_export, day="2026-01-02", category=None)
    assert PRICES <= shuffled() < 1.005 * PRICES
    regions_df = reports_df.filter("report = 'regions'")
    assert row_multiset(regions_df, "price", "record_count") == {(5, 8): PRICES / 16}


def persisted_rdd_ids(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_daily_marts_share_one_shuffle_and_unpersist_afterwards(
    spark, lake, thin_export, shuffled
):
    initial_rdd_ids = persisted_rdd_ids(spark)
    refresh.build_marts(
        lake, DAILY_MARTS, lambda name: read_table(spark, thin_export, name)
    )
    assert PRICES <= shuffled() < 1.005 * PRICES
    assert persisted_rdd_ids(spark) <= initial_rdd_ids
    for name in DAILY_MARTS:
        assert row_multiset(lake.read(name), "record_count", "market_count") == {
            (8, 8): PRICES / 8
        }


def test_shared_prices_are_not_reshuffled_after_cache_eviction(
    spark, thin_export, shuffled
):
    initial_rdd_ids = persisted_rdd_ids(spark)
    prices_df = read_table(spark, thin_export, "market_prices")
    block_manager_master = spark.sparkContext._jsc.sc().env().blockManager().master()
    with statistics.shared_by_day_and_product(prices_df) as shared_prices:
        (cached_rdd_id,) = persisted_rdd_ids(spark) - initial_rdd_ids
        shuffled()
        for compute_stats in (
            statistics.channel_daily_stats,
            statistics.region_daily_stats,
        ):
            block_manager_master.removeRdd(cached_rdd_id, True)
            assert row_multiset(compute_stats(shared_prices), "market_count") == {
                8: PRICES / 8
            }
        assert shuffled() == 0


def test_daily_marts_filter_shared_prices_independently(spark, lake):
    quotes = [
        ("North", "Chain", 10.0),
        ("North", "Chain", 10.0),
        ("South", "Chain", 40.0),
        ("North", None, 70.0),
        (None, "Stall", 20.0),
        ("South", "Kiosk", None),
    ]
    rows = [
        {
            "year": 2026,
            "month": 1,
            "country_nm": region,
            "market_nm": market,
            "price": price,
        }
        for region, market, price in quotes
    ]
    refresh.build_marts(lake, iter(DAILY_MARTS), lambda name: table(spark, name, rows))
    measures = "avg_price", "record_count", "market_count"
    assert row_multiset(lake.read("mart_channel_daily"), *measures) == {(20, 4, 2): 1}
    assert row_multiset(lake.read("mart_region_daily"), "country_nm", *measures) == {
        ("North", 30, 3, 1): 1,
        ("South", 40, 1, 1): 1,
    }


def test_small_silver_refresh_does_not_shuffle_parsed_rows(spark, stocked, shuffled):
    elements = [builders.market_element("1/5", 5)] * 2000
    documents = [builders.document(builders.market_key("2026-01-05"), elements)]
    stocked.raw.land("api-17", table(spark, "raw_documents", documents))
    refresh_silver(stocked)
    assert shuffled() < len(elements) / 10
    assert row_multiset(stocked.read("market_prices"), "price") == {5: len(elements)}
