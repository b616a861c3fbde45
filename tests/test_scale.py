"""Tests for the physical plan properties that determine whether jobs scale to large datasets."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.cli import find_queries
from pricelake.gold.snapshots import get_latest_snapshot
from pricelake.ingest import landing
from pricelake.models.price_levels import Striped
from pricelake.operators.frames import join_groups
from pricelake.silver.market import clean_market_prices
from pricelake.silver.products import enrich_by_product_key
from pricelake.sources.documents import exported_documents
from pricelake.sources.parquet import read_tables
from tests.builders import CABBAGE_CODES, day, dimensions

QUERIES = find_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if re.search("reports|quality|trends", query.__module__) or name.startswith("plan_")
]

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def export(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def as_if_large(configure):
    """Simulate large data on a default session: disable auto-broadcast, lower the skew threshold."""
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )


@pytest.fixture
def hot_rows(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows share one key."""
    df = spark.range(0, 60_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, -1, id % 5000) AS key", "rand(1) AS price")


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_queries_avoid_cross_joins_and_python_udfs(spark, export, configure, name):
    configure(NO_BROADCAST_CONF)
    plan = get_query_plan(QUERIES[name](spark, export))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)


@pytest.mark.usefixtures("as_if_large")
def test_joining_group_aggregates_uses_skew_join(hot_rows):
    means_df = hot_rows.groupBy("key").agg(F.avg("price").alias("mean"))
    deviation_df = (
        join_groups(hot_rows, means_df, ["key"])
        .groupBy("key")
        .agg(F.expr("max(price - mean)"))
    )
    deviation_df.collect()
    assert "skew=true" in get_query_plan(deviation_df)


@pytest.mark.usefixtures("as_if_large")
def test_product_enrichment_uses_skew_join_when_dimension_is_not_broadcast(
    spark, hot_rows
):
    codes = {name: F.lit(code) for name, code in CABBAGE_CODES.items()}
    quotes_df = hot_rows.withColumns(
        codes | {"item_cd": F.col("key").cast("string")}
    ).checkpoint()
    enriched_df = enrich_by_product_key(quotes_df, dimensions(spark)["product_dim"])
    enriched_df.collect()
    assert "skew=true" in get_query_plan(enriched_df)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_partition_is_written_by_multiple_tasks(lake, hot_rows):
    single_day_df = hot_rows.selectExpr(
        "price", "2026 AS year", "1 AS month", "20260105 AS dt"
    )
    df = lake.read("market_prices").unionByName(single_day_df, allowMissingColumns=True)
    lake.table("market_prices").replace_partitions(df)
    assert len(lake.read("market_prices").inputFiles()) > 1


@pytest.mark.usefixtures("as_if_large")
def test_salted_pairs_distribute_hot_key_and_join_without_reshuffle(hot_rows):
    pairs_df = hot_rows.selectExpr(
        "key AS product_no", "string(price) AS country_cd"
    ).checkpoint()
    with Striped.of(pairs_df, "product_no", 500) as salted:
        partition_sizes_df = salted.pairs.groupBy(F.spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 6000
        joined_df = salted.join(
            pairs_df.groupBy("product_no").count().checkpoint(), "count"
        )
        assert joined_df.count() == 60_000
        plan_above_cache_scan = get_query_plan(joined_df).partition(
            "InMemoryTableScan"
        )[0]
    assert "Join" in plan_above_cache_scan and "Exchange" not in plan_above_cache_scan


def test_top_n_limit_is_applied_before_shuffle(spark, export):
    assert "row_number(), 3, Partial" in get_query_plan(
        QUERIES["top_movers_history"](spark, export)
    )


def test_report_uses_predicate_pushdown_and_column_pruning(spark, export):
    plan = get_query_plan(QUERIES["channel_comparison_for_day"](spark, export))
    assert "EqualTo(res_dt,2025-12-29)" in plan and "EqualTo(category_nm," in plan
    assert "country_cd" not in plan and "distinct" not in plan


def test_each_document_is_parsed_once(spark, export):
    responses_df, *dim_dfs = read_tables(
        spark, export, "feed_responses", "region_names", "product_dim"
    )
    for df in (
        clean_market_prices(exported_documents(spark, export).scan("api-17"), *dim_dfs),
        landing.category_documents(responses_df),
        landing.market_documents(responses_df),
    ):
        assert get_query_plan(df).count("parseJson(concat([, ") == 1


def test_latest_documents_are_selected_without_shuffling_payloads(lake, export):
    plan = get_query_plan(lake.adopt(export, "api-17").raw.read("api-17"))
    assert "Window" not in plan and "hashpartitioning" not in plan


def test_landing_reads_only_successful_responses(spark, export):
    documents_df = landing.market_documents(
        *read_tables(spark, export, "feed_responses")
    )
    assert "EqualTo(http_status,200)" in get_query_plan(documents_df)
    assert not re.search(r"hashpartitioning\(.*body", get_query_plan(documents_df))


@pytest.mark.usefixtures("as_if_large")
def test_backfill_plan_avoids_low_cardinality_shuffle_keys(spark, export):
    plan = get_query_plan(QUERIES["plan_backfill_requests"](spark, export))
    assert not re.search(r"hashpartitioning\((feed|country_nm)#\d+, \d+\)", plan)


def test_day_and_month_reads_list_only_requested_partitions(lake, export):
    lake.adopt(export, "api-17", "region_prices")
    for df, partition_dir in [
        (lake.raw.scan("api-17", day("2026-01-05")), "/raw_dt=20260105/"),
        (
            lake.table("region_prices").read_partitions([(2026, 1)]),
            "/year=2026/month=1/",
        ),
    ]:
        assert {
            partition_dir in path for path in df.inputFiles() if lake.root in path
        } == {True}


def test_latest_snapshot_prunes_partitions(lake, export):
    prices_df = lake.adopt(export, "region_prices").read("region_prices")
    assert re.search(
        r"PartitionFilters: .*dt#\d+ = Subquery",
        get_query_plan(get_latest_snapshot(prices_df)),
    )
