"""Tests that every query expressible in SQL returns the same rows as its DuckDB reference."""

import importlib

import pytest
from pyspark.sql import functions as F

from pricelake.cli import find_queries
from pricelake.streaming.batches import replay
from tests.comparison import assert_same_table, run_sql

QUERIES = find_queries()


def get_reference_sql(name: str) -> str | None:
    package = QUERIES[name].__module__.removesuffix(".queries")
    return getattr(importlib.import_module(f"{package}.sql"), name.upper(), None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, each_export, name):
    result = QUERIES[name](spark, each_export)
    assert_same_table(result.toArrow(), run_sql(get_reference_sql(name), each_export))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_stream_matches_reference_sql_with_out_of_order_input(
    spark, awkward_export, monkeypatch, name
):
    def shuffled_replay(history):
        return replay(history.coalesce(1).sortWithinPartitions(F.rand(5)), batches=5)

    monkeypatch.setattr("pricelake.streaming.queries.replay", shuffled_replay)
    result = QUERIES[name](spark, awkward_export)
    assert_same_table(
        result.toArrow(), run_sql(get_reference_sql(name), awkward_export)
    )


def test_only_approximate_and_model_queries_lack_reference_sql():
    assert {name for name in QUERIES if not get_reference_sql(name)} == {
        "approx_market_coverage",
        "approx_most_quoted_items",
        "approx_price_quantiles",
        "cluster_price_patterns",
        "forecast_region_prices",
        "impute_missing_prices",
        "predict_price_direction",
        "regional_price_levels",
    }
