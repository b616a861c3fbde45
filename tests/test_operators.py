"""Tests for distributed operators against pure Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pricelake.operators.components import find_component_roots
from pricelake.operators.frames import conform_columns, join_groups, union_batches
from pricelake.operators.medians import compute_median_and_mad
from pricelake.operators.ranking import ascending, add_row_numbers, top_per_group
from pricelake.session import run_concurrently
from tests.builders import row_multiset


@pytest.fixture
def many_ranges(configure):
    """Disable AQE coalescing so small inputs span all partitions, as large inputs would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def skewed_values() -> list[tuple]:
    """Return rows skewed toward one hot key that has many duplicate rows."""
    rng = random.Random(1)
    groups = rng.choices(["hot", "a", "b", None], weights=[20, 1, 1, 1], k=600)
    return [(group, float(rng.randrange(150))) for group in groups] + [
        ("hot", 40.0)
    ] * 301


def collect_by_group(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)
    return groups


@pytest.mark.usefixtures("many_ranges")
def test_rows_are_numbered_across_range_partitions(spark, skewed_values):
    df = spark.createDataFrame(skewed_values, "group string, value double")
    expected = Counter(
        (group, value, row_number)
        for group, group_values in collect_by_group(skewed_values).items()
        for row_number, value in enumerate(sorted(group_values, reverse=True), 1)
    )
    assert row_multiset(add_row_numbers(df, ["group"], [F.desc("value")])) == expected


@pytest.mark.usefixtures("many_ranges")
def test_duplicate_rows_span_partitions_and_get_consecutive_numbers(spark):
    duplicates = spark.range(0, 250_001, numPartitions=8).selectExpr(
        "if(id < 0, 'a', 'b') AS value"
    )
    numbered = add_row_numbers(duplicates, [], ascending("value"))
    summary = numbered.agg(
        F.count("*"), F.count_distinct("ranking"), F.max("ranking")
    ).first()
    assert summary == (250_001, 250_001, 250_001)
    assert len(numbered.inputFiles()) > 4


def test_top_per_group_sorts_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None), (1, 5), (1, 3), (2, None)], "key int, value int"
    )
    top = top_per_group(df, ["key"], ascending("value"), 2)
    assert row_multiset(top) == Counter([(1, 3, 1), (1, 5, 2), (2, None, 1)])


@pytest.mark.usefixtures("many_ranges")
def test_medians_are_exact_when_groups_span_range_partitions(spark, skewed_values):
    data = [*skewed_values, ("pair", 1.0), ("pair", 4.0), ("single", 9.0)]
    expected = Counter()
    for group, prices in collect_by_group(data).items():
        median = statistics.median(prices)
        expected[
            group, median, statistics.median(abs(price - median) for price in prices)
        ] = 1
    df = spark.createDataFrame(data, "group string, price double")
    assert row_multiset(compute_median_and_mad(df, ["group"], "price")) == expected


def test_finds_connected_components_in_long_chains_stars_and_cycles(spark):
    nodes = random.Random(2).sample(range(10_000), 420)
    chain = nodes[:300]
    star = nodes[300:400]
    cycle = nodes[400:]
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (star[0], node) for node in star
    ]
    edges += zip(cycle, cycle[1:] + cycle[:1], strict=True)
    expected = {
        node: min(component)
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    }
    roots = find_component_roots(spark.createDataFrame(edges, "a int, b int"))
    assert row_multiset(roots) == Counter(expected.items())


def test_group_aggregate_join_is_null_safe(spark):
    df = spark.createDataFrame(
        [(None, 1), (None, 2), ("a", 3)], "key string, value int"
    )
    joined = join_groups(df, df.groupBy("key").count(), ["key"])
    assert row_multiset(joined) == Counter([(None, 1, 2), (None, 2, 2), ("a", 3, 1)])


def test_conforms_columns_and_unions_batches_by_name(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    args = {"a": "x"}, ["b", "absent", "x"], ["d"]
    assert conform_columns(df, *args).columns == ["b", "x"]
    assert conform_columns(df, *args, keep_extra=True).columns == ["b", "x", "c"]
    unioned = union_batches([df.select("a", "b"), df.select("b"), df.select("b")])
    assert row_multiset(unioned) == Counter([(1, 2), (None, 2), (None, 2)])


def test_concurrent_job_error_is_raised_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 1, 2])
    assert sorted(results) == [3, 6]
