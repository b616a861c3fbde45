"""Tests for time series metrics, weekly metrics, and approximate aggregation error bounds."""

import bisect
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricelake.trends import queries, series, sketches, weekly
from tests.builders import day, shelf_price, table, values
from tests.comparison import run_sql


def make_price_series_df(spark, prices: dict[str, float | None], *extra_rows: dict):
    rows = [shelf_price(date, price) for date, price in prices.items()]
    return table(spark, "market_prices", [*rows, *extra_rows])


def test_month_lookback_clamps_to_end_of_shorter_month(spark):
    prices = {"2025-02-28": 100, "2025-03-01": 200, "2025-03-30": 0, "2025-03-31": 150}
    lookbacks_df = series.compute_price_lookbacks(
        make_price_series_df(spark, prices)
    ).sort("res_dt")
    assert values(
        lookbacks_df, "prev_1d_pr", "prev_1m_pr", "direction_tp", "direction_pct"
    ) == [
        (None, None, None, None),
        (100, None, "1", 100),
        (200, 100, "0", 25),
    ]


def test_rolling_windows_use_calendar_days(spark):
    prices = {"2026-01-01": 10, "2026-01-22": 20, "2026-01-28": 60, "2026-01-29": 100}
    stats_df = series.compute_rolling_stats(make_price_series_df(spark, prices)).sort(
        "res_dt"
    )
    assert values(stats_df, "avg_7d", "avg_28d", "days_28d")[2:] == [
        (40, 30, 3),
        (80, 60, 3),
    ]


def test_forward_fill_stops_after_six_days_or_at_latest_date(spark):
    prices = {"2026-01-01": 1, "2026-01-10": 2, "2026-01-12": 3, "2026-01-13": None}
    filled_df = series.forward_fill_prices(make_price_series_df(spark, prices)).sort(
        "price_dt"
    )
    assert [
        (date.day, price) for date, price in values(filled_df, "price_dt", "price")
    ] == [
        *[(n, 1) for n in range(1, 8)],
        *[(10, 2), (11, 2), (12, 3)],
    ]


def test_reverting_to_earlier_price_starts_new_spell(spark):
    prices = {
        "2026-01-01": 5,
        "2026-01-09": 5,
        "2026-01-10": 6,
        "2026-01-11": 5,
        "2026-01-12": 5,
    }
    spells_df = series.compute_price_spells(
        make_price_series_df(spark, prices, shelf_price("2026-01-09", 50))
    )
    assert values(
        spells_df.sort("first_dt"), "last_dt", "survey_days", "prev_price", "next_dt"
    ) == [
        (day("2026-01-09"), 2, None, day("2026-01-10")),
        (day("2026-01-10"), 1, 5, day("2026-01-11")),
        (day("2026-01-12"), 2, 6, None),
    ]


def test_chained_index_ignores_new_series_and_stays_flat_across_missing_week(spark):
    prices = {"2025-12-01": 100, "2025-12-08": 110, "2025-12-22": 500}
    new_market_row = shelf_price("2025-12-08", 9000, market_nm="New")
    index_df = weekly.compute_chained_index(
        make_price_series_df(spark, prices, new_market_row)
    ).sort("week_start")
    assert values(index_df, "price_index") == pytest.approx([100, 110, 110])


def test_weekly_outliers_flag_magnitude_errors_but_not_small_changes(spark):
    rows = [
        shelf_price("2026-01-05", price)
        for price in [*[1000] * 6, 1010, 0, 100, 10_000]
    ]
    outliers_df = weekly.detect_weekly_outliers(table(spark, "market_prices", rows))
    assert sorted(values(outliers_df, "price")) == [0, 100, 10_000]


@pytest.fixture(scope="module", params=["sample", "crowded"])
def export(request, spark, data_root, tmp_path_factory) -> str:
    """Return the path to the sample export or a synthetic one that exceeds sketch capacity."""
    if request.param == "sample":
        return str(data_root / "sf0.01")
    export_dir = tmp_path_factory.mktemp("crowded")
    spark.range(0, 200_000, numPartitions=6).selectExpr(
        "nullif(cast(floor(exp(pow(rand(1), 1.5) * 16)) AS string), '3') AS item_cd",
        "nullif(floor(rand(2) * 50000) * 1d, 7d) AS price",
        "cast(floor(rand(3) * 300) AS string) AS country_cd",
        "concat(nullif(floor(rand(4) * 200), 5), if(id % 3 = 0, '-유통', '')) AS market_nm",
        "2025 AS year",
        "cast(11 + id % 2 AS int) AS month",
    ).write.parquet(str(export_dir / "market_prices.parquet"))
    return str(export_dir)


def collect_sql_rows(sql: str, export: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, export).to_pylist()]


def test_approx_quantile_rank_error_is_within_one_percent(spark, export):
    sql = """
    SELECT item_cd, if(suffix(market_nm, '-유통'), '유통', '전통'), list(price ORDER BY price)
    FROM market_prices WHERE COLUMNS(['price', 'item_cd', 'market_nm']) IS NOT NULL GROUP BY ALL
    """
    prices_by_group = {
        (item, channel): prices
        for item, channel, prices in collect_sql_rows(sql, export)
    }
    actual = values(queries.approx_price_quantiles(spark, export))
    assert Counter(row[:2] for row in actual) == Counter(prices_by_group.keys())
    for item, channel, count, *quantiles in actual:
        prices = prices_by_group[item, channel]
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            lower_rank = bisect.bisect_left(prices, value)
            upper_rank = bisect.bisect_right(prices, value)
            assert lower_rank < upper_rank
            assert (
                upper_rank >= (probability - 0.01) * count - 1
                and lower_rank <= (probability + 0.01) * count + 1
            )


def test_approx_market_counts_are_within_five_percent(spark, export):
    sql = """
    SELECT item_cd, year, month, count(*), count(DISTINCT (country_cd, market_nm))
    FROM market_prices WHERE COLUMNS(['price', 'item_cd', 'country_cd', 'market_nm']) IS NOT NULL
    GROUP BY item_cd, ROLLUP ((year, month))
    """
    exact_counts = {row[:4]: row[4] for row in collect_sql_rows(sql, export)}
    actual = values(queries.approx_market_coverage(spark, export))
    assert Counter(row[:4] for row in actual) == Counter(exact_counts.keys())
    assert all(
        abs(row[4] - exact_counts[row[:4]]) <= max(2, 0.05 * exact_counts[row[:4]])
        for row in actual
    )


@pytest.mark.parametrize("sketches_per_merge", [1, 200])
def test_most_quoted_items_include_frequent_and_exclude_rare_items(
    spark, export, monkeypatch, sketches_per_merge
):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", sketches_per_merge)
    sql = "SELECT item_cd, count(*) FROM market_prices WHERE item_cd IS NOT NULL GROUP BY ALL"
    exact_counts = dict(collect_sql_rows(sql, export))
    total = sum(exact_counts.values())
    actual = values(queries.approx_most_quoted_items(spark, export))
    assert {row[0] for row in actual} >= {
        item for item, n in exact_counts.items() if n >= 0.001 * total
    }
    for item, estimate, total_records in actual:
        assert exact_counts[item] >= 0.0005 * total and total_records == total
        assert abs(estimate - exact_counts[item]) <= 0.0005 * total


def test_frequent_items_are_empty_when_all_item_codes_are_null(spark):
    null_items_df = make_price_series_df(spark, {"2026-01-05": 1}).withColumn(
        "item_cd", F.lit(None).cast("string")
    )
    assert sketches.find_frequent_items(null_items_df).isEmpty()
