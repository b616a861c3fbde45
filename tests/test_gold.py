"""Tests for building, updating and validating the gold marts."""

from collections import Counter
from functools import partial
from pathlib import Path

from pricelake.gold import snapshots
from pricelake.gold.checks import mart_checks
from pricelake.gold.refresh import MARTS, build_marts, refresh_marts, update_daily_mart
from pricelake.quality.checks import count_violations
from pricelake.sources.catalog import read_registered
from tests.builders import row_multiset, day, region_price, shelf_price, table, values


def store(lake, table_name: str, rows: list[dict]) -> None:
    lake.table(table_name).overwrite(table(lake.spark, table_name, rows))


def test_latest_snapshot_is_selected_across_entire_table(spark):
    rows = [
        region_price("2026-01-06", 1),
        region_price("2026-01-06", 2, res_dt=day("2025-12-01")),
        region_price("2026-01-05", 3, country_cd="missing since"),
    ]
    snapshot_df = snapshots.get_latest_snapshot(table(spark, "region_prices", rows))
    assert row_multiset(snapshot_df, "product_no") == Counter([1, 2])


def test_price_drops_rank_by_percentage_then_product_with_unparseable_last(spark):
    drop_pct_by_product = {1: "5", 2: "9", 3: " 9 ", 4: "-", 5: "1"}
    rows = [
        region_price(
            "2026-01-06", n, direction_tp="0", direction_pct=drop_pct, item_nm=str(n)
        )
        for n, drop_pct in drop_pct_by_product.items()
    ]
    rows.append(region_price("2026-01-06", 6, direction_tp="2", direction_pct="99"))
    snapshot_df = snapshots.get_latest_snapshot(table(spark, "region_prices", rows))
    assert values(
        snapshots.top_price_drops(snapshot_df).sort("ranking"), "item_nm"
    ) == ["2", "3", "1"]
    assert values(snapshots.rank_moves(snapshot_df).sort("ranking"), "product_no") == [
        2,
        3,
        1,
        5,
        4,
    ]
    assert snapshots.top_price_rises(snapshot_df).isEmpty()


def test_season_uses_snapshot_date_instead_of_stale_survey_date(spark):
    stale_rows = [
        region_price("2026-01-02", product_no, res_dt=day("2025-12-30"))
        for product_no in (1, 2)
    ]
    seasons = [
        {"product_no": 1, "month": 1, "season": "겨울"},
        {"product_no": 2, "month": 12, "season": "겨울"},
    ]
    in_season_df = snapshots.in_season_products(
        snapshots.get_latest_snapshot(table(spark, "region_prices", stale_rows)),
        table(spark, "region_coords", []),
        table(spark, "product_seasons", seasons),
    )
    assert values(in_season_df, "product_no", "present_month", "latitude") == [
        (1, 1, None)
    ]


def test_refresh_fully_overwrites_existing_marts(lake):
    for date in ("2025-12-31", "2026-01-06"):
        store(lake, "market_prices", [shelf_price(date, 100)])
        store(lake, "region_prices", [region_price(date, 1, direction_tp="1")])
        report = {mart: metrics for mart, *metrics in values(refresh_marts(lake))}
    assert report.keys() == MARTS.keys()
    assert report["mart_top_price_rises"] == report["mart_channel_daily"] == [1, 0]
    assert report["mart_top_price_drops"] == [0, 1]
    partition_dirs = {
        str(path.relative_to(lake.root)) for path in Path(lake.root).glob("gold/*/*=*")
    }
    assert partition_dirs == {
        "gold/latest_prices/dt=20260106",
        "gold/channel_daily/year=2026",
        "gold/region_daily/year=2026",
    }
    assert all(values(lake.read("mart_region_daily"), "created_at"))


def test_builds_marts_despite_stale_catalog_metadata(spark, lake):
    store(lake, "market_prices", [shelf_price("2026-01-05", 100)])
    lake.register("outdated", ("market_prices",))
    store(lake, "market_prices", [shelf_price("2026-01-06", 200)])
    build_marts(
        lake, ["mart_region_daily"], partial(read_registered, spark, "outdated")
    )
    assert values(lake.read("mart_region_daily"), "avg_price") == [200]


def test_mart_checks_detect_injected_violations(spark, lake):
    store(
        lake,
        "mart_top_price_drops",
        [{"ranking": 1}, {"ranking": 1}, {"country_cd": "1"}],
    )
    month_mismatch_row = {"latitude": 1.0, "present_month": 1, "season_month": 2}
    store(lake, "mart_in_season_products", [month_mismatch_row, {"present_month": 1}])
    checks = mart_checks(
        lake, table(spark, "region_prices", [region_price("2026-01-06", 1)])
    )
    failed_checks_df = count_violations(checks).filter("NOT passed").drop("passed")
    assert sorted(values(failed_checks_df)) == [
        ("mart_in_season_products", "months_equal", 1),
        ("mart_in_season_products", "not_null_latitude", 1),
        ("mart_in_season_products", "not_null_longitude", 2),
        ("mart_latest_prices", "row_count_matches", 1),
        ("mart_top_price_drops", "not_null_country_cd", 2),
        ("mart_top_price_drops", "not_null_ranking", 1),
        ("mart_top_price_drops", "unique_ranking", 1),
        ("mart_top_price_rises", "not_empty", 1),
    ]
    assert values(checks["mart_top_price_drops"]["unique_ranking"]) == [(None, 1, 2)]


def test_update_overwrites_or_clears_only_loaded_month_partitions(spark, lake):
    dates = ("2025-11-03", "2025-12-01", "2026-01-05", "2026-01-06")
    store(lake, "market_prices", [shelf_price(date, 100) for date in dates])
    build_marts(lake, ["mart_region_daily"])
    november_dir = Path(lake.table("mart_region_daily").path, "year=2025", "month=11")
    original_files = set(november_dir.iterdir())

    updated_rows = [shelf_price("2025-12-01", None), shelf_price("2026-01-06", 300)]
    lake.table("market_prices").replace_partitions(
        table(spark, "market_prices", updated_rows)
    )
    update_daily_mart(lake, "mart_region_daily", [20251201, 20260106])
    assert sorted(values(lake.read("mart_region_daily"), "res_dt", "avg_price")) == [
        (day("2025-11-03"), 100),
        (day("2026-01-05"), 100),
        (day("2026-01-06"), 300),
    ]
    assert set(november_dir.iterdir()) == original_files
