"""Tests for reports and audits on small synthetic exports with hand-computed expected results."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pricelake.cli import find_queries
from tests.builders import (
    CABBAGE_CODES,
    timestamp_at,
    row_multiset,
    day,
    document,
    date_columns,
    market_element,
    market_key,
    region_element,
    region_key,
    region_price,
    response,
    shelf_price,
    table,
)

MONDAY, TUESDAY = "2026-01-05", "2026-01-06"
CHAIN_MARKET = {"market_nm": "Big-유통"}
SOUTH_REGION = {"country_cd": "2", "country_nm": "South"}
CODES = tuple(CABBAGE_CODES.values())


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes tables to Parquet, runs a query, and returns a row multiset."""

    def run_query(query_name: str, **tables: list[dict]) -> Counter:
        for table_name, rows in tables.items():
            arrow_table = table(spark, table_name, rows).toArrow()
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return row_multiset(find_queries()[query_name](spark, str(tmp_path)))

    return run_query


def eco_price(
    date: str, price: float | None, market: str | None = "A-조합", **overrides
) -> dict:
    product = {**CABBAGE_CODES, "item_nm": "cabbage", "product_cls_unit": "1kg"}
    return {
        **date_columns(date),
        **product,
        "market_nm": market,
        "price": price,
        **overrides,
    }


def test_channel_stats_average_daily_means(run):
    prices = [
        *[shelf_price(MONDAY, price) for price in (100, 100, 400, None)],
        shelf_price(TUESDAY, 50),
        shelf_price(MONDAY, 7, market_nm=None),
        shelf_price(MONDAY, 9, item_nm=None, **CHAIN_MARKET),
        shelf_price(MONDAY, 8, item_nm=None, market_nm="Big-유통점"),
    ]
    assert run("channel_stats", market_prices=prices) == Counter(
        [
            ("cabbage", None, "전통", 125, 50, 400, 4),
            (None, None, "유통", 9, 9, 9, 1),
            (None, None, "전통", 8, 8, 8, 1),
        ]
    )


def test_channel_comparison_ranks_all_rows_without_limit(spark, data_root):
    export = str(data_root / "sf0.001")
    query = find_queries()["channel_comparison_for_day"]
    unlimited_df, limited_df = (
        query(spark, export, "", "전체", limit) for limit in (0, 1000)
    )
    assert (
        unlimited_df.dtypes == limited_df.dtypes
        and unlimited_df.collect() == limited_df.collect() != []
    )


def test_matched_gap_requires_both_channels_and_counts_ties_for_neither(run):
    prices = [
        *[shelf_price(MONDAY, price, **CHAIN_MARKET) for price in (600, 600, 1200, 0)],
        shelf_price(MONDAY, 100),
        *[shelf_price(TUESDAY, 100, **market) for market in ({}, CHAIN_MARKET)],
        shelf_price(MONDAY, 100, **SOUTH_REGION, **CHAIN_MARKET),
        shelf_price(MONDAY, 800, **SOUTH_REGION),
        shelf_price(TUESDAY, 5, **SOUTH_REGION),
        *[
            shelf_price(MONDAY, 5, product_no=None, **market)
            for market in ({}, CHAIN_MARKET)
        ],
    ]
    ((*counts, ratio),) = run("matched_channel_gap", market_prices=prices)
    assert counts == [1, 3, 2, 1, 1] and ratio == pytest.approx(1)


def test_bargain_prices_cover_all_regions_and_round_to_whole_won(run):
    prices = [
        shelf_price(MONDAY, 100, **CHAIN_MARKET),
        shelf_price(MONDAY, 105),
        shelf_price(MONDAY, 7.5, market_nm=None, **SOUTH_REGION),
        shelf_price(MONDAY, 50, item_nm="leek", **CHAIN_MARKET),
        shelf_price(MONDAY, 55, item_nm="leek", country_nm=None),
        *[
            shelf_price(MONDAY, 9, item_nm="level", **market)
            for market in ({}, CHAIN_MARKET)
        ],
    ]
    assert run("bargain_region_prices", market_prices=prices) == Counter(
        [
            ("유통", 1, "cabbage", None, "North", 102, 100, 105),
            ("유통", 1, "cabbage", None, "South", 8, 8, 8),
            ("유통", 2, "leek", None, "North", 50, 50, 50),
        ]
    )


def test_seasonal_bargains_use_latest_snapshot_and_break_ties_by_region_code(run):
    prices = [
        *[region_price(TUESDAY, 1, base_pr=100, prev_1y_pr=50, country_cd="9")] * 2,
        region_price(TUESDAY, 1, base_pr=100, prev_1y_pr=200, country_cd="10"),
        region_price(TUESDAY, 1, base_pr=500, prev_1y_pr=0),
        region_price(TUESDAY, 1, base_pr=0),
        region_price(TUESDAY, 1, base_pr=1, country_cd=None),
        region_price(MONDAY, 1, base_pr=1),
        *[region_price(TUESDAY, product_no, base_pr=7) for product_no in (2, 3, 4)],
    ]
    season_months = [
        (1, 1, "겨울"),
        (1, 1, "겨울"),
        (2, 1, "겨울"),
        (3, 2, "겨울"),
        (4, 1, None),
    ]
    seasons = [
        {"product_no": product_no, "month": month, "season": season}
        for product_no, month, season in season_months
    ]
    assert run(
        "seasonal_bargains", region_prices=prices, product_seasons=seasons
    ) == Counter([(1, 3, 200, 100, "10", 1.0), (2, 1, 7, 7, "1", None)])


def test_eco_premium_requires_matching_unit_and_date(run):
    eco_prices = [eco_price(TUESDAY, price) for price in (200, 200, 500, 0)]
    eco_prices += [
        eco_price(TUESDAY, 9, product_cls_unit=unit) for unit in ("100g", None)
    ]
    market_prices = [
        shelf_price(date, 150, product_cls_unit="1kg") for date in (MONDAY, TUESDAY)
    ]
    market_prices.append(shelf_price(TUESDAY, 1))
    assert run(
        "eco_price_premium", eco_prices=eco_prices, market_prices=market_prices
    ) == Counter([(day(TUESDAY), "211", "06", "1kg", 300, 150, 3, 1, 2.0)])


def test_eco_summary_uses_latest_date_with_non_null_price(run):
    prices = [
        *[
            eco_price(MONDAY, 100),
            eco_price(MONDAY, 100),
            eco_price(MONDAY, 400, "B- 조합 -x"),
        ],
        eco_price(MONDAY, 600, None, item_nm=None),
        eco_price(TUESDAY, None),
        eco_price("2025-12-30", 1),
    ]
    assert run("eco_summary", eco_prices=prices) == Counter([(day(MONDAY), 2, 1, 400)])
    assert run("eco_summary", eco_prices=[]) == Counter([(None, 0, 0, None)])


def test_item_counts_return_first_100_groups_for_december(run):
    december = date_columns("2025-12-01")
    item_names = [None, "b", "a", "a", *(f"B{i:02}" for i in range(99))]
    prices = [december | {"item_nm": name} for name in item_names] + [
        date_columns("2025-11-30")
    ]
    counts = {
        row[4]: row[5] for row in run("mart_item_record_counts", category_prices=prices)
    }
    assert counts == dict.fromkeys(item_names[4:], 1) | {"a": 2}


def test_top_movers_history_ranks_within_each_snapshot(run):
    price_changes = [(4, "n/a"), (2, " 5 "), (2, " 5 "), (1, "5e0"), (3, "4")]
    prices = [
        region_price(MONDAY, product_no, direction_tp="0", direction_pct=pct)
        for product_no, pct in price_changes
    ]
    prices += [
        region_price(
            TUESDAY, 4, direction_tp="1", direction_pct="nan", country_cd=None
        ),
        region_price(TUESDAY, 5, direction_tp="2", direction_pct="9"),
    ]
    assert run("top_movers_history", region_prices=prices) == Counter(
        [
            *[
                (20260105, "1", "drop", rank, product_no, None, 5)
                for rank, product_no in enumerate([1, 2, 2], 1)
            ],
            (20260106, None, "rise", 1, 4, None, None),
        ]
    )


def test_weekly_rollup_spans_year_boundary_and_separates_null_codes_from_subtotals(run):
    prices = [
        *[shelf_price("2025-12-29", 100)] * 2,
        shelf_price("2026-01-04", 400, kind_cd=None, country_cd=None),
        shelf_price("2026-01-04", None, **SOUTH_REGION),
        shelf_price(MONDAY, 9, res_dt=None),
    ]
    week_start = day("2025-12-29")
    totals = (3, 200, 100, 400, 1)
    assert run("weekly_price_rollup", market_prices=prices) == Counter(
        [
            (week_start, "kind", "200", "211", "06", 2, 100, 100, 100, 1),
            (week_start, "kind", "200", "211", None, 1, 400, 400, 400, 0),
            (week_start, "item", "200", "211", None, *totals),
            (week_start, "category", "200", None, None, *totals),
            (week_start, "total", None, None, None, *totals),
        ]
    )


def test_duplicate_quote_audit_distinguishes_duplicates_from_conflicts(run):
    prices = [
        *[shelf_price(MONDAY, price) for price in (100, 100, 300, None)],
        *[shelf_price(MONDAY, None, market_nm=None)] * 2,
        shelf_price(MONDAY, 100, market_nm="square"),
        shelf_price(TUESDAY, 100),
    ]
    assert run("find_duplicate_quotes", market_prices=prices) == Counter(
        [
            (day(MONDAY), "1", "Square", *CODES, 4, 2, 100, 300),
            (day(MONDAY), "1", None, *CODES, 2, 0, None, None),
        ]
    )


def test_dimension_key_check_reports_duplicates_and_ignores_null_keys(run):
    unpadded_product = CABBAGE_CODES | {"kind_cd": "6", "product_no": 2}
    assert run(
        "check_dimension_keys",
        product_dim=[
            CABBAGE_CODES | {"product_no": 1},
            unpadded_product,
            {"product_no": 1},
            {},
            {},
        ],
        product_seasons=[
            {"product_no": 1, "month": month} for month in (3, 3, 3, 4, None, None)
        ],
        region_coords=[{"country_cd": code} for code in ("1", "1", "01")],
    ) == Counter(
        [
            ("product_no", "1", 2),
            ("product_codes", "01|200|211|06|04", 2),
            ("season_month", "1|3", 3),
            ("region_code", "1", 2),
        ]
    )


def test_unlisted_products_include_unknown_and_null_codes(run):
    prices = [
        shelf_price(MONDAY, 1),
        *[shelf_price(MONDAY, 1, item_cd="999")] * 2,
        shelf_price(TUESDAY, None, item_cd="999", **SOUTH_REGION),
        shelf_price(MONDAY, 1, rank_cd=None, country_cd=None),
    ]
    products = [CABBAGE_CODES | {"kind_cd": "6"}] * 2 + [
        CABBAGE_CODES | {"rank_cd": None}
    ]
    assert run(
        "find_unlisted_products", market_prices=prices, product_dim=products
    ) == Counter(
        [
            ("01", "200", "999", "06", "04", 3, 2, 20260105, 20260106),
            ("01", "200", "211", "06", None, 1, 0, 20260105, 20260105),
        ]
    )


def test_price_direction_audit_reports_first_failed_check_per_row(run):
    published_changes = [
        ("0", "10.1"),
        *[("0", "10.2")] * 2,
        ("0", "10%"),
        ("1", "x"),
        (None, "10"),
    ]
    prices = [
        region_price(
            MONDAY,
            1,
            base_pr=90,
            prev_1d_pr=prev_price,
            direction_tp=direction,
            direction_pct=pct,
        )
        for direction, pct in published_changes
        for prev_price in (100, 0, None)
    ]
    expected_problems = [*[("0", 10.2, "percent")] * 2, ("0", None, "unreadable")]
    expected_problems += [("1", None, "direction"), (None, 10, "direction")]
    assert run("audit_price_directions", region_prices=prices) == Counter(
        (20260105, "1", 1, 90, 100, direction, "0", pct, 10, problem)
        for direction, pct, problem in expected_problems
    )


def test_reconciles_published_prices_with_regional_or_national_market_prices(run):
    region_price_pairs = [
        ("1", 100),
        ("1", 300),
        ("all", 400),
        ("2", 50),
        ("3", 50),
        (None, 1),
    ]
    category_prices = [
        date_columns(MONDAY) | CABBAGE_CODES | {"country_cd": code, "base_pr": price}
        for code, price in region_price_pairs
    ]
    region_price_pairs = [("1", 100), ("1", 100), ("1", None), (None, 600), ("2", 0)]
    market_prices = [
        shelf_price(MONDAY, price, country_cd=code)
        for code, price in region_price_pairs
    ] + [shelf_price(TUESDAY, 9)]
    expected = {
        "1": (200, 100, 2, 2.0),
        "all": (400, 200, 4, 2.0),
        "2": (50, 0, 1, None),
        "3": (50, None, 0, None),
    }
    actual = run(
        "reconcile_feed_prices",
        category_prices=category_prices,
        market_prices=market_prices,
    )
    assert actual == Counter(
        (day(MONDAY), region_code, *CODES, *metrics)
        for region_code, metrics in expected.items()
    )


def test_raw_store_inventory_counts_unexpected_and_malformed_files(run):
    documents = [
        document(market_key(MONDAY, "1"), '["배"]', 5),
        document(market_key(MONDAY, "2"), "", 1),
        document(market_key(MONDAY, "3"), "7", 2),
        document(market_key(MONDAY, "4"), '{"a":1,"a":2}', 2),
        document(market_key(MONDAY) + ".tmp", "[", 3),
        document("raw/api-17/data.JSON", "{}", 4),
    ]
    actual = run("raw_store_inventory", raw_documents=documents)
    assert {(*row[:6], row[6].timestamp(), row[7].timestamp()) for row in actual} == {
        (
            "api-17",
            MONDAY,
            5,
            22,
            1,
            2,
            timestamp_at(1).timestamp(),
            timestamp_at(5).timestamp(),
        ),
        (
            None,
            None,
            1,
            2,
            1,
            0,
            timestamp_at(4).timestamp(),
            timestamp_at(4).timestamp(),
        ),
    }


def test_price_text_audit_classifies_values_into_four_outcomes(run):
    raw_prices = [
        None,
        " - ",
        "\u3000",
        " 4,500 ",
        " 4,500 ",
        7,
        "4 500",
        "4500d",
        "nan",
        "５",
    ]
    documents = [
        document(
            market_key(MONDAY),
            [*(market_element("1/5", raw_price) for raw_price in raw_prices), 3],
        ),
        document(market_key(TUESDAY), {"price": "1"}),
        document(market_key("2026-02-30"), [{"price": "1"}]),
    ]
    outcomes = [
        ("missing", 3, None),
        ("clean", 3, 9007),
        ("spaced", 1, 4500),
        ("junk", 3, None),
    ]
    actual = run("audit_price_text", raw_documents=documents)
    assert actual == Counter((day(MONDAY), *outcome) for outcome in outcomes)


def test_region_pipeline_overwrites_one_snapshot_per_branch(run):
    elements = [
        *[region_element(TUESDAY, "100")] * 2,
        region_element(MONDAY, "50", productno="2"),
        region_element(MONDAY, "-", category_code="500", county_code=[]),
    ]
    feed_response = response(
        1, "api-10", json.dumps({"condition": [["2026-01-07"]], "price": elements})
    )
    stale_payload = {"price": [region_element("2026-01-02", "1")]}
    assert run(
        "region_feed_to_silver",
        feed_responses=[feed_response, feed_response],
        raw_documents=[
            document(region_key(raw_dt), stale_payload, 99)
            for raw_dt in (20260102, 20260107)
        ],
        product_dim=[CABBAGE_CODES | {"product_no": 1}],
        region_prices=[
            region_price(MONDAY, 1, base_pr=5),
            region_price(TUESDAY, 1, **SOUTH_REGION),
        ],
    ) == Counter(
        [
            ("main", 20260105, "1", 1, 0, 5),
            ("main", 20260106, "1", 3, 2, 250),
            ("livestock", 20260105, None, 1, 0, None),
        ]
    )
