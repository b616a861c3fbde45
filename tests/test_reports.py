"""Tests for report aggregation, sorting and filtering."""

from collections import Counter

import pytest

from pricelake.gold import snapshots, statistics
from pricelake.reports import channels, eco, movers, regions
from tests.builders import (
    row_multiset,
    day,
    date_columns,
    region_price,
    shelf_price,
    table,
    values,
)

MONDAY, TUESDAY = "2026-01-05", "2026-01-06"
CHAIN_MARKET_NAME = "Big-유통"


@pytest.fixture
def channel_daily(spark):
    rows = [
        shelf_price(MONDAY, 100, market_nm=CHAIN_MARKET_NAME),
        shelf_price(MONDAY, 200, market_nm=CHAIN_MARKET_NAME),
        shelf_price(TUESDAY, 300, market_nm=CHAIN_MARKET_NAME),
        shelf_price(MONDAY, 250),
        shelf_price(
            MONDAY,
            900,
            item_nm="pear",
            category_nm="fruit",
            market_nm=CHAIN_MARKET_NAME,
        ),
        shelf_price(MONDAY, 700, item_nm="pear", category_nm="fruit"),
        shelf_price(TUESDAY, 10.4, item_nm="leek", market_nm=CHAIN_MARKET_NAME),
        shelf_price(TUESDAY, 10.6, item_nm="leek"),
        shelf_price(MONDAY, 5, item_nm="sold in one channel"),
    ]
    return statistics.channel_daily_stats(table(spark, "market_prices", rows))


def test_channel_comparison_averages_daily_means_and_sorts_by_largest_gap(
    channel_daily,
):
    assert values(channels.compare_channels(channel_daily).drop("kind_nm")) == [
        ("pear", 900, 700, 200, 1, 1),
        ("cabbage", 225, 250, -25, 3, 1),
        ("leek", 10.4, 10.6, -0.2, 1, 1),
    ]


@pytest.mark.parametrize(
    ("filters", "items"),
    [
        ({"day": "", "category": "전체", "limit": 0}, ["pear", "cabbage", "leek"]),
        ({"day": MONDAY}, ["pear", "cabbage"]),
        ({"day": day(TUESDAY)}, ["leek"]),
        ({"category": "fruit"}, ["pear"]),
        ({"limit": 2}, ["pear", "cabbage"]),
    ],
)
def test_channel_comparison_applies_optional_filters(channel_daily, filters, items):
    assert (
        values(channels.compare_channels(channel_daily, **filters), "item_nm") == items
    )


def test_top_savings_exclude_gaps_below_half_a_won(channel_daily):
    gaps = channels.compute_channel_gaps(channel_daily)
    assert row_multiset(
        channels.get_top_savings_by_channel(gaps),
        "cheaper_channel",
        "item_nm",
        "saving",
    ) == Counter([("유통", "cabbage", 25), ("전통", "pear", 200)])
    assert values(channels.summarize_channels(gaps)) == [
        (3, 1135 / 3, 961 / 3, 175 / 3)
    ]


def region_daily(spark, prices: dict[str, dict[str, float]]):
    rows = [
        shelf_price(MONDAY, price, item_nm=item, country_nm=region, market_nm=None)
        for item, price_by_region in prices.items()
        for region, price in price_by_region.items()
    ]
    return statistics.region_daily_stats(table(spark, "market_prices", rows))


def test_region_comparison_includes_products_priced_in_any_two_regions(spark):
    daily = region_daily(
        spark,
        {"both": {"A": 1, "C": 2}, "elsewhere": {"C": 3, "D": 4}, "local": {"A": 5}},
    )
    comparison = regions.compare_regions(daily, ["A", "B"])
    assert sorted(values(comparison, "item_nm", "A_avg_price", "B_avg_price")) == [
        ("both", 1, None),
        ("elsewhere", None, None),
    ]
    assert set(values(daily, "record_count", "market_count")) == {(1, 0)}


def test_colour_scale_includes_regions_without_coordinates(spark):
    prices = {
        "varied": {"A": 100, "B": 133, "C": 167, "nowhere": 200},
        "free": {"A": 0, "B": 0},
    }
    coords = [
        {"country_nm": name, "latitude": 1.0, "longitude": 2.0} for name in "AABC"
    ]
    markers = regions.build_price_markers(
        regions.stats_by_region(region_daily(spark, prices)),
        table(spark, "region_coords", coords),
    )
    assert sorted(values(markers, "avg_price", "band", "radius")) == [
        (0, "green", 12),
        (0, "green", 12),
        (100, "green", 19.5),
        (133, "orange", 21.975),
        (167, "red", 24.525),
    ]


def test_lists_movers_for_one_or_all_regions(spark):
    rows = [
        region_price(
            TUESDAY, 1, direction_tp=direction, country_cd=code, country_nm=name
        )
        for direction, code, name in [
            ("0", "1", "B"),
            ("0", "2", None),
            ("1", "3", "A"),
        ]
    ]
    snapshot = snapshots.get_latest_snapshot(table(spark, "region_prices", rows))
    drops = snapshots.top_price_drops(snapshot)
    rises = snapshots.top_price_rises(snapshot)

    def get_region_codes(region) -> list[str]:
        return sorted(
            values(movers.get_region_movers(drops, rises, region), "country_cd")
        )

    assert sorted(values(movers.list_regions(drops))) == [(1, "B"), (2, None)]
    assert get_region_codes(movers.default_region(drops)) == ["1"]
    assert get_region_codes("A") == ["3"]
    assert get_region_codes("") == ["1", "2", "3"]


def test_eco_prices_include_late_rows_and_compute_spread_across_all_outlets(spark):
    def make_quote(
        item: str, market: str, price: float | None, date: str = MONDAY, **columns
    ) -> dict:
        identifiers = {"item_cd": item, "item_nm": item, "market_nm": market}
        return {**date_columns(date), **identifiers, "price": price, **columns}

    rows = [
        make_quote("kale", "a-조합", 90),
        make_quote("kale", "b-조합", 90),
        make_quote("kale", "c-조합", 120, month=2),
        make_quote("kale", "stall", 160),
        make_quote("rice", "a-온라인", 50),
        make_quote("rice", "a-조합", None, TUESDAY),
    ]
    latest_stats = eco.newest_eco_stats(
        statistics.compute_eco_price_stats(table(spark, "eco_prices", rows))
    )
    prices = eco.compute_outlet_prices(latest_stats)
    pivot = eco.pivot_outlets(prices, {"조합": "coop"}).drop("res_dt", "item_cd")
    assert sorted(values(pivot)) == [("kale", 100, 60), ("rice", None, 0)]
    ranked_outlets = eco.rank_outlets_by_price(prices, k=1)
    assert sorted(values(ranked_outlets, "position", "market_category")) == [
        (1, "조합"),
        (2, "stall"),
    ]
