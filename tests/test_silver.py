"""Silver-layer feed cleaning tests. All documents, including malformed ones, are synthetic."""

from collections import Counter

import pytest

from pricelake.schemas import PRODUCT_DIM
from pricelake.silver.category import load_category_days
from pricelake.silver.eco import load_eco_days
from pricelake.silver.market import Misdated, load_market_days
from pricelake.silver.products import prepare_products, read_products_csv
from pricelake.silver.region import load_latest_snapshot
from pricelake.sources.documents import DocumentTable, NoRawDayError
from tests.builders import (
    row_multiset,
    category_key,
    day,
    dimensions,
    document,
    items_body,
    market_element,
    market_key,
    region_element,
    region_key,
    shelf_price,
    table,
    values,
)
from tests.comparison import assert_same_rows


def source(spark, documents: dict) -> DocumentTable:
    rows = [document(key, payload) for key, payload in documents.items()]
    return DocumentTable(table(spark, "raw_documents", rows))


def load_category(lake, documents: dict, days=None):
    dims = dimensions(lake.spark)
    lookup_dfs = dims["code_names"], dims["region_names"]
    return load_category_days(lake, source(lake.spark, documents), *lookup_dfs, days)


def test_category_load_resolves_names_trims_text_and_counts_unpriced_items(lake):
    item = {"item_name": "\xa0cabbage ", "dpr1": "4,500", "dpr2": "-"}
    documents = {
        category_key("2026-01-09"): items_body(
            [item, {"dpr1": "1 000"}, {}, "no object"]
        ),
        category_key("2026-01-09", "all"): items_body(item),
        "raw/api-1/dt=2026-01-09/country=9/data.json": items_body([item]),
        category_key("2026-01-10"): {"data": ["001"]},
        category_key("2026-01-11"): '{"data": {"item": [',
    }
    assert load_category(lake, documents) == ([20260109], 2)
    prices_df = lake.read("category_prices")
    assert set(values(prices_df, "item_nm", "kind_nm", "base_pr", "prev_1d_pr")) == {
        ("cabbage", "", 4500, None)
    }
    assert row_multiset(
        prices_df, "category_cd", "category_nm", "country_nm"
    ) == Counter(
        [("200", "greens", "North"), ("200", "greens", "전국"), ("", "미분류", "기타")]
    )


def test_category_day_without_prices_preserves_existing_rows(lake):
    key = category_key("2026-01-09")
    load_category(lake, {key: items_body([{"dpr1": "1"}])})
    assert load_category(lake, {key: items_body([{"dpr1": "-"}] * 3)}) == ([], 3)
    assert load_category(lake, {key: {"data": ["001"]}}) == ([], 0)
    assert load_category(lake, {}) == ([], 0)
    assert values(lake.read("category_prices"), "base_pr") == [1]


def test_loads_only_requested_days(lake):
    documents = {
        category_key(f"2026-01-0{n}"): items_body([{"dpr1": n}]) for n in (1, 2, 3)
    }
    assert load_category(lake, documents, day("2026-01-02")).days == [20260102]
    requested_days = [20260102, day("2026-01-03")]
    assert load_category(lake, documents, requested_days).days == [20260102, 20260103]
    assert row_multiset(lake.read("category_prices"), "base_pr") == Counter([2, 3])


def test_market_prices_are_partitioned_by_survey_date_and_preserve_nulls(spark, lake):
    elements = [
        market_element("1/9", "1 000", countyname=None),
        market_element("12/31", "2", yyyy=None),
        market_element("2/30", "-"),
        market_element("1/9", "4", countyname="평균"),
        market_element("1/9", "5", countyname="평년"),
    ]
    documents = {
        market_key("2026-01-09"): elements,
        "raw/api-17/dt=2026-01-09/country=9/resent.json": [market_element("1/9", 6)],
        market_key("2026-01-08"): market_element("1/8", "7"),
    }
    dims = dimensions(spark)
    lookup_dfs = dims["region_names"], dims["product_dim"]
    assert load_market_days(lake, source(spark, documents), *lookup_dfs) == [
        20251231,
        20260109,
    ]
    prices_df = lake.read("market_prices")
    assert row_multiset(
        prices_df, "price", "res_dt", "dt", "item_nm", "country_nm"
    ) == Counter(
        [
            (1000, day("2026-01-09"), 20260109, "cabbage", "North"),
            (2, day("2025-12-31"), 20251231, "cabbage", "North"),
            (None, None, 20260109, "cabbage", "North"),
            (6, day("2026-01-09"), 20260109, None, "기타"),
        ]
    )


@pytest.mark.parametrize(
    ("misdated", "day_before", "set_aside"),
    [
        (Misdated.ADD, [2, 2], []),
        (Misdated.SET_ASIDE, [2], [2]),
        (Misdated.REPLACE, [2], []),
    ],
)
def test_date_mismatch_overwrites_history_only_with_replace_policy(
    spark, lake, caplog, misdated, day_before, set_aside
):
    def load_prices(*elements: dict) -> dict[int, list]:
        documents = source(spark, {market_key("2026-01-09"): list(elements)})
        dims = dimensions(spark)
        lookup_dfs = dims["region_names"], dims["product_dim"]
        load_market_days(lake, documents, *lookup_dfs, day("2026-01-09"), misdated)
        rows = values(lake.read("market_prices"), "dt", "price")
        return {
            dt: sorted(price for row_dt, price in rows if row_dt == dt)
            for dt in (20260108, 20260109)
        }

    history = [shelf_price("2026-01-08", 2), shelf_price("2026-01-09", 5)]
    lake.table("market_prices").overwrite(table(spark, "market_prices", history))
    same_day_item = market_element("1/9", "7")
    prior_day_item = market_element("1/8", "2")
    for _ in range(2):
        assert load_prices(same_day_item, prior_day_item) == {
            20260108: day_before,
            20260109: [7],
        }
        assert values(lake.read("set_aside_prices"), "price") == set_aside
    assert ("replaced the days [20260108]" in caplog.text) == (
        misdated == Misdated.REPLACE
    )
    assert load_prices(same_day_item) == {20260108: [2], 20260109: [7]}
    assert lake.read("set_aside_prices").isEmpty()


def test_eco_load_preserves_raw_text_and_filters_to_requested_day(spark, lake):
    items = [
        {"itemname": " leek ", "price": "4 500"},
        {"marketname": "A-조합", "price": "-"},
    ]
    items += [None, 7]
    key_template = "raw/api-13/dt={}/product_cls=01/country=all/category={}/data.json"
    documents = {
        key_template.format("2026-01-06", "200"): {"data": {"item": items}},
        key_template.format(
            "2026-01-06", "900"
        ): '{"data": {"item": {"price": "1", "price": "2"}}}',
        key_template.format("2025-12-30", "200"): {"data": {"item": items}},
        key_template.format("20260106", "200"): {"data": {"item": items}},
    }
    for _ in range(2):
        code_names_df = dimensions(spark)["code_names"]
        loaded_days = load_eco_days(
            lake, source(spark, documents), code_names_df, 20260106
        )
    assert loaded_days == [20260106]
    assert row_multiset(
        lake.read("eco_prices"), "category_nm", "item_nm", "market_nm", "price"
    ) == Counter(
        [
            ("greens", " leek ", None, 4500),
            ("greens", None, "A-조합", None),
            ("미분류", None, None, 2),
        ]
    )


def test_latest_snapshot_writes_each_branch_to_single_partition(spark, lake):
    elements = [
        region_element("2026-01-09", ["1", "0"]),
        region_element("2025-12-01", [], productno=3021),
        region_element([], "3", category_code="500"),
        region_element("2026-01-20", "4", category_code="700"),
        region_element("2026-01-20", "5", product_cls_code="02"),
    ]
    documents = {
        region_key(20260110): {"price": elements},
        region_key(20260108): {
            "price": [region_element("2026-01-08", "6", category_code="800")]
        },
    }
    dt_by_branch = load_latest_snapshot(
        lake, source(spark, documents), dimensions(spark)["product_dim"]
    )
    assert dt_by_branch == {"main": 20260109, "livestock": 20260110}
    columns = ("base_pr", "item_cd", "kind_cd", "dt")
    assert row_multiset(lake.read("region_prices"), *columns) == Counter(
        [(1, "211", "06", 20260109), (None, "616", "01", 20260109)]
    )
    assert values(lake.read("livestock_prices"), *columns) == [
        (3, None, None, 20260110)
    ]
    assert not lake.table("grocery_prices").exists()


def test_region_load_fails_without_raw_partition(spark, lake):
    with pytest.raises(NoRawDayError, match="api-10"):
        load_latest_snapshot(lake, lake.raw, dimensions(spark)["product_dim"])


def test_product_dimension_is_zero_padded_and_patched_only_where_needed(
    spark, tmp_path
):
    path = tmp_path / "products.csv"
    path.write_text(",".join(PRODUCT_DIM.names) + "\n7,1,,,0200,,5,,6,,123,\n")
    patches = [
        {"product_no": 7, "item_cd": "ignored"},
        {"product_no": 8, "kind_cd": "2"},
    ]
    products_df = read_products_csv(spark, str(path), patches)
    columns = (
        "product_no",
        "product_cls_cd",
        "category_cd",
        "item_cd",
        "kind_cd",
        "rank_cd",
    )
    assert sorted(values(products_df, *columns)) == [
        (7, "01", "0200", "5", "06", "123"),
        (8, None, None, None, "02", None),
    ]
    assert_same_rows(prepare_products(products_df, patches), products_df)
