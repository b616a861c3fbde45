"""Tests that data quality audits detect injected faults. All rows are synthetic."""

from pricelake.ingest import planning
from pricelake.quality import collection, documents, tables
from pricelake.silver.market import clean_market_prices
from pricelake.sources.documents import DocumentTable, exported_documents
from pricelake.sources.parquet import read_tables
from tests.builders import (
    day,
    dimensions,
    document,
    items_body,
    market_key,
    region_price,
    response,
    shelf_price,
    table,
    values,
)


def test_counts_missing_values_and_finds_affected_rows(spark):
    rows = [shelf_price("2026-01-05", None), shelf_price("2026-01-05", 1, market_nm="")]
    prices = table(spark, "market_prices", rows)
    counts = tables.count_missing_values({"market_prices": prices})
    assert values(counts) == [("market_prices", 20260105, "price", 1, 2)]
    assert values(
        tables.find_rows_with_missing_values("market_prices", prices), "market_nm"
    ) == ["Square"]


def test_price_revisions_cover_only_overlapping_dates(spark):
    def make_prices(unmatched_date: str, **prices):
        rows = [
            shelf_price("2026-01-05", price, market_nm=name)
            for name, price in prices.items()
        ]
        return table(
            spark, "market_prices", [*rows, *rows, shelf_price(unmatched_date, 1)]
        )

    stored = make_prices("2026-01-04", same=1, blank=None, filled=None, gone=4)
    incoming = make_prices("2026-01-06", same=1, blank=None, filled=3, opened=None)
    revisions = tables.find_price_revisions(stored, incoming)
    assert sorted(
        values(revisions, "market_nm", "change_type", "old_price", "new_price")
    ) == [
        ("filled", "changed", None, 3),
        ("gone", "removed", 4, None),
        ("opened", "added", None, None),
    ]


def test_consecutive_missing_dates_are_merged_into_ranges(spark):
    payloads = {
        "2026-01-02": "[1]",
        "2026-01-03": "[]",
        "2026-01-04": "[1",
        "2026-01-06": "[1]",
    }
    stored = [document(market_key(date), payload) for date, payload in payloads.items()]
    dims = dimensions(spark)
    missing_ranges = documents.find_missing_market_ranges(
        DocumentTable(table(spark, "raw_documents", stored)),
        *(
            dims["product_tree"],
            dims["region_names"],
            day("2026-01-01"),
            day("2026-01-06"),
        ),
        cities=["North"],
    )
    assert sorted(values(missing_ranges, "start_day", "end_day", "day_count")) == [
        (day("2026-01-01"), day("2026-01-01"), 1),
        (day("2026-01-03"), day("2026-01-05"), 3),
    ]


def test_load_counts_reconcile_with_silver_row_count(spark, data_root):
    export = str(data_root / "sf0.01")
    source = exported_documents(spark, export)
    region_names, product_dim = read_tables(
        spark, export, "region_names", "product_dim"
    )
    cleaned = clean_market_prices(source.scan("api-17"), region_names, product_dim)
    load_counts = documents.reconcile_market_load_counts(source, product_dim)
    assert sum(values(load_counts, "silver_count")) == cleaned.count()


def test_unanswered_requests_include_reason(spark):
    rows = [
        response(1, "api-17", items_body([])),
        response(2, "api-17", None, http_status=500),
        response(3, "api-10", None, http_status=500, request={"country_cd": "1"}),
        response(4, "api-10", {"price": []}, request={"country_cd": "1"}),
        response(5, "api-1", items_body([]), request={"category_cd": "200"}),
    ]
    responses = table(spark, "feed_responses", rows)
    dims = dimensions(spark)
    targets = planning.build_request_targets(
        dims["code_names"], dims["region_names"], dims["product_tree"], ["North"]
    )
    plan = planning.build_request_grid(planning.build_feed_schedule(responses), targets)
    unanswered = collection.get_unanswered_requests(plan, responses)
    assert sorted(values(unanswered, "feed", "country_cd", "reason")) == [
        ("api-1", "1", "not_asked"),
        ("api-10", "1", "missing_data"),
    ]


def test_snapshot_gaps_exclude_dates_before_region_first_appears(spark):
    days_by_region = {"steady": (1, 2, 5, 6), "late": (5, 6), "patchy": (1, 5)}
    rows = [
        region_price(f"2026-01-0{n}", 1, country_cd=code)
        for code, days in days_by_region.items()
        for n in days
    ]
    gaps = collection.get_snapshot_gaps(table(spark, "region_prices", rows))
    assert sorted(values(gaps)) == [
        (20260102, "patchy", 20260101),
        (20260106, "patchy", 20260105),
    ]
