"""End-to-end pipeline tests, from a mock provider to the marts, and CLI tests."""

import datetime
import json
import re
from pathlib import Path

import pytest

from pricelake import cli
from pricelake.gold.refresh import build_marts
from pricelake.ingest.fetching import Reply
from pricelake.plans import runs
from pricelake.reports.channels import compare_channels
from tests.builders import (
    day,
    document,
    items_body,
    market_element,
    market_key,
    shelf_price,
    table,
    values,
)

RUN_DATE = day("2026-01-13")


@pytest.fixture
def provider():
    """Mock the provider API. Market prices equal the day of the month, plus 100 at supermarkets."""

    def transport(request, _):
        params = request["request"]
        if request["feed"] == "api-10":
            codes = {"product_cls_code": "01", "category_code": "200", "productno": "1"}
            price = {
                **codes,
                "county_code": params["country_cd"],
                "direction": "0",
                "dpr1": "9",
            }
            return Reply(
                200, json.dumps({"condition": [["20260113"]], "price": [price]})
            )
        start, end = (
            datetime.date.fromisoformat(params[key]) for key in ("start_day", "end_day")
        )
        items = [
            {
                "yyyy": "2026",
                "regday": f"01/{n:02}",
                "marketname": name,
                "price": price,
                "dpr1": n,
            }
            for n in range(start.day, end.day + 1)
            for name, price in [("Square", n), ("Big-유통", n + 100)]
        ]
        condition = {
            "p_regday": params["start_day"],
            "p_product_cls_code": "01",
            "p_category_code": params["category_cd"],
            "p_country_code": params["country_cd"],
        }
        body = {"condition": [condition], "data": {"error_code": "000", "item": items}}
        return Reply(200, json.dumps(body))

    return transport


def test_failed_daily_run_recovers_on_rerun(spark, stocked, provider, monkeypatch):
    date_range = (day("2026-01-03"), day("2026-01-04"))
    runs.run_backfill(
        stocked, RUN_DATE, "api-17", date_range, provider, cities=["North"]
    )
    runs.fetch_day(stocked, RUN_DATE, provider, cities=["North"])

    def inject_failure(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(runs, "load_category_days", inject_failure)
        runs.run_day(spark, stocked.root, RUN_DATE)
    assert not stocked.table("mart_channel_daily").exists()

    for _ in range(2):
        counts = dict(
            values(
                runs.run_day(spark, stocked.root, RUN_DATE), "table_name", "row_count"
            )
        )
        assert len(counts) == 11
        assert [counts[name] for name in runs.LOADED_TABLES.values()] == [4, 4, 1]
    comparison_df = compare_channels(stocked.read("mart_channel_daily"))
    assert values(comparison_df) == [("cabbage", None, 103.5, 3.5, 100, 2, 2)]
    assert set(values(stocked.read("category_prices"), "dt")) == {20260112}
    assert values(stocked.read("mart_top_price_drops"), "base_pr") == [9]


def test_category_backfill_requests_each_day_separately(stocked, provider):
    date_range = (day("2026-01-02"), day("2026-01-04"))
    runs.run_backfill(
        stocked, RUN_DATE, "api-1", date_range, provider, cities=["North"]
    )
    assert set(values(stocked.read("category_prices"), "dt", "country_cd")) == {
        (dt, country)
        for dt in (20260102, 20260103, 20260104)
        for country in ("1", "all")
    }
    with pytest.raises(ValueError, match="newest prices"):
        runs.run_backfill(stocked, RUN_DATE, "api-10", date_range, provider)


def test_daily_run_registers_new_partitions_in_catalog(spark, stocked, provider):
    namespace = stocked.register()
    runs.fetch_day(stocked, RUN_DATE, provider, cities=["North"])
    assert spark.table(f"{namespace}.category_prices").isEmpty()
    runs.run_day(spark, stocked.root, RUN_DATE)
    for name, dt in [("category_prices", 20260112), ("region_prices", 20260113)]:
        assert values(
            spark.sql(f"SELECT DISTINCT dt FROM {namespace}.{name}"), "dt"
        ) == [dt]


def test_market_backfill_requests_all_regions_and_preserves_rows_on_failed_fetch(
    spark, stocked
):
    items = [
        market_element("01/02", 7),
        market_element("01/02", 7),
        market_element("01/09", 8),
    ]
    body = json.dumps(items_body(items))

    def transport(request, _):
        return (
            Reply(200, body) if request["request"]["country_cd"] == "2" else Reply(404)
        )

    regions = [{"country_cd": code, "country_nm": f"Village {code}"} for code in "123"]
    history = [
        shelf_price("2026-01-02", 100, country_cd=code) for code in ("1", "2", None)
    ]
    misdated_doc = document(market_key("2026-01-03"), [market_element("12/24", 5)])
    stocked.table("region_names").overwrite(table(spark, "region_names", regions))
    stocked.table("market_prices").overwrite(table(spark, "market_prices", history))
    stocked.raw.land("api-17", table(spark, "raw_documents", [misdated_doc]))
    for _ in range(2):
        date_range = day("2026-01-02"), day("2026-01-03")
        assert set(
            values(runs.run_market_backfill(spark, stocked.root, date_range, transport))
        ) == {
            ("1", 1, 0, 1, 1, 100),
            ("2", 1, 1, 0, 2, 14),
            ("3", 1, 0, 0, 0, None),
            (None, 0, 0, 0, 1, 100),
        }
    assert stocked.read("fetch_outcomes").count() == 3
    assert 7 in values(stocked.read("mart_region_daily"), "avg_price")


def test_weekly_eco_run_reports_same_counts_on_rerun(spark, stocked):
    def transport(request, _):
        grade = request["request"]["rank_cd"]
        codes = {"p_itemcategorycode": "200", "p_itemcode": "211", "p_kindcode": "06"}
        condition = {"p_regday": "2026-01-06", **codes, "p_productrankcode": grade}
        body = {
            "condition": [condition],
            "data": {"item": {"price": request["run_date"].day}},
        }
        return {
            "07": Reply(200, json.dumps(body)),
            "08": Reply(200, "{}"),
            "09": Reply(404),
        }[grade]

    tree = {
        "200": {
            "products": {
                "211": {"varieties": {"06": {"eco_codes": ["07", "08", "09"]}}}
            }
        }
    }
    tree_df = table(spark, "product_tree", [{"payload": json.dumps(tree)}])
    stocked.table("product_tree").overwrite(tree_df)
    for date, new_count, price in [
        ("2026-01-12", 1, 12),
        ("2026-01-19", 0, 19),
        ("2026-01-12", 1, 19),
    ]:
        report_df = runs.run_eco_week(spark, stocked.root, day(date), transport)
        assert values(report_df) == [
            (day(date), 3, 1, new_count, 1 - new_count, 1, 1, price, 1)
        ]


def test_filtered_report_reads_only_marts(spark, lake, tmp_path):
    rows = [
        shelf_price(date, price, category_nm=category, market_nm=market)
        for date in ("2026-01-05", "2026-01-06")
        for category in ("greens", "x")
        for market, price in [("Square", len(category)), ("Big-유통", int(date[-1]))]
    ]
    build_marts(lake, ["mart_channel_daily"], lambda name: table(spark, name, rows))
    output_path = str(tmp_path / "report")
    filters = ["--day", "2026-01-05", "--category", "greens"]
    cli.main(["report", lake.root, "channels", *filters, "--output", output_path])
    assert values(spark.read.parquet(output_path)) == [
        ("cabbage", None, 5, 6, -1, 1, 1)
    ]
    assert not lake.table("market_prices").exists()
    with pytest.raises(FileNotFoundError, match="mart_top_price_drops"):
        cli.main(["report", lake.root, "drops"])


def test_jobs_fail_on_missing_lake_or_dimension(lake):
    with pytest.raises(SystemExit, match="no lake"):
        cli.main(["refresh-gold", lake.root])
    with pytest.raises(FileNotFoundError, match="region_names"):
        runs.clean_feed(lake, "api-17")


def test_cli_builds_lake_from_export(lake, data_root, capsys):
    export_path = str(data_root / "sf0.001")
    cli.main(["adopt", lake.root, export_path, "api-17", "product_dim", "region_names"])
    cli.main(["clean", lake.root, "api-17", "2026-01-05", "2026-01-06"])
    cli.main(["refresh-gold", lake.root])
    assert "mart_channel_daily" in capsys.readouterr().out
    assert set(values(lake.read("market_prices"), "dt")) == {20260105, 20260106}
    assert not lake.read("mart_channel_daily").isEmpty()


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^- \*\*(\w+)\*\*", text, re.MULTILINE) == list(
        cli.find_queries()
    )


def test_cli_lists_and_runs_queries(spark, data_root, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.find_queries())
    output_path = str(tmp_path / "summary")
    cli.main(
        [
            "query",
            "channel_summary",
            str(data_root / "sf0.001"),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 1
