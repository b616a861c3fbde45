"""Tests for request planning, fetching, validation and landing, using synthetic responses."""

import json
from collections import Counter

import pytest
from pyspark.errors import PythonException

from pricelake.ingest import planning
from pricelake.ingest.fetching import (
    FetchPolicy,
    Reply,
    get_current_outcomes,
    fetch_and_store,
    fetch_requests,
)
from pricelake.ingest.landing import with_eco_object_key, land_responses, landing_audit
from pricelake.ingest.validation import validate_responses
from pricelake.lake import Lake
from pricelake.silver.market import shelf_quotes
from pricelake.sources.document_tree import DocumentTree
from tests.builders import (
    timestamp_at,
    row_multiset,
    category_echo,
    category_key,
    day,
    dimensions,
    document,
    items_body,
    market_element,
    market_key,
    region_key,
    response,
    table,
    values,
)

NO_BACKOFF_POLICY = FetchPolicy(first_wait_seconds=0)


def ingest_and_read_payloads(spark, lake, responses: list[dict]) -> dict[str, str]:
    land_responses(lake.raw, table(spark, "feed_responses", responses))
    return dict(values(lake.raw.read(responses[0]["feed"]), "object_key", "payload"))


def test_request_grid_uses_feed_specific_codes_and_dates(spark):
    dims = dimensions(spark)
    tree = {
        "200": {"products": {"211": {"varieties": {"06": {"eco_codes": ["07", "07"]}}}}}
    }
    eco_tree = table(
        spark, "product_tree", [{"file_name": "eco", "payload": json.dumps(tree)}]
    )
    targets = planning.build_request_targets(
        dims["code_names"],
        dims["region_names"],
        dims["product_tree"].union(eco_tree),
        ["North"],
    )
    sunday = day("2026-01-11")
    monday = day("2026-01-12")
    tuesday = day("2026-01-13")
    runs = table(
        spark, "feed_responses", [{"run_date": monday}, {"run_date": tuesday}] * 2
    )
    grid = planning.build_request_grid(planning.build_feed_schedule(runs), targets)
    assert row_multiset(
        grid.filter(grid.run_date == monday).drop("run_date")
    ) == Counter(
        [
            ("api-1", "1", "200", None, None, None, sunday, sunday),
            ("api-1", None, "200", None, None, None, sunday, sunday),
            ("api-10", "1", None, None, None, None, None, None),
            ("api-13", None, "200", "211", "06", "07", monday, monday),
            ("api-17", "1", "200", "211", "06", "04", sunday, monday),
        ]
    )
    assert "api-13" not in values(grid.filter(grid.run_date == tuesday), "feed")
    assert len(set(values(planning.grid_to_requests(grid), "request_id"))) == 9


def test_load_window_month_is_derived_from_lagged_date(spark):
    def make_backfill_run(start: str, end: str) -> dict:
        date_range = {"start_day": start, "end_day": end}
        return response(2, "api-1", None, run_mode="backfill", request=date_range)

    runs = [
        response(1, "api-17", None, run_date=day("2026-01-05")),
        make_backfill_run("2025-11-30", "2025-11-30"),
        make_backfill_run("2025-11-30", "2025-11-29"),
        make_backfill_run("2025-11-30", "2025-11-31"),
    ]
    windows = planning.compute_load_windows(table(spark, "feed_responses", runs))
    assert row_multiset(windows, "stage", "load_day", "month") == Counter(
        [
            ("fetch", day("2026-01-04"), 1),
            ("fetch", day("2026-01-05"), 1),
            ("clean", day("2025-12-26"), 12),
            ("fetch", day("2025-11-30"), 11),
            ("clean", day("2025-11-30"), 11),
        ]
    )


def test_retries_only_transient_failures(spark):
    mock_replies = {
        1: [
            Reply(429),
            Reply(503),
            Reply(200, '{"cut'),
            Reply(200, '{"error_code": "900"}'),
        ],
        2: [Reply(500), Reply(404), Reply(200, "{}")],
        3: [
            Reply(200, "[]"),
            Reply(200, '{"a": NaN}'),
            Reply(500),
            Reply(500),
            Reply(200, "{}"),
        ],
    }

    def transport(request, attempt):
        if request["feed"] == "api-13":
            raise TimeoutError
        return mock_replies[request["request_id"]][attempt - 1]

    requests = [response(n, "api-1", None) for n in mock_replies] + [
        response(4, "api-13", None)
    ]
    outcomes = fetch_requests(
        table(spark, "feed_responses", requests), transport, NO_BACKOFF_POLICY
    )
    assert outcomes.rdd.getNumPartitions() == NO_BACKOFF_POLICY.max_concurrent
    assert sorted(
        values(outcomes, "request_id", "outcome", "attempts", "http_status", "body")
    ) == [
        (1, "ok", 4, 200, '{"error_code": "900"}'),
        (2, "skipped", 2, 404, None),
        (3, "failed", 4, 500, None),
        (4, "failed", 3, None, None),
    ]


def test_rerun_fetches_only_failed_requests(spark, lake):
    calls = spark.sparkContext.accumulator(0)

    def make_transport(statuses: dict[int, int]):
        def transport(request, _):
            calls.add(1)
            return Reply(statuses[request["request_id"]], "{}")

        return transport

    requests = table(
        spark, "feed_responses", [response(n, "api-1", None) for n in (1, 2, 3, 4)]
    )
    log = lake.table("fetch_outcomes")
    fetch_and_store(
        log,
        requests,
        make_transport({1: 200, 2: 404, 3: 500, 4: 500}),
        NO_BACKOFF_POLICY,
    )
    assert calls.value == 1 + 1 + 4 + 4
    fetch_and_store(log, requests, make_transport({3: 200, 4: 503}), NO_BACKOFF_POLICY)
    statuses = sorted(
        values(get_current_outcomes(log.read()), "request_id", "http_status")
    )
    assert statuses == [(1, 200), (2, 404), (3, 200), (4, 503)]
    assert calls.value == 10 + 1 + 4


def test_interrupted_fetch_preserves_committed_batches(spark, lake):
    calls = spark.sparkContext.accumulator(0)

    def make_transport(failing_request_id: int):
        def transport(request, _):
            if request["request_id"] == failing_request_id:
                raise RuntimeError("stopped for the test")
            calls.add(1)
            return Reply(200, "{}")

        return transport

    requests = table(
        spark, "feed_responses", [response(n, "api-1", None) for n in range(10)]
    )
    log = lake.table("fetch_outcomes")
    policy = FetchPolicy(max_concurrent=2, requests_per_task=2)
    with pytest.raises(PythonException, match="stopped for the test"):
        fetch_and_store(log, requests.coalesce(1), make_transport(5), policy)
    assert sorted(values(log.read(), "request_id")) == [0, 1, 2, 3]
    before = calls.value
    fetch_and_store(log, requests, make_transport(-1), policy)
    assert calls.value - before == 6 and sorted(values(log.read(), "request_id")) == [
        *range(10)
    ]


def test_refetches_rejected_responses_when_enabled(spark, lake):
    valid_body = json.dumps(items_body([market_element("01/05", 1)]))
    log = lake.table("fetch_outcomes")
    initial_replies = {
        1: Reply(200, valid_body),
        2: Reply(200, '{"data": {"error_code": "900"}}'),
        3: Reply(404),
    }
    rows = [
        response(n, "api-17", None, request={"country_cd": str(n)})
        for n in initial_replies
    ]
    requests = table(spark, "feed_responses", rows)
    fetch_and_store(
        log, requests, lambda request, _: initial_replies[request["request_id"]]
    )
    for refetch, expected_count in [(False, 3), (True, 5), (True, 5)]:
        policy = FetchPolicy(refetch_rejected=refetch)
        fetch_and_store(log, requests, lambda *_: Reply(200, valid_body), policy)
        assert log.read().count() == expected_count
    land_responses(lake.raw, log.read(), ["api-17"])
    assert lake.raw.read("api-17").count() == 3


def test_duplicate_json_keys_use_last_value_in_default_session(spark, tmp_path):
    session = spark.newSession()
    element = '{"yyyy": "2026", "regday": "01/04", "regday": "01/05", "price": "1", "price": "2"}'
    body = f'{{"data": ["001"], "data": {{"error_code": "000", "item": [], "item": [{element}]}}}}'
    store = Lake(session, str(tmp_path)).raw
    responses = table(session, "feed_responses", [response(1, "api-17", body)])
    land_responses(store, responses, ["api-17"])
    quotes = shelf_quotes(store.scan("api-17"))
    assert values(quotes, "raw_dt", "dt", "price") == [(20260105, 20260105, 2)]


@pytest.mark.parametrize("run_mode", ["scheduled", "backfill"])
def test_applies_feed_specific_validation_rules(spark, run_mode):
    cases = [
        ("api-1", items_body([]), "ok", True),
        ("api-1", {"data": ["001"]}, "no_data", True),
        ("api-1", {"data": ["200"]}, "other_list", run_mode == "scheduled"),
        ("api-1", {"data": {"error_code": 0}}, "provider_error", False),
        ("api-1", {"data": []}, "missing_data", False),
        ("api-1", {"data": {}}, "missing_data", False),
        ("api-1", {"data": None}, "missing_data", False),
        ("api-1", {"data": "[]"}, "bad_type", False),
        ("api-10", {"error_code": "900", "price": [1]}, "ok", True),
        ("api-10", {"price": {"a": 1}}, "missing_data", False),
        ("api-17", {"data": ["001"]}, "provider_error", False),
        ("api-13", {}, "ok", True),
        ("api-13", [], "bad_json", False),
    ]
    rows = [response(1, feed, body, run_mode=run_mode) for feed, body, _, _ in cases]
    rows.append(response(1, "api-13", {}, http_status=None))
    validated = validate_responses(table(spark, "feed_responses", rows))
    results = values(validated, "reason", "accepted")
    assert results == [*(case[2:] for case in cases), ("http_error", False)]


@pytest.mark.parametrize("name", ["배추", "배추 🥬"])
def test_documents_land_as_compact_unescaped_files(spark, tmp_path, name):
    body = items_body([{"item_name": name}], condition=category_echo(" 2026-01-12 "))
    responses = table(
        spark, "feed_responses", [response(1, "api-1", json.dumps(body, indent=2))]
    )
    land_responses(DocumentTree(spark, str(tmp_path)), responses)
    text = (tmp_path / category_key("2026-01-12")).read_text(encoding="utf-8")
    assert json.loads(text) == body
    assert text == json.dumps(
        json.loads(text), ensure_ascii=False, separators=(",", ":")
    )


def test_only_scheduled_runs_land_responses_with_incomplete_echoed_params(spark, lake):
    def make_body(date: str) -> dict:
        return {
            "condition": [{"p_regday": date, "p_country_code": []}],
            "data": ["001"],
        }

    responses = [
        response(1, "api-1", make_body("2026-01-12")),
        response(2, "api-1", make_body("2026-01-11"), run_mode="backfill"),
        response(3, "api-1", {"data": ["001"]}),
    ]
    assert list(ingest_and_read_payloads(spark, lake, responses)) == [
        "raw/api-1/dt=2026-01-12/product_cls=01/country=all/data.json"
    ]


@pytest.mark.parametrize("own_tag", [{}, {"_country_code": "stale"}])
def test_region_document_is_tagged_and_keyed_by_response_date(spark, lake, own_tag):
    body = {**own_tag, "condition": [["2026-01-09"]], "price": [{"dpr1": 5}]}
    documents = ingest_and_read_payloads(spark, lake, [response(1, "api-10", body)])
    assert json.loads(documents[region_key(20260109)]) == body | {"_country_code": "1"}
    assert documents[region_key(20260109)].count("_country_code") == 1


def test_market_date_partitions_preserve_order_and_use_latest_fetch(spark, lake):
    days = ["01/12", "01/11", None, "01/12", "", "01/13", *["01/12"] * 10]
    elements = [market_element(month_day, 100 - n) for n, month_day in enumerate(days)]
    correction = market_element("01/13", "7")
    responses = [
        response(2, "api-17", items_body(elements)),
        response(1, "api-17", items_body(correction), fetched_at=timestamp_at(30)),
    ]
    documents = ingest_and_read_payloads(spark, lake, responses * 2)
    assert {key: json.loads(text) for key, text in documents.items()} == {
        market_key("2026-01-11"): [elements[1]],
        market_key("2026-01-12"): [e for e in elements if e["regday"] == "01/12"],
        market_key("2026-01-13"): [correction],
    }


def test_eco_object_keys_are_deduplicated_across_runs(spark, lake):
    def make_response(response_id: int, item, run_date: str) -> dict:
        codes = {"p_itemcategorycode": "2", "p_kindcode": "0", "p_productrankcode": "7"}
        params = {"p_regday": "2025-12-30", "p_itemcode": item, **codes}
        return response(
            response_id, "api-13", {"condition": [params]}, run_date=day(run_date)
        )

    stored_key = (
        "raw/api-13/dt=2025-12-30/product_cls=01/country=all/category=2/item=old/kind=0/"
        "product_rank=7/data.json"
    )
    first_run = [
        make_response(n, item, "2026-01-05")
        for n, item in enumerate(["a", "a", "old", 5], 10)
    ]
    responses = [*first_run, *first_run, make_response(1, "a", "2026-01-12")]
    audit = landing_audit(
        with_eco_object_key(table(spark, "feed_responses", responses)),
        table(spark, "raw_documents", [document(stored_key, "{}")]),
    )
    assert sorted(values(audit)) == [
        (day("2026-01-05"), 1, 2, 1),
        (day("2026-01-12"), 0, 1, 0),
    ]
    ingest_and_read_payloads(spark, lake, responses)
    assert row_multiset(lake.raw.read("api-13"), "response_id") == Counter([1, 12])
