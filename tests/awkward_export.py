"""Extend a sample export with the edge cases that the feeds can produce.

All added data is synthetic, including the deliberately malformed JSON.
"""

import itertools
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricelake.schemas import CLEANED_TABLES, DIMENSIONS
from tests.builders import (
    category_echo,
    category_key,
    document,
    items_body,
    market_element,
    market_key,
    region_element,
    region_key,
    response,
)

INVALID_PAYLOADS = ["", " ", "null", "7", '"{}"', "<p>", "{}", "[]"]
INVALID_PAYLOADS += ["{} x", "[] []", "{}]", '{"a":', "{'a': 1}"]
EDGE_CASE_VALUES = [None, "", " ", " 7 ", "001", "😀", 7, True]
EDGE_CASE_VALUES += [[], ["7"], ["001"], [None], {}, {"a": "7"}]
PRICES = ["1,000", "1 000", "\u30001,000\t", "+5", ".5", "5.", "1e3"]
PRICES += ["-", "1e999", "1d", "nan", "５"]
MONTH_DAYS = [
    "1/3",
    "01/03",
    " 1/3 ",
    "01/04",
    "2/30",
    "1-3",
    "1/3/4",
    "1/3\n",
    "12/31",
    "/",
]

_NON_NULL_COLUMNS = {"year", "month", "dt"}


def _field_variations(base: dict) -> list[dict]:
    """Return copies of `base` with one field at a time omitted or set to each edge-case value."""
    missing_field_variants = [
        {name: base[name] for name in base if name != omitted} for omitted in base
    ]
    return missing_field_variants + [
        base | {name: value} for name in base for value in EDGE_CASE_VALUES
    ]


def _category_bodies() -> list:
    item = {
        "item_name": "\xa0cabbage ",
        "rank_code": "04",
        "dpr1": "900",
        "dpr7": "800",
    }
    request_echo = category_echo("2026-01-12")
    items = [
        *_field_variations(item),
        *[item | {"dpr1": price} for price in PRICES],
        *EDGE_CASE_VALUES,
    ]
    return [
        *[
            items_body(content, condition=request_echo)
            for content in [items, item, *EDGE_CASE_VALUES]
        ],
        *_field_variations(items_body([item], condition=request_echo)),
        *[
            items_body([item], condition=[variant])
            for variant in _field_variations(request_echo[0])
        ],
    ]


def _market_elements() -> list:
    return [
        *_field_variations(market_element("01/03", "700")),
        *[market_element("01/03", price) for price in PRICES],
        *[market_element(month_day, "700") for month_day in MONTH_DAYS],
        market_element("01/03", "700", countyname="평년"),
        *EDGE_CASE_VALUES,
    ]


def _market_bodies() -> list:
    element = market_element("01/03", "700")
    contents = [_market_elements(), element, json.dumps([element]), *EDGE_CASE_VALUES]
    return [*map(items_body, contents), *_field_variations(items_body([element]))]


def _region_bodies() -> list:
    element = region_element(
        "2026-01-08", "600", productName="a/b/c", direction="0", value="1.5"
    )
    elements = [
        *_field_variations(element),
        *[element | {"dpr1": [price]} for price in PRICES],
        *[
            element | {"productno": product_no}
            for product_no in ("3021", "1.5", "9" * 30)
        ],
        *EDGE_CASE_VALUES,
    ]
    base_body = {
        "condition": [["2026-01-13"]],
        "price": elements,
        "_country_code": "old",
    }
    return [
        base_body,
        base_body | {"condition": [[20260113]]},
        *_field_variations(base_body),
    ]


def _eco_bodies() -> list:
    codes = {"p_itemcategorycode": "200", "p_itemcode": "211", "p_kindcode": "00"}
    request_echo = {"p_regday": "2026-01-06", **codes, "p_productrankcode": "07"}
    return [
        {"condition": [variant]} for variant in _field_variations(request_echo)
    ] + _field_variations({"condition": [request_echo]})


def _responses() -> list[dict]:
    bodies_by_feed = {
        "api-1": _category_bodies(),
        "api-10": _region_bodies(),
        "api-13": _eco_bodies(),
        "api-17": _market_bodies(),
        "api-99": [],
    }
    date_ranges = itertools.cycle(
        [
            ("2025-12-30", "2026-01-02"),
            ("2026-01-02", "2026-01-01"),
            ("2026-1-1", "2026-01-02"),
        ]
    )
    ids, rows = itertools.count(1_000_000), []
    for feed, bodies in bodies_by_feed.items():
        for body, mode in itertools.product(
            [*bodies, *INVALID_PAYLOADS], ["scheduled", "backfill"]
        ):
            row = response(next(ids), feed, body, run_mode=mode)
            date_range = dict(
                zip(("start_day", "end_day"), next(date_ranges), strict=True)
            )
            row["request"] |= {
                "country_cd": f"r{len(rows)}",
                "kind_cd": "",
                **date_range,
            }
            rows.append(row)
    null_request_row = response(next(ids), "api-10", _region_bodies()[0], request=None)
    return [*rows, *rows[::7], null_request_row]


def _documents() -> list[dict]:
    payloads_by_key_builder = {
        lambda country: category_key("2026-01-09", country): _category_bodies(),
        lambda country: region_key(20260110, country): _region_bodies(),
        lambda country: market_key("2026-01-09", country): [
            _market_elements(),
            {"price": "1"},
        ],
    }
    edge_case_keys = [
        market_key("2026-02-30"),
        market_key("2026-1-9"),
        market_key("20260109"),
        market_key("2026-01-09", ""),
        "raw/api-17/dt=2026-01-09/x.json",
        "raw/api-17/dt=/data.json",
        "raw/api-17/dt=2026-01-09.json",
        "raw/api-170/dt=2026-01-09/data.json",
        "RAW/api-17/dt=2026-01-09/data.JSON",
        "raw//dt=x/data.json",
        "notes.txt",
    ]
    return [
        document(build_key(f"d{i}"), payload)
        for build_key, payloads in payloads_by_key_builder.items()
        for i, payload in enumerate([*payloads, *INVALID_PAYLOADS])
    ] + [document(key, [market_element("01/09", "5")]) for key in edge_case_keys]


def _eco_documents() -> list[dict]:
    item = {"itemname": " leek ", "unit": "1kg", "marketname": "A-조합", "price": "900"}
    items = [
        *_field_variations(item),
        *[item | {"price": price} for price in PRICES],
        *EDGE_CASE_VALUES,
    ]
    duplicate_key_json = '{"data": {"item": {"price": "1", "unit": "g", "price": "2"}}}'
    payloads = [
        *map(items_body, [items, item, *EDGE_CASE_VALUES]),
        duplicate_key_json,
        *INVALID_PAYLOADS,
    ]
    return [
        document(f"raw/api-13/dt=2026-01-13/product_cls=01/item={i}/data.json", payload)
        for i, payload in enumerate(payloads)
    ]


def _trees() -> list[dict]:
    def build_tree(variety) -> dict:
        return {"9": {"products": {"a.b": {"varieties": {"0": variety}}}}}

    payloads = [
        build_tree({"retail_codes": ["4", "4", None, 5], "eco_codes": ["7"]}),
        *[build_tree({"retail_codes": value}) for value in EDGE_CASE_VALUES],
        *[build_tree(value) for value in EDGE_CASE_VALUES],
        {"8": None, "7": {"products": None}, "6": {"products": {}}},
    ]
    serialized_payloads = [*map(json.dumps, payloads), *INVALID_PAYLOADS]
    return [
        {"file_name": f"odd-{i}.json", "payload": text}
        for i, text in enumerate(serialized_payloads)
    ]


def _with_nulls_and_duplicates(rows: list[dict], non_null_cols: set[str]) -> list[dict]:
    rng = random.Random(7)
    rows_with_nulls = [
        {
            name: v if name in non_null_cols or rng.random() > 0.03 else None
            for name, v in row.items()
        }
        for row in rows
    ]
    return rows_with_nulls + rows_with_nulls[::9]


def write_edge_case_export(sample_dir: Path, output_dir: Path) -> None:
    extra_rows = {
        "feed_responses": _responses(),
        "raw_documents": _documents(),
        "product_tree": _trees(),
        "region_names": [{"country_cd": "5011", "country_nm": "가온벌"}],
        "code_names": [],
        "raw_versions": [{"version_id": -1, **document("notes.txt", "메모")}] * 2,
        "eco_documents": _eco_documents(),
        "eco_responses": [],
    }
    for name in {*extra_rows, *CLEANED_TABLES, *DIMENSIONS}:
        original = pq.read_table(sample_dir / f"{name}.parquet")
        if name in extra_rows:
            rows = original.to_pylist() + extra_rows[name]
        else:
            non_null_cols = _NON_NULL_COLUMNS | (
                {"base_pr"} if name == "category_prices" else set()
            )
            rows = _with_nulls_and_duplicates(original.to_pylist(), non_null_cols)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), output_dir / f"{name}.parquet"
        )
