"""Builders for synthetic test rows. Omitted columns default to null."""

import datetime
import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from pricelake.schemas import RAW_DOCUMENTS, TABLES
from pricelake.sources.parquet import literal_table

CABBAGE_CODES = {
    "product_cls_cd": "01",
    "category_cd": "200",
    "item_cd": "211",
    "kind_cd": "06",
    "rank_cd": "04",
}


def day(iso_date: str) -> datetime.date:
    return datetime.date.fromisoformat(iso_date)


def timestamp_at(minute: int) -> datetime.datetime:
    """Return the timestamp `minute` minutes after midnight UTC on 2026-01-13."""
    return datetime.datetime(2026, 1, 13, tzinfo=datetime.UTC) + datetime.timedelta(
        minutes=minute
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = RAW_DOCUMENTS if name == "raw_documents" else TABLES[name].schema
    unknown_cols = {column for row in rows for column in row} - set(schema.names)
    assert not unknown_cols, f"{name} has no columns {unknown_cols}"
    return literal_table(
        spark, [[row.get(c) for c in schema.names] for row in rows], schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect values in row order: scalars if exactly one column is given, otherwise tuples."""
    rows = df.select(*(columns or df.columns)).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Return `values` as a `Counter` for order-independent comparison."""
    return Counter(values(df, *columns))


def date_columns(date: str) -> dict:
    """Return the survey day and partition column values for a date."""
    parsed = day(date)
    return {
        "res_dt": parsed,
        "year": parsed.year,
        "month": parsed.month,
        "dt": int(date.replace("-", "")),
    }


def shelf_price(date: str, price: float | None, **columns) -> dict:
    defaults = {
        "product_no": 1,
        "item_nm": "cabbage",
        "market_nm": "Square",
        **CABBAGE_CODES,
    }
    region = {"country_cd": "1", "country_nm": "North"}
    return {**date_columns(date), **defaults, **region, "price": price, **columns}


def region_price(date: str, product_no: int | None, **columns) -> dict:
    region = {"country_cd": "1", "country_nm": "North"}
    return {**date_columns(date), **region, "product_no": product_no, **columns}


def _to_payload(content) -> str | None:
    return content if isinstance(content, str | None) else json.dumps(content)


def response(response_id: int, feed: str, body, **columns) -> dict:
    """Build a successful scheduled response fetched `response_id` minutes after midnight."""
    codes = {
        code: value for code, value in CABBAGE_CODES.items() if code != "product_cls_cd"
    }
    return {
        "response_id": response_id,
        "request_id": response_id,
        "feed": feed,
        "run_mode": "scheduled",
        "run_date": day("2026-01-13"),
        "request": {"country_cd": "1", **codes},
        "attempt": 1,
        "fetched_at": timestamp_at(response_id),
        "http_status": 200,
        "body": _to_payload(body),
        **columns,
    }


def document(key: str, payload, minute: int = 0) -> dict:
    return {
        "object_key": key,
        "landed_at": timestamp_at(minute),
        "payload": _to_payload(payload),
    }


def market_key(date: str, country: str = "1") -> str:
    codes = "category=200/item=211/kind=06/product_rank=04"
    return f"raw/api-17/dt={date}/product_cls=01/country={country}/{codes}/data.json"


def market_element(month_day: str | None, price, **fields) -> dict:
    location = {"countyname": "North", "marketname": "Square"}
    return {**location, "yyyy": "2026", "regday": month_day, "price": price, **fields}


def items_body(items, **fields) -> dict:
    """Build a successful response body for the category or market feed."""
    return {**fields, "data": {"error_code": "000", "item": items}}


def category_key(date: str, country: str = "1") -> str:
    return (
        f"raw/api-1/dt={date}/product_cls=01/country={country}/category=200/data.json"
    )


def category_echo(date: str, **parameters) -> list[dict]:
    codes = {
        "p_product_cls_code": "01",
        "p_category_code": "200",
        "p_country_code": "1",
    }
    return [{"p_regday": date, **codes, **parameters}]


def region_key(raw_dt: int, country: str = "1") -> str:
    return f"raw/api-10/dt={raw_dt}/product_cls=01/country={country}/data.json"


def region_element(date, price, **fields) -> dict:
    product = {"product_cls_code": "01", "category_code": "200", "productno": "1"}
    return {**product, "county_code": "1", "lastest_day": date, "dpr1": price, **fields}


def dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """Build dimension tables with one region and one product whose codes lack leading zeros."""
    product = {**CABBAGE_CODES, "product_cls_cd": "1", "kind_cd": "6", "rank_cd": "4"}
    tree = {
        "200": {"products": {"211": {"varieties": {"06": {"retail_codes": ["04"]}}}}}
    }
    rows_by_table = {
        "region_names": [{"country_cd": "1", "country_nm": "North"}],
        "product_dim": [{**product, "product_no": 1, "item_nm": "cabbage"}],
        "product_tree": [{"file_name": "tree.json", "payload": json.dumps(tree)}],
        "code_names": [
            {"code_set": "product_cls", "code": "01", "code_nm": "retail"},
            {"code_set": "category", "code": "200", "code_nm": "greens"},
        ],
    }
    return {name: table(spark, name, rows) for name, rows in rows_by_table.items()}
