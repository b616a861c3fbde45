"""The region feed: snapshots of each product's published price in each region.

Each raw date is one snapshot. It is split into three branches by category, and each branch is
written to the partition of its latest survey date, so products with a stale price stay in the
snapshot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.domain import REGION_FEED, RETAIL
from pricelake.functions.dates import to_date_key, iso_date
from pricelake.functions.documents import DOCUMENT, struct_ddl, with_parsed_document
from pricelake.lake import Lake
from pricelake.operators.cleaning import (
    add_calendar,
    file_under,
    normalize_prices,
    split_product_name,
)
from pricelake.schemas import BRANCH_TABLES, REGION_BRANCHES
from pricelake.silver.products import enrich_by_product_no
from pricelake.sources.documents import DocumentSource, lineage_columns

MAIN_BRANCH = "main"

# Category codes per branch. The product dimension covers the main branch only.
BRANCHES = {
    MAIN_BRANCH: ("100", "200", "300", "400", "600"),
    "livestock": ("500",),
    "grocery": ("800",),
}

# Mappings from source JSON field to output column.
ROUTING_FIELDS = {
    "product_cls_code": "product_cls_cd",
    "category_code": "category_cd",
    "lastest_day": "res_dt",
}
TEXT_FIELDS = {
    "product_cls_name": "product_cls_nm",
    "county_code": "country_cd",
    "county_name": "country_nm",
    "category_name": "category_nm",
    "productno": "product_no",
    "productName": "product_nm",
    "unit": "product_cls_unit",
    "direction": "direction_tp",
    "value": "direction_pct",
    "day1": "base_dt",
    "day2": "prev_1d_dt",
    "day3": "prev_1m_dt",
    "day4": "prev_1y_dt",
}
PRICE_FIELDS = {
    "dpr1": "base_pr",
    "dpr2": "prev_1d_pr",
    "dpr3": "prev_1m_pr",
    "dpr4": "prev_1y_pr",
}
FIELDS = ROUTING_FIELDS | TEXT_FIELDS | PRICE_FIELDS


def flatten_region_prices(
    documents: DataFrame, fields: dict[str, str] = FIELDS
) -> DataFrame:
    """Explode the retail documents' price arrays into one row of string columns per element.

    The provider may wrap any value in an array, so each element is parsed twice: with array fields
    and with scalar fields. An array resolves to its first value, or to null if it is empty.
    """
    prices = DOCUMENT["price"]
    zipped_prices = F.arrays_zip(
        prices.read(f"array<{struct_ddl(fields, 'array<string>')}>").alias("wrapped"),
        prices.read(f"array<{struct_ddl(fields)}>").alias("plain"),
    )
    unwrap_exprs = [
        f"if(wrapped.{field} IS NULL, plain.{field}, get(wrapped.{field}, 0)) AS {column}"
        for field, column in fields.items()
    ]
    is_retail = F.col("object_key").rlike(f"^raw/[^/]*/[^/]*/product_cls={RETAIL}/")
    return (
        with_parsed_document(documents.filter(is_retail), "payload")
        .select(*lineage_columns(documents), F.inline(zipped_prices))
        .filter(F.col("plain").isNotNull())
        .selectExpr(*lineage_columns(documents), *unwrap_exprs)
    )


def _branch_from_category() -> Column:
    category = F.col("category_cd")
    return F.coalesce(
        *[F.when(category.isin(*codes), name) for name, codes in BRANCHES.items()]
    )


def route_by_category(df: DataFrame) -> DataFrame:
    """Assign each retail row a `branch` by category, dropping rows that match no branch."""
    routed_df = df.filter(F.col("product_cls_cd") == RETAIL).withColumn(
        "branch", _branch_from_category()
    )
    return routed_df.filter(F.col("branch").isNotNull())


def snapshot_dt() -> Column:
    """Return the latest survey date of a (`raw_dt`, `branch`) group, falling back to `raw_dt`."""
    return F.coalesce(to_date_key(F.max(iso_date("res_dt"))), "raw_dt").alias("dt")


def clean_region_prices(documents: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Return cleaned price rows from scanned documents, tagged with their branch."""
    routed_df = route_by_category(flatten_region_prices(documents, ROUTING_FIELDS))
    snapshot_dates = routed_df.groupBy("raw_dt", "branch").agg(snapshot_dt())
    return build_region_snapshots(
        route_by_category(flatten_region_prices(documents)), snapshot_dates, product_dim
    )


def build_region_snapshots(
    routed_df: DataFrame, snapshot_dates: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Cast and enrich routed rows, and add partition columns from their snapshot's `dt`.

    Only rows whose `raw_dt` and `branch` appear in `snapshot_dates` are kept. That table has at
    most three rows per raw date, which makes it safe to broadcast.
    """
    casts = {
        "res_dt": iso_date("res_dt"),
        "product_no": F.col("product_no").try_cast("bigint"),
    }
    return (
        routed_df.join(F.broadcast(snapshot_dates), ["raw_dt", "branch"])
        .withColumns(casts)
        .transform(normalize_prices, PRICE_FIELDS.values())
        .transform(split_product_name, "product_nm")
        .transform(enrich_by_product_no, product_dim, MAIN_BRANCH)
        .transform(add_calendar)
        .transform(file_under, F.col("dt"))
        .selectExpr(*REGION_BRANCHES.names)
    )


def scan_latest_raw(source: DocumentSource) -> DataFrame:
    """Scan the documents of the feed's latest raw date. Raises `NoRawDayError` if there is none."""
    return source.scan(REGION_FEED, source.latest_day(REGION_FEED))


def load_latest_snapshot(
    lake: Lake, source: DocumentSource, product_dim: DataFrame
) -> dict[str, int]:
    """Load the latest raw date into the three branch tables and return each branch's `dt`.

    Each branch overwrites only its target partition; an empty branch writes nothing.
    """
    prices_df = clean_region_prices(scan_latest_raw(source), product_dim)
    written_partitions = lake.table("region_branches").replace_partitions(prices_df)
    lake.sync_catalog(*BRANCH_TABLES)
    return {branch: dt for branch, *_, dt in written_partitions}
