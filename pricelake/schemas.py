"""Data dictionary: the single source of truth for all stored columns and tables.

Readers, writers and the catalog all take their types from here, so schemas are never inferred from
files and a table's definition cannot drift from the data written to it.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REQUEST_FIELDS = (
    "start_day",
    "end_day",
    "country_cd",
    "category_cd",
    "item_cd",
    "kind_cd",
    "rank_cd",
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampType()
_REQUEST_SCHEMA = StructType([StructField(name, _TEXT) for name in REQUEST_FIELDS])

COLUMNS: dict[str, tuple[DataType, str]] = {
    # Calendar
    "res_dt": (_DATE, "Day on which the price was surveyed"),
    "week_of_year": (_INT, "ISO week of the survey day"),
    "weekday_num": (_INT, "Weekday of the survey day, Monday being 0"),
    "weekday_nm": (_TEXT, "Weekday name"),
    "weekend_yn": (BooleanType(), "Whether the survey day is a Saturday or Sunday"),
    "week_start": (_DATE, "Monday of the week"),
    "year": (_INT, "Year the row is filed under"),
    "month": (_INT, "Month the row is filed under"),
    "dt": (_INT, "Day the row is filed under, as yyyymmdd"),
    # Products
    "product_no": (_LONG, "Product number"),
    "product_cls_cd": (_TEXT, "Class code: 01 retail, 02 wholesale"),
    "product_cls_nm": (_TEXT, "Class name"),
    "product_cls_unit": (_TEXT, "Selling unit"),
    "unit": (_TEXT, "Selling unit"),
    "category_cd": (_TEXT, "Category code"),
    "category_nm": (_TEXT, "Category name"),
    "item_cd": (_TEXT, "Item code"),
    "item_nm": (_TEXT, "Item name"),
    "kind_cd": (_TEXT, "Code of the kind within its item"),
    "kind_nm": (_TEXT, "Kind name"),
    "rank_cd": (_TEXT, "Quality grade code"),
    "rank_nm": (_TEXT, "Quality grade name"),
    "branch": (_TEXT, "Group of categories: main, livestock or grocery"),
    "season": (_TEXT, "Season name"),
    "season_month": (_INT, "Month in which the product is in season"),
    "present_month": (_INT, "Month of the snapshot"),
    "code_set": (_TEXT, "Name of the code map"),
    "code": (_TEXT, "Code within its map"),
    "code_nm": (_TEXT, "Name of the code"),
    # Locations
    "country_cd": (_TEXT, "Region code"),
    "country_nm": (_TEXT, "Region name"),
    "latitude": (_DOUBLE, "Latitude of the region"),
    "longitude": (_DOUBLE, "Longitude of the region"),
    "market_nm": (_TEXT, "Name of the market or shop"),
    "market_category": (_TEXT, "Kind of outlet"),
    "channel_type": (_TEXT, "Sales channel: supermarket or traditional market"),
    # Prices
    "price": (_DOUBLE, "Shelf price in won"),
    "base_dt": (_TEXT, "Label of the current price"),
    "base_pr": (_DOUBLE, "Current price in won"),
    "prev_1d_dt": (_TEXT, "Label of the price a survey day before"),
    "prev_1d_pr": (_DOUBLE, "Price a survey day before"),
    "prev_1w_dt": (_TEXT, "Label of the price a week before"),
    "prev_1w_pr": (_DOUBLE, "Price a week before"),
    "prev_2w_dt": (_TEXT, "Label of the price two weeks before"),
    "prev_2w_pr": (_DOUBLE, "Price two weeks before"),
    "prev_1m_dt": (_TEXT, "Label of the price a month before"),
    "prev_1m_pr": (_DOUBLE, "Price a month before"),
    "prev_1y_dt": (_TEXT, "Label of the price a year before"),
    "prev_1y_pr": (_DOUBLE, "Price a year before"),
    "avg_tp": (_TEXT, "Label of the price in a normal year"),
    "avg_pr": (_DOUBLE, "Price in a normal year"),
    "direction_tp": (
        _TEXT,
        "Move since the survey day before: 0 fell, 1 rose, 2 level",
    ),
    "direction_pct": (_TEXT, "Unsigned size of that move in percent, as published"),
    "prev_1d_dir_tp": (
        _TEXT,
        "Move since the survey day before: 0 fell, 1 rose, 2 level",
    ),
    "prev_1d_dir_pct": (_DOUBLE, "Unsigned size of that move in percent"),
    "last_dt": (_DATE, "Newest survey day"),
    "last_price": (_DOUBLE, "Price on the newest survey day"),
    "prev_dt": (_DATE, "Survey day before the newest"),
    "prev_price": (_DOUBLE, "Price on the survey day before the newest"),
    "bucket": (_INT, "Hash bucket of the series"),
    # Measures
    "avg_price": (_DOUBLE, "Mean price"),
    "min_price": (_DOUBLE, "Lowest price"),
    "max_price": (_DOUBLE, "Highest price"),
    "price_sum": (_DOUBLE, "Sum of the prices"),
    "record_count": (_LONG, "Number of rows"),
    "market_count": (_LONG, "Number of distinct market names"),
    "ranking": (_INT, "Place within the region, from 1"),
    "shop_sketch": (BinaryType(), "HyperLogLog summary of the distinct shops"),
    "created_at": (_TIME, "When the row was computed"),
    # Ingestion
    "feed": (_TEXT, "Name of the feed"),
    "run_mode": (_TEXT, "How the run was started: scheduled or backfill"),
    "run_date": (_DATE, "Day of the collection run"),
    "start_day": (_DATE, "First day asked for"),
    "end_day": (_DATE, "Last day asked for"),
    "request_id": (_LONG, "Identifier shared by the attempts of one request"),
    "request": (_REQUEST_SCHEMA, "Parameters sent to the provider"),
    "response_id": (_LONG, "Identifier of one answer of the provider"),
    "attempt": (_INT, "Number of the attempt, from 1"),
    "attempts": (_INT, "Number of attempts made"),
    "outcome": (_TEXT, "How the request ended: ok, skipped or failed"),
    "fetched_at": (_TIME, "When the answer came"),
    "http_status": (_INT, "HTTP status, null after a timeout"),
    "elapsed_ms": (_INT, "Response time in milliseconds"),
    "body": (_TEXT, "Text of the answer"),
    "object_key": (_TEXT, "Path of the document below the storage root"),
    "landed_at": (_TIME, "When the document was obtained"),
    "payload": (_TEXT, "Text of the document"),
    "version_id": (_LONG, "Identifier of one write to the object store"),
    "raw_dt": (_INT, "Day in the key of the document, as yyyymmdd"),
    "file_name": (_TEXT, "Name of the file"),
    # Monitoring
    "fetch_day": (_DATE, "UTC day of the calls"),
    "hour_start": (_TIME, "Start of the UTC hour"),
    "call_count": (_LONG, "Calls to the provider"),
    "retry_count": (_LONG, "Calls that repeated an earlier one"),
    "timeout_count": (_LONG, "Calls without an answer"),
    "client_error_count": (_LONG, "Answers with a status from 400 to 499"),
    "server_error_count": (_LONG, "Answers with a status of 500 or more"),
    "avg_elapsed_ms": (_DOUBLE, "Mean response time in milliseconds"),
    "planned_count": (_LONG, "Requests that a run planned"),
    "unanswered_count": (_LONG, "Planned requests that got no usable answer"),
    "new_count": (_LONG, "Documents that landed under a new key"),
    "overwrite_count": (_LONG, "Documents that replaced an earlier one"),
    "rejected_count": (_LONG, "Answers that could not be given a key"),
    "row_count": (_LONG, "Rows of the cleaned table"),
    "mart_rows": (_LONG, "Rows of the mart"),
    "mart": (_TEXT, "Name of the mart"),
    "check_name": (_TEXT, "Name of the data test"),
    "violations": (_LONG, "Number of rows that violate the test"),
    "passed": (BooleanType(), "Whether nothing violates the test"),
    # Models
    "model": (_TEXT, "Name of the model"),
    "metric": (_TEXT, "What the errors measure"),
    "model_error": (_DOUBLE, "Mean error of the model on held-out rows"),
    "baseline_error": (_DOUBLE, "Mean error of the baseline on the same rows"),
    "cluster_id": (_INT, "Number of the cluster"),
    "log_deviation": (_DOUBLE, "Log price of the week minus the usual log price"),
}


def build_schema(column_names: str) -> StructType:
    """Build a schema from whitespace-separated column names defined in `COLUMNS`."""
    return StructType(
        [StructField(name, COLUMNS[name][0]) for name in column_names.split()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's path relative to the storage root, schema, partitioning and sort order."""

    folder: str
    schema: StructType
    partitions: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


BY_MONTH = ("year", "month")
BY_DAY = ("year", "month", "dt")
BY_SURVEY_DAY = ("year", "month", "res_dt")

_CALENDAR_COLUMNS = "res_dt week_of_year weekday_num weekday_nm weekend_yn"
_MART_CALENDAR_COLUMNS = "res_dt year month week_of_year weekday_nm weekend_yn"
_PRODUCT_NAME_COLUMNS = "category_nm item_nm kind_nm rank_nm"
_PRICE_STATS_COLUMNS = "avg_price min_price max_price record_count market_count"
_REGION_COLUMNS = f"""
    product_no product_cls_cd product_cls_nm product_cls_unit category_cd category_nm item_cd
    item_nm kind_cd kind_nm base_dt base_pr prev_1d_dt prev_1d_pr direction_tp direction_pct
    prev_1m_dt prev_1m_pr prev_1y_dt prev_1y_pr country_cd country_nm {_CALENDAR_COLUMNS} year month dt
"""

FEED_RESPONSES = build_schema("""
    response_id request_id feed run_mode run_date request attempt fetched_at http_status
    elapsed_ms body
""")
FETCH_OUTCOMES = build_schema("""
    request_id feed run_mode run_date request outcome attempts response_id http_status fetched_at
    body
""")
FEED_HEALTH = build_schema("""
    feed hour_start call_count retry_count timeout_count client_error_count server_error_count
    avg_elapsed_ms fetch_day
""")
ECO_RUN_REPORT = build_schema("""
    run_date planned_count unanswered_count new_count overwrite_count rejected_count row_count
    price_sum mart_rows
""")
RAW_DOCUMENTS = build_schema("object_key landed_at payload")
RAW_VERSIONS = build_schema("version_id object_key landed_at payload")

MARKET_PRICES = build_schema(f"""
    {_CALENDAR_COLUMNS} product_cls_cd product_cls_nm product_cls_unit product_no category_cd category_nm
    country_cd country_nm market_nm item_nm item_cd kind_nm kind_cd rank_nm rank_cd price
    year month dt
""")
TRACED_MARKET_PRICES = StructType([*MARKET_PRICES, *build_schema("raw_dt")])
CATEGORY_PRICES = build_schema(f"""
    {_CALENDAR_COLUMNS} product_cls_cd product_cls_nm category_cd category_nm country_cd country_nm item_nm
    item_cd kind_nm kind_cd rank_nm rank_cd unit base_dt base_pr prev_1d_dt prev_1d_pr prev_1w_dt
    prev_1w_pr prev_2w_dt prev_2w_pr prev_1m_dt prev_1m_pr prev_1y_dt prev_1y_pr avg_tp avg_pr
    year month dt
""")
REGION_PRICES = build_schema(_REGION_COLUMNS)
REGION_BRANCHES = build_schema(f"branch {_REGION_COLUMNS}")
ECO_PRICES = build_schema(f"""
    product_cls_cd product_cls_nm category_cd category_nm item_cd item_nm kind_cd kind_nm
    product_cls_unit rank_cd rank_nm country_cd market_nm price {_CALENDAR_COLUMNS} year month dt
""")

PRODUCT_DIM = build_schema("""
    product_no product_cls_cd product_cls_nm product_cls_unit category_cd category_nm item_cd
    item_nm kind_cd kind_nm rank_cd rank_nm
""")
PRODUCT_SEASONS = build_schema("season month item_nm kind_nm product_no category_nm")
REGION_COORDS = build_schema("country_cd country_nm latitude longitude")

LATEST_PRICES = build_schema("""
    product_no category_nm item_nm kind_nm product_cls_unit country_cd country_nm res_dt dt base_dt
    base_pr prev_1d_dt prev_1d_pr prev_1d_dir_tp prev_1d_dir_pct prev_1m_dt prev_1m_pr prev_1y_dt
    prev_1y_pr
""")
TOP_MOVES = build_schema("""
    item_nm kind_nm product_cls_unit country_cd country_nm res_dt base_dt base_pr prev_1d_dt
    prev_1d_pr prev_1d_dir_pct ranking
""")
SEASON_PRODUCTS = build_schema("""
    product_no category_nm item_nm kind_nm country_nm latitude longitude base_dt base_pr prev_1y_dt
    prev_1y_pr present_month season season_month
""")
CHANNEL_DAILY = build_schema(
    f"{_MART_CALENDAR_COLUMNS} channel_type {_PRODUCT_NAME_COLUMNS} {_PRICE_STATS_COLUMNS} created_at"
)
REGION_DAILY = build_schema(
    f"{_MART_CALENDAR_COLUMNS} country_cd country_nm {_PRODUCT_NAME_COLUMNS} {_PRICE_STATS_COLUMNS} created_at"
)
ECO_STATS = build_schema("""
    res_dt item_cd item_nm market_category record_count avg_price min_price max_price year month
    created_at
""")
ITEM_RECORD_COUNTS = build_schema(
    "res_dt year month product_cls_nm item_nm record_count created_at"
)
LATEST_QUOTES = build_schema(
    "product_no country_cd market_nm last_dt last_price prev_dt prev_price direction_tp bucket"
)
SHOP_SKETCHES = build_schema("item_cd year month record_count shop_sketch")
MODEL_ERRORS = build_schema("model metric record_count model_error baseline_error")
CLUSTER_PROFILES = build_schema("cluster_id week_start log_deviation")

TABLES: dict[str, TableSpec] = {
    "feed_responses": TableSpec(
        "collection/feed_responses", FEED_RESPONSES, ("run_date",)
    ),
    "fetch_outcomes": TableSpec(
        "collection/fetch_outcomes", FETCH_OUTCOMES, ("run_date",)
    ),
    "feed_health": TableSpec("collection/feed_health", FEED_HEALTH, ("fetch_day",)),
    "market_prices": TableSpec("silver/market_prices", MARKET_PRICES, BY_DAY),
    # The same table with the `raw_dt` lineage column, which is null for imported history.
    # Loads use it to remove the rows they previously added to other date partitions.
    "traced_market_prices": TableSpec(
        "silver/market_prices", TRACED_MARKET_PRICES, BY_DAY
    ),
    # Shelf prices dated outside the days being loaded, quarantined for review.
    "set_aside_prices": TableSpec(
        "silver/set_aside_prices", TRACED_MARKET_PRICES, ("raw_dt",)
    ),
    # (raw_dt, dt) pairs where a raw market feed partition contains prices for another date.
    "market_spillover": TableSpec("silver/market_spillover", build_schema("raw_dt dt")),
    "category_prices": TableSpec("silver/category_prices", CATEGORY_PRICES, BY_DAY),
    "eco_prices": TableSpec("silver/eco_prices", ECO_PRICES, BY_DAY),
    # Each branch of the region feed is a separate table. They share a parent directory so that
    # a single pass over the documents can write all three.
    "region_branches": TableSpec(
        "silver/region_prices", REGION_BRANCHES, ("branch", *BY_DAY)
    ),
    "region_prices": TableSpec(
        "silver/region_prices/branch=main", REGION_PRICES, BY_DAY
    ),
    "livestock_prices": TableSpec(
        "silver/region_prices/branch=livestock", REGION_PRICES, BY_DAY
    ),
    "grocery_prices": TableSpec(
        "silver/region_prices/branch=grocery", REGION_PRICES, BY_DAY
    ),
    "product_dim": TableSpec("dimensions/product_dim", PRODUCT_DIM),
    "product_tree": TableSpec(
        "dimensions/product_tree", build_schema("file_name payload")
    ),
    "product_seasons": TableSpec("dimensions/product_seasons", PRODUCT_SEASONS),
    "region_coords": TableSpec("dimensions/region_coords", REGION_COORDS),
    "region_names": TableSpec(
        "dimensions/region_names", build_schema("country_cd country_nm")
    ),
    "code_names": TableSpec(
        "dimensions/code_names", build_schema("code_set code code_nm")
    ),
    "mart_latest_prices": TableSpec("gold/latest_prices", LATEST_PRICES, ("dt",)),
    "mart_top_price_drops": TableSpec("gold/top_price_drops", TOP_MOVES),
    "mart_top_price_rises": TableSpec("gold/top_price_rises", TOP_MOVES),
    "mart_in_season_products": TableSpec("gold/in_season_products", SEASON_PRODUCTS),
    "mart_channel_daily": TableSpec(
        "gold/channel_daily", CHANNEL_DAILY, BY_MONTH, ("res_dt",)
    ),
    "mart_region_daily": TableSpec(
        "gold/region_daily", REGION_DAILY, BY_MONTH, ("res_dt",)
    ),
    "mart_eco_stats": TableSpec("gold/eco_stats", ECO_STATS, BY_MONTH, ("res_dt",)),
    "mart_item_record_counts": TableSpec("gold/item_record_counts", ITEM_RECORD_COUNTS),
    "mart_checks": TableSpec(
        "gold/checks", build_schema("mart check_name violations passed")
    ),
    # The streaming channel mart is partitioned by day so a late price rewrites only that day.
    "live_channel_daily": TableSpec(
        "gold/live_channel_daily", CHANNEL_DAILY, BY_SURVEY_DAY
    ),
    "latest_quotes": TableSpec("gold/latest_quotes", LATEST_QUOTES, ("bucket",)),
    "shop_sketches": TableSpec("gold/shop_sketches", SHOP_SKETCHES, BY_MONTH),
    "model_errors": TableSpec("models/errors", MODEL_ERRORS, ("model",)),
    "cluster_profiles": TableSpec("models/cluster_profiles", CLUSTER_PROFILES),
}

# Tables that may appear in an export but are not stored in this form in the lake.
EXPORT_ONLY = {
    "raw_documents": RAW_DOCUMENTS,
    "raw_versions": RAW_VERSIONS,
    "eco_documents": RAW_DOCUMENTS,
    "eco_responses": FEED_RESPONSES,
}

BRANCH_TABLES = ("region_prices", "livestock_prices", "grocery_prices")
CLEANED_TABLES = ("market_prices", "region_prices", "category_prices", "eco_prices")
DIMENSIONS = (
    "product_dim",
    "product_tree",
    "product_seasons",
    "region_coords",
    "region_names",
    "code_names",
)
