"""Convert responses to raw documents: compact JSON stored under each feed's object key layout.

Dates and codes come from the request parameters echoed in the response where available, because
the provider may return data for a different date than the one requested.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.domain import (
    BACKFILL,
    CATEGORY_FEED,
    ECO_FEED,
    FEEDS,
    MARKET_FEED,
    NATIONWIDE_CODE,
    REGION_FEED,
    RETAIL,
)
from pricelake.functions.documents import (
    DOCUMENT,
    compact_json,
    struct_ddl,
    unescape_supplementary_chars,
)
from pricelake.functions.object_keys import object_key
from pricelake.functions.text import blank_to_null, null_to_blank, strip
from pricelake.ingest.planning import LEAF_CODES
from pricelake.ingest.validation import filter_accepted_responses
from pricelake.session import run_concurrently
from pricelake.sources.documents import DocumentSink

REGION_TAG = "_country_code"

_ECHOED_PARAMS = DOCUMENT["condition"][0]

# Fields that make up the date of a market feed element.
_MARKET_DATE_FIELDS = ("yyyy", "regday")

# Echoed request parameters used in the object key of an eco feed document.
_ECO_CODES = {
    "category_cd": "p_itemcategorycode",
    "item_cd": "p_itemcode",
    "kind_cd": "p_kindcode",
    "rank_cd": "p_productrankcode",
}


def _documents(
    responses: DataFrame, key: Column, payload: Column, *extra_columns: str
) -> DataFrame:
    return responses.withColumn("payload", payload).select(
        key.alias("object_key"),
        F.col("fetched_at").alias("landed_at"),
        "response_id",
        unescape_supplementary_chars(F.col("payload")).alias("payload"),
        *extra_columns,
    )


def _get_request_param(name: str) -> Column:
    return blank_to_null(f"request.{name}")


def category_documents(responses: DataFrame) -> DataFrame:
    """Build one document per accepted category feed response, keyed by its echoed parameters.

    Scheduled runs tolerate missing parameters; backfills require the day, class and category.
    """

    def get_echoed_param(name: str) -> Column:
        return strip(_ECHOED_PARAMS[name].string())

    day = get_echoed_param("p_regday")
    category = get_echoed_param("p_category_code")
    product_class = get_echoed_param("p_product_cls_code")
    is_complete = day.isNotNull() & category.isNotNull() & product_class.isNotNull()
    is_backfill = F.col("run_mode") == BACKFILL
    has_required_params = F.when(is_backfill, is_complete).otherwise(
        _ECHOED_PARAMS.is_object()
    )
    has_class = _ECHOED_PARAMS["p_product_cls_code"].exists()
    key = object_key(
        CATEGORY_FEED,
        null_to_blank(day),
        product_cls_cd=F.when(has_class, null_to_blank(product_class)).otherwise(
            RETAIL
        ),
        country_cd=F.coalesce(
            blank_to_null(get_echoed_param("p_country_code")), F.lit(NATIONWIDE_CODE)
        ),
        category_cd=F.when(is_backfill, category).otherwise(blank_to_null(category)),
    )
    valid_responses = filter_accepted_responses(responses, CATEGORY_FEED).filter(
        has_required_params
    )
    return _documents(valid_responses, key, compact_json("body"))


def _append_body_field(name: str, value: Column) -> Column:
    """Return the parsed body as JSON with `name` as its last field. It must have other fields."""
    other_fields = F.map_filter(
        DOCUMENT.read("map<string, variant>"), lambda key, _: key != name
    )
    body = F.when(DOCUMENT[name].exists(), F.to_json(other_fields)).otherwise(
        compact_json("body")
    )
    field_json = F.to_json(F.create_map(F.lit(name), value))
    return F.concat(
        F.regexp_replace(body, r"\}\z", ","), F.substr(field_json, F.lit(2))
    )


def region_documents(responses: DataFrame) -> DataFrame:
    """Build one document per accepted region feed response, keyed by its echoed date.

    The response does not echo the region, so the requested region is added to the document.
    """
    day = _ECHOED_PARAMS[0].string()
    key = object_key(
        REGION_FEED,
        F.replace(day, F.lit("-")),
        product_cls_cd=F.lit(RETAIL),
        country_cd=_get_request_param("country_cd"),
    )
    valid_responses = filter_accepted_responses(responses, REGION_FEED).filter(
        day.isNotNull()
    )
    return _documents(
        valid_responses,
        key,
        _append_body_field(REGION_TAG, F.col("request.country_cd")),
    )


def split_by_day(responses: DataFrame) -> DataFrame:
    """Split each parsed market response into one row per `day`, with that day's `elements` as JSON.

    Element order is preserved, and elements missing a year or day are dropped. Each response is
    sorted and sliced within its own row, which avoids a shuffle and scales to long date ranges.
    """

    def tag_with_day(element: Column, position: Column) -> Column:
        year, month_day = (
            blank_to_null(element["date"][name]) for name in _MARKET_DATE_FIELDS
        )
        day = F.concat(year, F.lit("-"), F.replace(month_day, F.lit("/"), F.lit("-")))
        return F.struct(day.alias("day"), position, element["json"].alias("json"))

    # Unlike a JSON path, a struct keeps the last value of a duplicate key, as the document does.
    raw_items_json = F.from_json("body", "data struct<item: string>")["data"]["item"]
    items = DOCUMENT["data"]["item"]
    items_json = compact_json(raw_items_json)
    json_strings = F.when(items.is_object(), F.array(items_json))
    json_strings = json_strings.otherwise(F.from_json(items_json, "array<string>"))
    dates = items.one_or_many(struct_ddl(_MARKET_DATE_FIELDS))
    elements = F.transform(
        F.arrays_zip(dates.alias("date"), json_strings.alias("json")), tag_with_day
    )
    sorted_by_day = F.sort_array(
        F.filter(elements, lambda element: element["day"].isNotNull())
    )
    sorted_elements = F.col("ordered")
    end_offsets = F.col("ends")

    def get_day_end_offset(element: Column, index: Column) -> Column:
        return F.when(
            ~element["day"].eqNullSafe(F.get(sorted_elements, index + 1)["day"]),
            index + 1,
        )

    def build_day_struct(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get(end_offsets, index - 1), F.lit(0))
        joined_json = F.array_join(
            F.slice(sorted_elements, start + 1, end - start)["json"], ","
        )
        json_array = F.concat(F.lit("["), joined_json, F.lit("]"))
        return F.struct(
            F.get(sorted_elements, start)["day"].alias("day"),
            json_array.alias("elements"),
        )

    return (
        responses.withColumn("ordered", sorted_by_day)
        .withColumn(
            "ends", F.array_compact(F.transform(sorted_elements, get_day_end_offset))
        )
        .select(
            *responses.columns, F.inline(F.transform(end_offsets, build_day_struct))
        )
    )


def market_documents(responses: DataFrame) -> DataFrame:
    """Build one document for each day in each accepted market feed response."""
    codes = {code: _get_request_param(code) for code in ("country_cd", *LEAF_CODES)}
    key = object_key(MARKET_FEED, F.col("day"), product_cls_cd=F.lit(RETAIL), **codes)
    daily_responses = split_by_day(filter_accepted_responses(responses, MARKET_FEED))
    return _documents(daily_responses, key, F.col("elements"))


def with_eco_object_key(responses: DataFrame) -> DataFrame:
    """Add `object_key` to accepted eco responses. It is null if an echoed parameter is missing."""
    day = _ECHOED_PARAMS["p_regday"].string()
    codes = {
        code: _ECHOED_PARAMS[parameter].string()
        for code, parameter in _ECO_CODES.items()
    }
    key = object_key(
        ECO_FEED,
        day,
        product_cls_cd=F.lit(RETAIL),
        country_cd=F.lit(NATIONWIDE_CODE),
        **codes,
    )
    is_complete = F.concat(day, *codes.values()).isNotNull()
    return filter_accepted_responses(responses, ECO_FEED).withColumn(
        "object_key", F.when(is_complete, key)
    )


def eco_documents(responses: DataFrame) -> DataFrame:
    """Build eco feed documents. If runs share a survey date, the latest run takes precedence."""
    valid_responses = with_eco_object_key(responses).filter(
        F.col("object_key").isNotNull()
    )
    return _documents(
        valid_responses, F.col("object_key"), compact_json("body"), "run_date"
    )


_DOCUMENT_BUILDERS = {
    CATEGORY_FEED: category_documents,
    REGION_FEED: region_documents,
    ECO_FEED: eco_documents,
    MARKET_FEED: market_documents,
}


def land_responses(
    store: DocumentSink, responses: DataFrame, feeds: Iterable[str] = FEEDS
) -> None:
    """Validate each feed's responses and land their documents, skipping rejected responses."""
    run_concurrently(
        responses.sparkSession,
        lambda feed: store.land(feed, _DOCUMENT_BUILDERS[feed](responses)),
        feeds,
    )


def landing_audit(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Count responses per `run_date` that insert a key, overwrite a key or have a null key.

    A key absent from `existing_df` counts as new exactly once, in the earliest run containing it.
    This only requires per-key counts, so responses do not need to be sorted within a key.
    """
    key_counts = incoming_df.groupBy("object_key", "run_date").agg(
        F.count("*").alias("responses")
    )
    first_run_date = F.min("run_date").over(Window.partitionBy("object_key"))
    existing_keys = (
        existing_df.select("object_key").distinct().withColumn("known", F.lit(True))
    )
    has_key = F.col("object_key").isNotNull()
    is_new = has_key & F.col("known").isNull() & (F.col("run_date") == first_run_date)
    response_count = F.col("responses")
    new_count = F.col("new")
    return (
        key_counts.join(existing_keys, "object_key", "left")
        .withColumn("new", is_new.cast("bigint"))
        .groupBy("run_date")
        .agg(
            F.sum(new_count).alias("new_count"),
            F.sum(F.when(has_key, response_count - new_count).otherwise(0)).alias(
                "overwrite_count"
            ),
            F.sum(F.when(has_key, 0).otherwise(response_count)).alias("rejected_count"),
        )
    )
