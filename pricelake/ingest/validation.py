"""Feed response validation. The provider reports most of its errors with HTTP status 200."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.domain import (
    BACKFILL,
    CATEGORY_FEED,
    MARKET_FEED,
    PROVIDER_NO_DATA,
    PROVIDER_OK,
    REGION_FEED,
)
from pricelake.functions.documents import DOCUMENT, with_parsed_document

_DATA = DOCUMENT["data"]


def _error_code_reason() -> Column:
    return F.when(_DATA["error_code"].text() == PROVIDER_OK, "ok").otherwise(
        "provider_error"
    )


def _category_reason() -> Column:
    field_count = _DATA.field_count()
    array_length = _DATA.length()
    return (
        F.when(field_count > 0, _error_code_reason())
        .when(_DATA[0].text() == PROVIDER_NO_DATA, "no_data")
        .when(array_length > 0, "other_list")
        .when(
            (field_count == 0) | (array_length == 0) | _DATA.text().isNull(),
            "missing_data",
        )
        .otherwise("bad_type")
    )


def _region_reason() -> Column:
    return F.when(DOCUMENT["price"].length() > 0, "ok").otherwise("missing_data")


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response body and add `reason` and `accepted` columns using per-feed rules.

    A "no data" response is accepted to distinguish an empty day from a missing one. Any other
    array in the `data` field is accepted in a scheduled run but not in a backfill, where it
    would overwrite a valid document. The eco feed only requires the body to be a JSON object.
    """
    feed, reason = F.col("feed"), F.col("reason")
    reason_expr = (
        F.when(~F.col("http_status").eqNullSafe(HTTPStatus.OK.value), "http_error")
        .when(~DOCUMENT.is_object(), "bad_json")
        .when(feed == CATEGORY_FEED, _category_reason())
        .when(feed == REGION_FEED, _region_reason())
        .when(feed == MARKET_FEED, _error_code_reason())
        .otherwise("ok")
    )
    is_allowed_list = (reason == "other_list") & (F.col("run_mode") != BACKFILL)
    return (
        with_parsed_document(responses_df, "body")
        .withColumn("reason", reason_expr)
        .withColumn("accepted", reason.isin("ok", "no_data") | is_allowed_list)
    )


def filter_accepted_responses(responses_df: DataFrame, feed: str) -> DataFrame:
    """Return the accepted responses for `feed`, with their bodies parsed.

    Responses are deduplicated first, within each task, so that each is parsed only once.
    """
    feed_df = responses_df.filter(F.col("feed") == feed)
    http_ok_df = feed_df.filter(F.col("http_status") == HTTPStatus.OK.value)
    deduplicated_df = http_ok_df.dropDuplicates(
        ["response_id", "fetched_at", "run_date"]
    )
    return validate_responses(deduplicated_df).filter("accepted")
