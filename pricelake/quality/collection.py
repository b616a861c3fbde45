"""Completeness checks for feed ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.domain import SCHEDULED
from pricelake.ingest.planning import LEAF_CODES
from pricelake.ingest.validation import validate_responses
from pricelake.operators.frames import collect_distinct_values, join_groups, not_null

_REQUEST_CODES = ("country_cd", *LEAF_CODES)


def get_unanswered_requests(plan_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return planned requests that have no accepted response in their scheduled run.

    `reason` is the validation result of the latest response, or `not_asked` if there was none.
    """
    join_keys = ("run_date", "feed", *_REQUEST_CODES)
    request_status_df = (
        validate_responses(responses_df.filter(F.col("run_mode") == SCHEDULED))
        .select("*", "request.*")
        .groupBy(*join_keys)
        .agg(
            F.bool_or("accepted").alias("answered"),
            F.max_by("reason", F.struct("fetched_at", "response_id")).alias("reason"),
        )
    )
    outcomes_df = join_groups(plan_df, request_status_df, join_keys, "left")
    return (
        outcomes_df.filter("answered IS NOT TRUE")
        .fillna("not_asked", "reason")
        .drop("answered")
    )


def get_snapshot_gaps(region_prices_df: DataFrame) -> DataFrame:
    """Return snapshots missing a previously seen region, with the date the region was last seen.

    The marts use only the latest snapshot, so a region missing from it is silently dropped.
    """
    snapshot_dates = F.lit(collect_distinct_values(region_prices_df, "dt")).cast(
        "array<int>"
    )
    last_seen_dt = F.array_max(F.filter("seen", lambda seen_dt: seen_dt < F.col("dt")))
    return (
        region_prices_df.filter(not_null("country_cd"))
        .groupBy("country_cd")
        .agg(F.collect_set("dt").alias("seen"))
        .withColumn("dt", F.explode(F.array_except(snapshot_dates, "seen")))
        .select("dt", "country_cd", last_seen_dt.alias("last_seen_dt"))
        .filter(not_null("last_seen_dt"))
    )
