"""Incrementally update marts from streams of shelf prices and feed responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.numbers import price_direction_code
from pricelake.gold.refresh import with_created_at
from pricelake.gold.statistics import (
    CHANNEL_DAILY_KEY,
    PRODUCT_NAME_COLUMNS,
    get_channel_prices,
)
from pricelake.lake import Lake
from pricelake.operators.frames import cached
from pricelake.schemas import BY_SURVEY_DAY
from pricelake.sources.folders import read_json_metadata, write_note
from pricelake.streaming.batches import StreamJob
from pricelake.trends.series import SHELF_SERIES, aggregate_shelf_daily_prices

# Input columns required by each streaming job.
CHANNEL_INPUT_COLUMNS = (
    *(c for c in CHANNEL_DAILY_KEY if c != "channel_type"),
    "market_nm",
    "price",
)
LATEST_QUOTES_INPUT_COLUMNS = (*SHELF_SERIES, "res_dt", "price")
HEALTH_INPUT_COLUMNS = (
    "response_id",
    "feed",
    "fetched_at",
    "attempt",
    "http_status",
    "elapsed_ms",
)

_HOUR_SECONDS, _DAY_SECONDS = 3600, 86400


def _to_partial_aggregates(market_prices: DataFrame) -> DataFrame:
    """Map each price to a partial aggregate. Per-market groups are too small to pre-aggregate."""
    return get_channel_prices(market_prices).selectExpr(
        *CHANNEL_DAILY_KEY,
        "market_nm",
        "price AS price_sum",
        "price AS min_price",
        "price AS max_price",
        "1L AS record_count",
    )


def _merge_partial_aggregates(market_totals: DataFrame) -> DataFrame:
    return market_totals.groupBy(*CHANNEL_DAILY_KEY, "market_nm").agg(
        F.sum("price_sum").alias("price_sum"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("record_count").alias("record_count"),
    )


def _aggregate_channel_daily(market_totals: DataFrame) -> DataFrame:
    return market_totals.groupBy(*CHANNEL_DAILY_KEY).agg(
        (F.sum("price_sum") / F.sum("record_count")).alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("record_count").alias("record_count"),
        F.count("*").alias("market_count"),
    )


def follow_channel_daily(lake: Lake, market_prices: DataFrame) -> None:
    """Update the lake's `live_channel_daily` table from a stream of shelf prices.

    An exact distinct count of markets requires their names, so the state holds one partial
    aggregate per day, product and market. Each batch is merged into that state, and only the
    affected days are re-aggregated.
    """
    job = StreamJob(lake, "channel-daily")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = job.accumulate(
            _to_partial_aggregates(batch_df),
            batch_id,
            _merge_partial_aggregates,
            *BY_SURVEY_DAY,
            keys=PRODUCT_NAME_COLUMNS,
        )
        lake.table("live_channel_daily").replace_partitions(
            with_created_at(_aggregate_channel_daily(totals))
        )

    job.drain(market_prices.select(*CHANNEL_INPUT_COLUMNS), process_batch)


def update_latest_quotes(
    latest_quotes: DataFrame, market_prices: DataFrame
) -> DataFrame:
    """Merge new shelf prices into the quotes, keeping the two latest survey days per series.

    Older days can never re-enter the result, so the two stored days are the only history needed.
    """
    existing_prices = latest_quotes.selectExpr(
        *SHELF_SERIES,
        "stack(2, last_dt, last_price, prev_dt, prev_price) AS (res_dt, price)",
    )
    recency_window = Window.partitionBy(*SHELF_SERIES).orderBy(F.desc("res_dt"))
    return (
        aggregate_shelf_daily_prices(
            existing_prices.unionByName(
                market_prices.select(*LATEST_QUOTES_INPUT_COLUMNS)
            )
        )
        .select(
            *SHELF_SERIES,
            F.col("res_dt").alias("last_dt"),
            F.col("price").alias("last_price"),
            F.lead("res_dt").over(recency_window).alias("prev_dt"),
            F.lead("price").over(recency_window).alias("prev_price"),
            F.row_number().over(recency_window).alias("recency"),
        )
        .filter("recency = 1")
        .withColumn(
            "direction_tp",
            price_direction_code(F.col("last_price") - F.col("prev_price")),
        )
        .drop("recency")
    )


def follow_latest_quotes(
    lake: Lake, market_prices: DataFrame, buckets: int = 16
) -> None:
    """Update the lake's `latest_quotes` table from a stream of shelf prices.

    The table is hash-partitioned by series, and the number of `buckets` is fixed on the first run.
    Each batch upserts only its own series and rewrites only their buckets. The merge is
    idempotent, so no separate state table is needed.
    """
    job = StreamJob(lake, "latest-quotes")
    quotes_table = lake.table("latest_quotes")
    metadata_path = f"{job.folder}/buckets.json"
    if read_json_metadata(lake.spark, metadata_path) is None:
        write_note(lake.spark, metadata_path, buckets)
    bucket = F.pmod(
        F.xxhash64(*SHELF_SERIES), F.lit(read_json_metadata(lake.spark, metadata_path))
    ).cast("int")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(aggregate_shelf_daily_prices(batch_df)) as prices:
            existing_df = quotes_table.read_partitions(
                prices.select(bucket).distinct().collect()
            )
            series_keys = prices.select(*SHELF_SERIES)
            merged_df = update_latest_quotes(
                existing_df.join(series_keys, [*SHELF_SERIES], "left_semi"), prices
            )
            unchanged_df = existing_df.join(series_keys, [*SHELF_SERIES], "left_anti")
            quotes_table.replace_partitions(
                unchanged_df.unionByName(merged_df.withColumn("bucket", bucket))
            )

    job.drain(market_prices.select(*LATEST_QUOTES_INPUT_COLUMNS), process_batch)


def _utc_day(timestamp_col: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp_col) / _DAY_SECONDS))


def aggregate_hourly_health(responses: DataFrame) -> DataFrame:
    """Aggregate calls, retries, timeouts, errors and response time by feed and UTC hour.

    Responses logged more than once are deduplicated first.
    """
    status = F.col("http_status")
    epoch_hour = F.floor(F.unix_seconds("fetched_at") / _HOUR_SECONDS)
    hour_start = F.timestamp_seconds(epoch_hour * _HOUR_SECONDS)
    return (
        responses.select(*HEALTH_INPUT_COLUMNS)
        .distinct()
        .groupBy("feed", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("call_count"),
            F.count_if(F.col("attempt") > 1).alias("retry_count"),
            F.count_if(status.isNull()).alias("timeout_count"),
            F.count_if(status.between(400, 499)).alias("client_error_count"),
            F.count_if(status >= 500).alias("server_error_count"),
            F.avg("elapsed_ms").alias("avg_elapsed_ms"),
        )
    )


def follow_feed_health(lake: Lake, responses: DataFrame) -> None:
    """Update the lake's `feed_health` table from a stream of responses.

    Duplicate responses have the same fetch day, so recomputing a batch's days catches them all.
    """
    job = StreamJob(lake, "feed-health")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        calls = batch_df.withColumn("fetch_day", _utc_day("fetched_at"))
        deduplicated_df = job.accumulate(
            calls, batch_id, lambda df: df.distinct(), "fetch_day"
        )
        hourly_metrics = aggregate_hourly_health(deduplicated_df)
        output_df = hourly_metrics.withColumn("fetch_day", _utc_day("hour_start"))
        lake.table("feed_health").replace_partitions(output_df)

    job.drain(responses.select(*HEALTH_INPUT_COLUMNS), process_batch)
