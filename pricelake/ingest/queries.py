"""Ingestion jobs over exported data. Each writes to a scratch lake and reports what was stored."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.domain import (
    BACKFILL,
    CATEGORY_FEED,
    ECO_FEED,
    MAJOR_CITIES,
    MARKET_FEED,
    REGION_FEED,
    SCHEDULED,
)
from pricelake.functions.documents import DOCUMENT, struct_ddl, with_parsed_document
from pricelake.ingest import planning
from pricelake.ingest.fetching import get_current_outcomes
from pricelake.ingest.landing import (
    REGION_TAG,
    with_eco_object_key,
    land_responses,
    landing_audit,
)
from pricelake.ingest.recordings import replay_fetches
from pricelake.ingest.validation import validate_responses
from pricelake.lake import Lake
from pricelake.sources.documents import exported_documents
from pricelake.sources.parquet import read_table, read_tables
from pricelake.sources.scratch import materialize


def _read_responses(
    spark: SparkSession, data_dir: str, run_mode: str | None = None
) -> DataFrame:
    responses = read_table(spark, data_dir, "feed_responses")
    return responses.filter(F.col("run_mode") == run_mode) if run_mode else responses


def _load_request_targets(
    spark: SparkSession, data_dir: str, cities: planning.Cities
) -> DataFrame:
    dimensions = read_tables(
        spark, data_dir, "code_names", "region_names", "product_tree"
    )
    return planning.build_request_targets(*dimensions, cities)


def _land_and_read_documents(responses: DataFrame, feed: str) -> DataFrame:
    """Land the responses in an empty store and return the parsed documents."""
    store = Lake.scratch(responses.sparkSession).raw
    land_responses(store, responses, [feed])
    return with_parsed_document(store.read(feed), "payload")


def _land_backfill(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Upsert a backfill and return all of the feed's documents. `existed` flags prior keys."""
    existing_documents = exported_documents(spark, data_dir).of_feed(feed)
    store = Lake.scratch(spark).raw
    store.land(feed, existing_documents)
    land_responses(store, _read_responses(spark, data_dir, BACKFILL), [feed])
    existing_keys = existing_documents.select(
        "object_key", F.lit(True).alias("existed")
    )
    return (
        store.read(feed)
        .join(existing_keys, "object_key", "left")
        .fillna(False, "existed")
    )


def _category_item_count() -> Column:
    items = DOCUMENT["data"]["item"]
    return F.coalesce(items.length(), items.is_object().cast("int")).alias("item_count")


def plan_feed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scheduled requests for each recorded run date."""
    schedule = planning.build_feed_schedule(_read_responses(spark, data_dir))
    return planning.build_request_grid(
        schedule, _load_request_targets(spark, data_dir, MAJOR_CITIES)
    )


def plan_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests needed to cover each recorded backfill range in all listed regions."""
    schedule = planning.build_backfill_schedule(
        planning.get_backfill_ranges(_read_responses(spark, data_dir))
    )
    return planning.build_request_grid(
        schedule, _load_request_targets(spark, data_dir, cities=None)
    )


def plan_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that each recorded run must fetch and clean."""
    return planning.compute_load_windows(_read_responses(spark, data_dir))


def flatten_product_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the product tree to one row per file, category, item, kind and retail grade."""
    return planning.explode_product_tree(read_table(spark, data_dir, "product_tree"))


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded responses under the retry policy and return each request's outcome."""
    fetch_log = Lake.scratch(spark).table("fetch_outcomes")
    replay_fetches(fetch_log, _read_responses(spark, data_dir))
    return get_current_outcomes(fetch_log.read()).select(
        "request_id",
        "feed",
        "outcome",
        "attempts",
        "response_id",
        "http_status",
        "body",
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and reason for each recorded response."""
    validation_results = validate_responses(_read_responses(spark, data_dir))
    return validation_results.select(
        "response_id", "feed", "accepted", "reason"
    ).distinct()


def collect_category_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land scheduled category feed responses and return one row per document."""
    documents = _land_and_read_documents(
        _read_responses(spark, data_dir, SCHEDULED), CATEGORY_FEED
    )
    return documents.select("object_key", "response_id", _category_item_count())


def backfill_category_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a category feed backfill into the store and return one row per written key."""
    documents = _land_backfill(spark, data_dir, CATEGORY_FEED).filter(
        F.col("response_id").isNotNull()
    )
    return with_parsed_document(documents, "payload").select(
        "object_key",
        "response_id",
        _category_item_count(),
        F.col("existed").alias("replaced"),
    )


def collect_region_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land region feed responses, tagged with their region, and return one row per document."""
    return _land_and_read_documents(
        _read_responses(spark, data_dir), REGION_FEED
    ).select(
        "object_key",
        "response_id",
        DOCUMENT[REGION_TAG].text().alias("country_cd"),
        DOCUMENT["price"].length().alias("item_count"),
    )


def collect_market_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land scheduled market feed responses as daily documents and return one row per element."""
    documents = _land_and_read_documents(
        _read_responses(spark, data_dir, SCHEDULED), MARKET_FEED
    )
    elements = DOCUMENT.read(
        f"array<{struct_ddl(['countyname', 'marketname', 'price'])}>"
    )
    return documents.select(
        "*", F.posexplode(elements).alias("position", "element")
    ).select(
        "object_key",
        "position",
        "response_id",
        "element.countyname",
        "element.marketname",
        F.col("element.price").alias("price_text"),
    )


def backfill_market_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a market feed backfill and mark each stored key as new, replaced or kept."""
    is_backfilled = F.col("response_id").isNotNull()
    documents = _land_backfill(spark, data_dir, MARKET_FEED)
    documents = documents.withColumn(
        "landed_payload", F.when(is_backfilled, F.col("payload"))
    )
    status = (
        F.when(~is_backfilled, "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("new")
    )
    return with_parsed_document(documents, "landed_payload").select(
        "object_key",
        status.alias("status"),
        "response_id",
        DOCUMENT.length().alias("element_count"),
    )


def collect_eco_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert eco feed documents and return new, overwritten and rejected counts per run."""
    responses = _read_responses(spark, data_dir)
    store = Lake.scratch(spark).raw
    store.land(ECO_FEED, read_table(spark, data_dir, "raw_documents"))
    audit = landing_audit(with_eco_object_key(responses), store.versions(ECO_FEED))
    audit_before_landing = materialize(audit, "landing-audit")
    land_responses(store, responses, [ECO_FEED])
    return audit_before_landing
