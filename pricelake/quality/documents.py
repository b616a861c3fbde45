"""Raw store audits: inventory, completeness and raw-to-silver reconciliation."""

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.domain import MAJOR_CITIES, MARKET_FEED, PRODUCT_CODES, RETAIL
from pricelake.functions.dates import from_date_key
from pricelake.functions.documents import DOCUMENT, with_parsed_document
from pricelake.functions.numbers import lenient_price, strict_price
from pricelake.functions.object_keys import build_key_suffix, extract_key_part
from pricelake.functions.text import null_to_blank, strip
from pricelake.ingest.planning import (
    LEAF_CODES,
    get_distinct_products,
    cross_join_cities,
)
from pricelake.silver.market import (
    flatten_market_prices,
    is_summary,
    extract_market_elements,
)
from pricelake.silver.products import restore_leading_zeros
from pricelake.sources.documents import DocumentSource, day_range, add_path_columns


def summarize_raw_store(documents_df: DataFrame) -> DataFrame:
    """Count files, bytes, non-JSON files and malformed documents per feed and date partition.

    The feed and date are taken verbatim from the object key.
    """
    is_non_json = ~F.col("object_key").endswith(".json")
    is_well_formed = DOCUMENT.is_object() | DOCUMENT.is_list()
    return (
        with_parsed_document(documents_df, "payload")
        .groupBy(
            extract_key_part("^raw/([^/]*)/dt=[^/]*/").alias("feed"),
            extract_key_part("^raw/[^/]*/dt=([^/]*)/").alias("raw_dt"),
        )
        .agg(
            F.count("*").alias("file_count"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
            F.count_if(is_non_json).alias("stray_count"),
            F.count_if(~is_non_json & ~is_well_formed).alias("broken_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def count_price_parse_outcomes(source: DocumentSource) -> DataFrame:
    """Count market prices per raw day as missing, valid, only leniently parsable or invalid."""
    outcome = (
        F.when(null_to_blank(strip("price")).isin("", "-"), "missing")
        .when(F.col("number").isNull(), "junk")
        .when(strict_price("price").isNull(), "spaced")
        .otherwise("clean")
    )
    return (
        flatten_market_prices(source.scan(MARKET_FEED), "price")
        .withColumn("number", lenient_price("price"))
        .groupBy(
            from_date_key(F.col("raw_dt")).alias("raw_day"), outcome.alias("outcome")
        )
        .agg(F.count("*").alias("value_count"), F.sum("number").alias("price_sum"))
    )


def reconcile_market_load_counts(
    source: DocumentSource, product_dim_df: DataFrame
) -> DataFrame:
    """Reconcile each raw day's file and element counts with its expected silver row count.

    All elements of a document belong to the same product, so they are counted without exploding,
    and only one row per day and product is joined to the product dimension.
    """
    elements = F.col("objects")
    summaries = F.filter(elements, lambda element: is_summary(element["countyname"]))
    count_exprs = {
        "file_count": F.count("*"),
        "skipped_files": F.count_if(elements.isNull()),
        "element_count": F.zeroifnull(F.sum(F.array_size(elements))),
        "summary_count": F.zeroifnull(F.sum(F.array_size(summaries))),
    }
    product_counts_df = (
        with_parsed_document(
            add_path_columns(source.scan(MARKET_FEED), MARKET_FEED), "payload"
        )
        .withColumn("objects", F.array_compact(extract_market_elements("countyname")))
        .groupBy("raw_dt", *PRODUCT_CODES)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    match_counts_df = (
        restore_leading_zeros(product_dim_df)
        .groupBy(*PRODUCT_CODES)
        .agg(F.count("*").alias("matches"))
    )
    quote_count = F.col("element_count") - F.col("summary_count")
    rows_per_quote = F.coalesce("matches", F.lit(1))
    return (
        product_counts_df.join(match_counts_df, list(PRODUCT_CODES), "left")
        .groupBy(from_date_key(F.col("raw_dt")).alias("raw_day"))
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.sum(F.when(F.isnull("matches"), quote_count).otherwise(0)).alias(
                "unmatched_count"
            ),
            F.sum(quote_count * (rows_per_quote - 1)).alias("extra_count"),
            F.sum(quote_count * rows_per_quote).alias("silver_count"),
        )
    )


def find_missing_market_ranges(
    source: DocumentSource,
    product_tree_df: DataFrame,
    region_names_df: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
    cities: Iterable[str] = MAJOR_CITIES,
) -> DataFrame:
    """Return the date ranges with no usable market document, per city and product.

    Gaps are derived from the dates that are present, which avoids generating a full date spine.
    """
    code_cols = ("country_cd", *LEAF_CODES)
    series_key = build_key_suffix(
        product_cls_cd=F.lit(RETAIL), **{c: F.col(c) for c in code_cols}
    )
    expected_df = cross_join_cities(
        get_distinct_products(product_tree_df), region_names_df, cities
    )
    actual_df = (
        with_parsed_document(
            source.scan(MARKET_FEED, day_range(start_date, end_date)), "payload"
        )
        .filter(DOCUMENT.length() > 0)
        .groupBy(extract_key_part("(?s)^raw/[^/]*/[^/]*/(.*)").alias("series"))
        .agg(F.sort_array(F.collect_set(from_date_key(F.col("raw_dt")))).alias("days"))
    )
    days = F.coalesce("days", F.array())
    one_day = datetime.timedelta(1)
    gaps = F.zip_with(
        F.array_prepend(days, start_date - one_day),
        F.array_append(days, end_date + one_day),
        lambda prev_day, next_day: F.struct(prev_day + 1, next_day - 1),
    )
    return (
        expected_df.withColumn("series", series_key)
        .join(actual_df, "series", "left")
        .select(*code_cols, F.inline(gaps).alias("start_day", "end_day"))
        .withColumn("day_count", F.datediff("end_day", "start_day") + 1)
        .filter("day_count > 0")
    )
