"""Market feed: one shelf price per day, region, market and product."""

import enum
import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.domain import MARKET_FEED, PRODUCT_CODES, SUMMARY_LABELS, UNKNOWN_REGION
from pricelake.functions.dates import to_date_key
from pricelake.functions.documents import DOCUMENT, struct_ddl, with_parsed_document
from pricelake.lake import Lake
from pricelake.operators.cleaning import (
    add_calendar,
    assemble_dates,
    file_under,
    normalize_prices,
)
from pricelake.operators.frames import (
    cached,
    conform_columns,
    decode_codes,
    collect_distinct_values,
    join_groups,
)
from pricelake.schemas import TRACED_MARKET_PRICES
from pricelake.silver.products import enrich_by_product_key
from pricelake.sources.documents import (
    Days,
    DocumentSource,
    day_numbers,
    lineage_columns,
    add_path_columns,
)
from pricelake.sources.parquet import day_partition, literal_table

log = logging.getLogger(__name__)


class Misdated(enum.StrEnum):
    """How a load handles shelf prices whose survey date differs from the document date."""

    ADD = "add"  # Add them to the existing rows in their survey date's partition.
    SET_ASIDE = "set-aside"  # Quarantine them in `set_aside_prices` for review.
    REPLACE = (
        "replace"  # Overwrite their survey date's partition, even with only a few rows.
    )


def extract_market_elements(*fields: str) -> Column:
    """Extract a parsed document's elements as an array of structs with the given fields.

    The result is null if the document is not a JSON array. Non-object elements are null.
    """
    return DOCUMENT.read(f"array<{struct_ddl(fields)}>")


def flatten_market_prices(documents: DataFrame, *fields: str) -> DataFrame:
    """Return one row per element, with the given fields as strings and the object key's codes."""
    return (
        with_parsed_document(add_path_columns(documents, MARKET_FEED), "payload")
        .withColumn("element", F.explode(extract_market_elements(*fields)))
        .filter(F.col("element").isNotNull())
        .select(*lineage_columns(documents), "country_cd", *PRODUCT_CODES, "element.*")
    )


def is_summary(county_name: Column) -> Column:
    """Return whether an element is a provider-computed average; false for a null county name."""
    return F.coalesce(county_name.isin(*SUMMARY_LABELS), F.lit(False))


def exclude_summary_rows(elements: DataFrame) -> DataFrame:
    """Filter out the provider's summary rows, keeping only shelf prices."""
    return elements.filter(~is_summary(F.col("countyname")))


def extract_dated_quotes(documents: DataFrame, *fields: str) -> DataFrame:
    """Extract shelf quotes, deriving partition columns from the survey date (`raw_dt` if null)."""
    return (
        flatten_market_prices(documents, "countyname", "yyyy", "regday", *fields)
        .transform(exclude_summary_rows)
        .transform(assemble_dates)
        .transform(file_under, F.coalesce(to_date_key("res_dt"), "raw_dt"))
    )


def shelf_quotes(documents: DataFrame) -> DataFrame:
    """Extract dated quotes with market name and price. Later steps need no JSON parsing."""
    quotes = normalize_prices(
        extract_dated_quotes(documents, "marketname", "price"), ["price"]
    )
    return quotes.drop("countyname", "yyyy", "regday")


def enrich_market_prices(
    quotes: DataFrame, region_names: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Enrich shelf quotes with the silver table's name and calendar columns, keeping `raw_dt`."""
    regions = region_names.select("country_cd", "country_nm")
    return (
        decode_codes(quotes, regions, "country_cd", "country_nm", UNKNOWN_REGION)
        .transform(enrich_by_product_key, product_dim)
        .transform(add_calendar)
        .transform(
            conform_columns, {"marketname": "market_nm"}, TRACED_MARKET_PRICES.names
        )
    )


def clean_market_prices(
    documents: DataFrame, region_names: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Clean raw market documents, keeping rows whose price or date cannot be parsed."""
    return enrich_market_prices(
        shelf_quotes(documents), region_names, product_dim
    ).drop("raw_dt")


def rewrite_market_days(
    lake: Lake,
    df: DataFrame,
    raw_days: Collection[int],
    overwrite_days: Collection[int],
    merge_days: Collection[int],
    rebalance: bool = True,
) -> None:
    """Write all rows from `raw_days` that belong to `overwrite_days` and `merge_days`.

    Partitions in `overwrite_days` are fully replaced. Those in `merge_days` keep their existing
    rows, except any previously loaded from the same `raw_days`, which makes the write idempotent.
    """
    table = lake.table("traced_market_prices")
    existing_df = table.read_partitions(map(day_partition, merge_days))
    retained_df = existing_df.filter(
        F.col("raw_dt").isNull() | ~F.col("raw_dt").isin(*raw_days)
    )
    target_partitions = map(day_partition, [*overwrite_days, *merge_days])
    table.replace_partitions(df.unionByName(retained_df), target_partitions, rebalance)


def _record_spillover(
    lake: Lake, date_pairs: set[tuple[int, int]]
) -> set[tuple[int, int]]:
    """Record new `(raw_dt, dt)` pairs whose dates differ and return all recorded pairs."""
    spillover = lake.table("market_spillover")
    existing_pairs = set(map(tuple, spillover.read().collect()))
    new_pairs = {
        (raw_dt, dt) for raw_dt, dt in date_pairs if raw_dt != dt
    } - existing_pairs
    if new_pairs:
        spillover.append(literal_table(lake.spark, new_pairs, spillover.schema))
    return existing_pairs | new_pairs


def _load_with_spillover(lake: Lake, df: DataFrame, days: list[int]) -> list[int]:
    date_pairs = set(map(tuple, df.select("raw_dt", "dt").distinct().collect()))
    raw_days = {raw_dt for raw_dt, _ in date_pairs}.union(days)
    overwrite_days = {dt for raw_dt, dt in date_pairs if raw_dt == dt}
    spillover_days = {
        dt for raw_dt, dt in _record_spillover(lake, date_pairs) if raw_dt in raw_days
    }
    rewrite_market_days(
        lake, df, raw_days, overwrite_days, spillover_days - overwrite_days
    )
    return sorted(overwrite_days | spillover_days)


def _quarantine_rows(
    lake: Lake, df: DataFrame, is_valid: Column, days: list[int]
) -> DataFrame:
    """Quarantine the invalid rows of the given raw days and return the valid rows."""
    lake.table("set_aside_prices").replace_partitions(
        df.filter(~is_valid), rebuilt=zip(days)
    )
    return df.filter(is_valid)


def _overwrite_day_partitions(lake: Lake, df: DataFrame) -> list[int]:
    return [dt for *_, dt in lake.table("traced_market_prices").replace_partitions(df)]


def load_market_days(
    lake: Lake,
    source: DocumentSource,
    region_names: DataFrame,
    product_dim: DataFrame,
    days: Days = None,
    misdated: Misdated = Misdated.ADD,
) -> list[int]:
    """Load the given raw days (all by default) into `market_prices` and return the dates written.

    A raw day that contains prices for its own date fully overwrites that date's partition.
    """
    days = None if days is None else day_numbers(days)
    quotes = shelf_quotes(source.scan(MARKET_FEED, days))
    enriched_df = enrich_market_prices(quotes, region_names, product_dim)
    if misdated == Misdated.REPLACE:
        written_days = _overwrite_day_partitions(lake, enriched_df)
        if days is not None and (
            unrequested_days := sorted(set(written_days).difference(days))
        ):
            log.warning(
                "Elements dated outside their raw day replaced the days %s",
                unrequested_days,
            )
    elif misdated == Misdated.SET_ASIDE:
        with cached(enriched_df):
            valid_df = _quarantine_rows(
                lake, enriched_df, F.col("dt") == F.col("raw_dt"), days or []
            )
            written_days = _overwrite_day_partitions(lake, valid_df)
    else:
        with cached(enriched_df):
            written_days = _load_with_spillover(lake, enriched_df, days or [])
    lake.sync_catalog("market_prices")
    return written_days


def upsert_market_days(
    lake: Lake,
    source: DocumentSource,
    region_names: DataFrame,
    product_dim: DataFrame,
    days: Days,
) -> list[int]:
    """Upsert possibly incomplete raw days into `market_prices` and return the dates written.

    New rows replace only existing rows with the same date, region and product, so keys with no
    response keep their prices. Rows dated outside `days` are quarantined for review.
    """
    days = day_numbers(days)
    merge_keys = ["dt", "country_cd", *PRODUCT_CODES]
    quotes = shelf_quotes(source.scan(MARKET_FEED, days))
    with cached(enrich_market_prices(quotes, region_names, product_dim)) as enriched_df:
        updates_df = _quarantine_rows(lake, enriched_df, F.col("dt").isin(days), days)
        target_partitions = map(
            day_partition, collect_distinct_values(updates_df, "dt")
        )
        existing_df = lake.table("traced_market_prices").read_partitions(
            target_partitions
        )
        retained_df = join_groups(
            existing_df,
            updates_df.select(merge_keys).distinct(),
            merge_keys,
            "left_anti",
        )
        written_days = _overwrite_day_partitions(
            lake, updates_df.unionByName(retained_df)
        )
    lake.sync_catalog("market_prices")
    return written_days
