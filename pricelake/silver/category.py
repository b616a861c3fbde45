"""Category feed: one published price per day, region and product, plus six historical prices."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pricelake.domain import (
    CATEGORY_FEED,
    NATIONWIDE_CODE,
    NATIONWIDE_NAME,
    UNCLASSIFIED,
    UNKNOWN_REGION,
)
from pricelake.functions.dates import from_date_key
from pricelake.functions.documents import DOCUMENT, struct_ddl, with_parsed_document
from pricelake.lake import Lake
from pricelake.operators.cleaning import (
    add_calendar,
    clean_prices,
    file_under,
    trim_text,
)
from pricelake.operators.frames import decode_codes
from pricelake.schemas import CATEGORY_PRICES
from pricelake.sources.documents import (
    Days,
    DocumentSource,
    lineage_columns,
    add_path_columns,
)

log = logging.getLogger(__name__)

# Mappings from source item fields to output columns.
TEXT_FIELDS = {
    "item_name": "item_nm",
    "item_code": "item_cd",
    "kind_name": "kind_nm",
    "kind_code": "kind_cd",
    "rank": "rank_nm",
    "rank_code": "rank_cd",
    "unit": "unit",
    "day1": "base_dt",
    "day2": "prev_1d_dt",
    "day3": "prev_1w_dt",
    "day4": "prev_2w_dt",
    "day5": "prev_1m_dt",
    "day6": "prev_1y_dt",
    "day7": "avg_tp",
}
PRICE_FIELDS = {
    "dpr1": "base_pr",
    "dpr2": "prev_1d_pr",
    "dpr3": "prev_1w_pr",
    "dpr4": "prev_2w_pr",
    "dpr5": "prev_1m_pr",
    "dpr6": "prev_1y_pr",
    "dpr7": "avg_pr",
}


class CategoryLoadResult(NamedTuple):
    """The date partitions a load overwrote and the number of rows dropped for a missing price."""

    days: list[int]
    unpriced_rows: int


def flatten_category_prices(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per item, with string fields and the object key's codes.

    Malformed and empty responses produce no rows.
    """
    fields = TEXT_FIELDS | PRICE_FIELDS
    items = DOCUMENT["data"]["item"].one_or_many(struct_ddl(fields))
    path_columns = (
        *lineage_columns(documents),
        "product_cls_cd",
        "category_cd",
        "country_cd",
    )
    return (
        with_parsed_document(add_path_columns(documents, CATEGORY_FEED), "payload")
        .withColumn("item", F.explode(items))
        .filter(F.col("item").isNotNull())
        .selectExpr(
            *path_columns,
            *[f"item.{field} AS {column}" for field, column in fields.items()],
        )
    )


def drop_unpriced(
    rows: DataFrame, column: str, tally: Observation | None = None
) -> DataFrame:
    """Drop rows with a null price. If given, `tally` counts them as `unpriced` in the same pass."""
    if tally is not None:
        rows = rows.observe(tally, F.count_if(F.col(column).isNull()).alias("unpriced"))
    return rows.filter(F.col(column).isNotNull())


def name_class_and_category(rows: DataFrame, code_names: DataFrame) -> DataFrame:
    """Look up `product_cls_nm` and `category_nm`; unknown codes map to `UNCLASSIFIED`."""
    for code_set in ("product_cls", "category"):
        lookup_df = code_names.filter(F.col("code_set") == code_set).select(
            "code", "code_nm"
        )
        rows = decode_codes(
            rows, lookup_df, f"{code_set}_cd", f"{code_set}_nm", UNCLASSIFIED
        )
    return rows


def clean_category_prices(
    documents: DataFrame,
    code_names: DataFrame,
    region_names: DataFrame,
    tally: Observation | None = None,
) -> DataFrame:
    """Clean raw category documents, using the document date as each row's partition date."""
    return enrich_category_prices(
        priced_items(documents, tally), code_names, region_names
    )


def priced_items(documents: DataFrame, tally: Observation | None = None) -> DataFrame:
    """Flatten documents, parse all price columns and drop items with no current price."""
    items = clean_prices(flatten_category_prices(documents), PRICE_FIELDS.values())
    return drop_unpriced(items, "base_pr", tally)


def enrich_category_prices(
    items: DataFrame, code_names: DataFrame, region_names: DataFrame
) -> DataFrame:
    """Enrich priced items with the silver table's name and calendar columns."""
    regions = region_names.select("country_cd", "country_nm")
    is_nationwide = F.col("country_cd") == NATIONWIDE_CODE
    region_name = F.when(is_nationwide, NATIONWIDE_NAME).otherwise(F.col("country_nm"))
    return (
        trim_text(items, TEXT_FIELDS.values())
        .transform(name_class_and_category, code_names)
        .transform(decode_codes, regions, "country_cd", "country_nm", UNKNOWN_REGION)
        .withColumns(
            {"country_nm": region_name, "res_dt": from_date_key(F.col("raw_dt"))}
        )
        .transform(add_calendar)
        .transform(file_under, F.col("raw_dt"))
        .selectExpr(*CATEGORY_PRICES.names)
    )


def load_category_days(
    lake: Lake,
    source: DocumentSource,
    code_names: DataFrame,
    region_names: DataFrame,
    days: Days = None,
) -> CategoryLoadResult:
    """Load the given raw days (all by default), overwriting each partition that receives rows."""
    observation = Observation()
    cleaned_df = clean_category_prices(
        source.scan(CATEGORY_FEED, days), code_names, region_names, observation
    )
    written_partitions = lake.table("category_prices").replace_partitions(cleaned_df)
    lake.sync_catalog("category_prices")
    result = CategoryLoadResult(
        [dt for *_, dt in written_partitions], observation.get["unpriced"]
    )
    log.info("Dropped %d category rows for lack of a price", result.unpriced_rows)
    return result
