"""Eco feed: one price per certified product, week, grade and shop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.domain import ECO_FEED, PRODUCT_CODES
from pricelake.functions.dates import from_date_key
from pricelake.functions.documents import DOCUMENT, struct_ddl, with_parsed_document
from pricelake.lake import Lake
from pricelake.operators.cleaning import add_calendar, file_under, normalize_prices
from pricelake.operators.frames import conform_columns
from pricelake.schemas import ECO_PRICES
from pricelake.silver.category import name_class_and_category
from pricelake.sources.documents import Days, DocumentSource, add_path_columns

# Mapping from source item fields to output columns.
FIELDS = {
    "itemname": "item_nm",
    "kindname": "kind_nm",
    "rankname": "rank_nm",
    "unit": "product_cls_unit",
    "marketname": "market_nm",
    "price": "price",
}


def clean_eco_prices(documents: DataFrame, code_names: DataFrame) -> DataFrame:
    """Clean raw eco documents into one row per item, keeping items with no price.

    The document date is used as the partition date.
    """
    return (
        with_parsed_document(add_path_columns(documents, ECO_FEED), "payload")
        .withColumn(
            "item", F.explode(DOCUMENT["data"]["item"].one_or_many(struct_ddl(FIELDS)))
        )
        .filter(F.col("item").isNotNull())
        .select("raw_dt", "country_cd", *PRODUCT_CODES, "item.*")
        .transform(normalize_prices, ["price"])
        .transform(name_class_and_category, code_names)
        .withColumn("res_dt", from_date_key(F.col("raw_dt")))
        .transform(add_calendar)
        .transform(file_under, F.col("raw_dt"))
        .transform(conform_columns, FIELDS, ECO_PRICES.names)
    )


def load_eco_days(
    lake: Lake, source: DocumentSource, code_names: DataFrame, days: Days = None
) -> list[int]:
    """Load the given raw days (all by default) and return the dates written.

    Overwrites each partition that receives rows.
    """
    cleaned_df = clean_eco_prices(source.scan(ECO_FEED, days), code_names)
    written_partitions = lake.table("eco_prices").replace_partitions(cleaned_df)
    lake.sync_catalog("eco_prices")
    return [dt for *_, dt in written_partitions]
