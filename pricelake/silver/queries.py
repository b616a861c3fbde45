"""Silver jobs over an export. Each writes to a fresh lake and reads its result from that lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.lake import Lake
from pricelake.operators.sizing import SMALL_SPLITS
from pricelake.session import configured
from pricelake.silver.category import CategoryLoadResult, load_category_days
from pricelake.silver.eco import load_eco_days
from pricelake.silver.market import Misdated, load_market_days
from pricelake.silver.products import prepare_products
from pricelake.silver.region import load_latest_snapshot
from pricelake.sources.documents import Days, DocumentTable, exported_documents
from pricelake.sources.parquet import read_table, read_tables


def load_exported_market_days(lake: Lake, data_dir: str) -> list[int]:
    """Clean and load an export's market documents, overwriting every date they reference."""
    dimensions = read_tables(lake.spark, data_dir, "region_names", "product_dim")
    documents = exported_documents(lake.spark, data_dir)
    with configured(lake.spark, SMALL_SPLITS):
        return load_market_days(lake, documents, *dimensions, misdated=Misdated.REPLACE)


def load_exported_category_days(lake: Lake, data_dir: str) -> CategoryLoadResult:
    """Clean an export's category documents and load them into the lake."""
    dimensions = read_tables(lake.spark, data_dir, "code_names", "region_names")
    return load_category_days(
        lake, exported_documents(lake.spark, data_dir), *dimensions
    )


def prepare_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the product dimension for joins: zero-pad codes and add known missing products."""
    return prepare_products(read_table(spark, data_dir, "product_dim"))


def silver_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily category price table from the raw category feed."""
    lake = Lake.scratch(spark)
    load_exported_category_days(lake, data_dir)
    return lake.read("category_prices")


def silver_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily market price table from the raw market feed."""
    lake = Lake.scratch(spark)
    load_exported_market_days(lake, data_dir)
    return lake.read("market_prices")


def silver_region_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main, livestock and grocery snapshots from the region feed's latest raw date."""
    lake = Lake.scratch(spark)
    product_dim = read_table(spark, data_dir, "product_dim")
    load_latest_snapshot(lake, exported_documents(spark, data_dir), product_dim)
    return lake.read("region_branches")


def silver_eco_prices(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Build the weekly eco price table from the raw eco feed."""
    lake = Lake.scratch(spark)
    documents, code_names = read_tables(spark, data_dir, "eco_documents", "code_names")
    load_eco_days(lake, DocumentTable(documents), code_names, days)
    return lake.read("eco_prices")


def merge_market_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw market data into the history by date and return totals per date and region."""
    lake = Lake.scratch(spark).adopt(data_dir, "market_prices")
    loaded_days = load_exported_market_days(lake, data_dir)
    origin = F.when(F.col("dt").isin(loaded_days), "new").otherwise("stored")
    return (
        lake.read("market_prices")
        .groupBy("dt", "country_cd")
        .agg(
            origin.alias("origin"),
            F.count("*").alias("row_count"),
            F.count("price").alias("priced_count"),
            F.sum("price").alias("price_sum"),
        )
    )


def reload_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload raw category data into the history and return daily row counts before and after."""
    lake = Lake.scratch(spark).adopt(data_dir, "category_prices")
    loaded_days = load_exported_category_days(lake, data_dir).days
    history_df = read_table(spark, data_dir, "category_prices")
    before_df = history_df.groupBy("dt").agg(F.count("*").alias("rows_before"))
    after_df = (
        lake.read("category_prices")
        .groupBy("dt")
        .agg(F.count("*").alias("rows_after"), F.sum("base_pr").alias("base_pr_sum"))
    )
    status = (
        F.when(~F.col("dt").isin(loaded_days), "kept")
        .when(F.col("rows_before") == 0, "added")
        .otherwise("replaced")
    )
    counts_df = after_df.join(before_df, "dt", "left").fillna(0, "rows_before")
    return counts_df.select(
        "dt", status.alias("status"), "rows_before", "rows_after", "base_pr_sum"
    )
