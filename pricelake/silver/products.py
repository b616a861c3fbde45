"""Prepare the manually maintained product dimension and join feeds to it by codes or number.

The dimension grows with the product range, so no join here forces a broadcast. Spark broadcasts it
automatically while it is small; beyond that, adaptive query execution splits skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricelake.domain import PRODUCT_CODES
from pricelake.operators.cleaning import normalize_codes
from pricelake.schemas import PRODUCT_DIM
from pricelake.sources.csv_files import read_csv_table
from pricelake.sources.parquet import literal_table

Patches = Sequence[Mapping[str, int | str]]

# Products that appear in the region feed but are known to be missing from the dimension.
MISSING_PRODUCTS: Patches = (
    {
        "product_no": 3021,
        "item_cd": "616",
        "kind_cd": "01",
        "rank_cd": "21",
        "rank_nm": "中",
    },
)


def restore_leading_zeros(product_dim: DataFrame) -> DataFrame:
    """Zero-pad the class, kind and grade codes, since spreadsheets strip leading zeros."""
    return normalize_codes(product_dim, pad=("product_cls_cd", "kind_cd", "rank_cd"))


def patch_dimension(product_dim: DataFrame, patches: Patches) -> DataFrame:
    """Append patch rows whose `product_no` is not in the dimension. Omitted columns are null."""
    rows = [[patch.get(name) for name in PRODUCT_DIM.names] for patch in patches]
    patch_df = literal_table(product_dim.sparkSession, rows, PRODUCT_DIM)
    product_numbers = [patch["product_no"] for patch in patches]
    existing_df = product_dim.filter(product_dim["product_no"].isin(product_numbers))
    return product_dim.unionByName(
        patch_df.join(existing_df, "product_no", "left_anti")
    )


def prepare_products(
    product_dim: DataFrame, patches: Patches = MISSING_PRODUCTS
) -> DataFrame:
    """Add missing products to the dimension and restore leading zeros. This is idempotent."""
    return restore_leading_zeros(patch_dimension(product_dim, patches))


def read_products_csv(
    spark: SparkSession, path: str, patches: Patches = MISSING_PRODUCTS
) -> DataFrame:
    """Read and prepare the product dimension from a CSV with a header, keeping codes as strings."""
    return prepare_products(read_csv_table(spark, path, PRODUCT_DIM), patches)


def enrich_by_product_key(rows: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Left join the dimension on all five product codes to add product number, unit and names.

    Unmatched rows are kept with nulls. Duplicate keys in the dimension duplicate the matching rows.
    """
    return rows.join(restore_leading_zeros(product_dim), list(PRODUCT_CODES), "left")


def enrich_by_product_no(
    rows: DataFrame, product_dim: DataFrame, branch: str
) -> DataFrame:
    """Look up `item_cd` and `kind_cd` by product number for `branch`; other branches get nulls."""
    products = prepare_products(product_dim)
    lookup_df = products.selectExpr("product_no AS listed_no", "item_cd", "kind_cd")
    join_condition = (rows["product_no"] == lookup_df["listed_no"]) & (
        rows["branch"] == branch
    )
    return rows.join(lookup_df, join_condition, "left").drop("listed_no")
