"""Import manually maintained files and document directories into a lake, and export documents."""

from pyspark.sql import functions as F

from pricelake.domain import FEEDS
from pricelake.lake import Lake
from pricelake.session import run_concurrently
from pricelake.sources.code_maps import read_code_map, read_code_sets
from pricelake.sources.csv_files import read_csv_table
from pricelake.sources.document_tree import DocumentTree
from pricelake.sources.documents import Days


def import_csv(lake: Lake, table_name: str, path: str) -> None:
    """Overwrite a dimension table from a CSV file or directory."""
    lake.replace_dimension(
        table_name, read_csv_table(lake.spark, path, lake.table(table_name).schema)
    )


def import_code_maps(
    lake: Lake, classes_path: str, categories_path: str, regions_path: str
) -> None:
    """Overwrite the code lookup tables from the three JSON mapping files."""
    code_names_df = read_code_sets(
        lake.spark, {"product_cls": classes_path, "category": categories_path}
    )
    region_names_df = read_code_map(lake.spark, regions_path).toDF(
        "country_cd", "country_nm"
    )
    lake.replace_dimension("code_names", code_names_df)
    lake.replace_dimension("region_names", region_names_df)


def import_product_tree(lake: Lake, path: str) -> None:
    """Overwrite the product tree from a JSON file or a directory of JSON files."""
    files_df = lake.spark.read.text(path, wholetext=True)
    product_tree_df = files_df.select(
        "_metadata.file_name", F.col("value").alias("payload")
    )
    lake.replace_dimension("product_tree", product_tree_df)


def import_documents(lake: Lake, tree_root: str, days: Days = None) -> None:
    """Load a directory tree into the raw store. Newer files replace previously imported ones."""
    tree = DocumentTree(lake.spark, tree_root)
    run_concurrently(
        lake.spark, lambda feed: lake.raw.land(feed, tree.read(feed, days)), FEEDS
    )


def export_documents(lake: Lake, tree_root: str, days: Days = None) -> int:
    """Export current documents, one file per key, and return the number of unsafe keys rejected."""
    tree = DocumentTree(lake.spark, tree_root)
    return sum(tree.land(feed, lake.raw.read(feed, days)) for feed in FEEDS)
