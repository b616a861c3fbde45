"""Tests for importing files into a lake. All files, including malformed ones, are synthetic."""

import json

import pytest
from py4j.protocol import Py4JJavaError

from pricelake import cli
from pricelake.ingest.planning import explode_product_tree
from pricelake.lake import Lake
from pricelake.plans.imports import import_csv
from pricelake.silver.market import load_market_days
from pricelake.silver.queries import silver_market_prices
from pricelake.sources.document_tree import DocumentTree
from pricelake.sources.parquet import read_tables
from tests.builders import values
from tests.comparison import assert_same_rows


def test_imports_dimension_from_csv_with_byte_order_mark(lake, tmp_path):
    path = tmp_path / "regions.csv"
    for name in ("old", "가온벌"):
        path.write_text(
            f"country_cd,country_nm\r\n0101,{name}\r\n", encoding="utf-8-sig"
        )
        cli.main(["import-csv", lake.root, "region_names", str(path)])
    assert values(lake.read("region_names")) == [("0101", "가온벌")]


def test_invalid_csv_fails_and_leaves_dimension_unchanged(lake, tmp_path):
    path = tmp_path / "regions.csv"
    path.write_text("country_cd,country_nm\n1,North\n")
    import_csv(lake, "region_names", str(path))
    path.write_text("country_nm,country_cd\nSouth,2\n")
    with pytest.raises(Py4JJavaError):
        import_csv(lake, "region_names", str(path))
    assert values(lake.read("region_names")) == [("1", "North")]


def test_imports_code_maps_and_product_tree_from_json(lake, tmp_path):
    varieties = {"06": {"retail_codes": ["04"]}}
    file_contents = {
        "classes.json": {"01": "retail"},
        "categories.json": {"200": "greens"},
        "regions.json": {"0101": "North"},
        "tree.json": {"200": {"products": {"211": {"varieties": varieties}}}},
    }
    for name, content in file_contents.items():
        (tmp_path / name).write_text(json.dumps(content, indent=2))
    *code_map_paths, tree_path = (str(tmp_path / name) for name in file_contents)
    cli.main(["import-code-maps", lake.root, *code_map_paths])
    cli.main(["import-product-tree", lake.root, tree_path])
    assert sorted(values(lake.read("code_names"))) == [
        ("category", "200", "greens"),
        ("product_cls", "01", "retail"),
    ]
    assert values(lake.read("region_names")) == [("0101", "North")]
    products_df = explode_product_tree(lake.read("product_tree"))
    assert values(products_df) == [("tree.json", "200", "211", "06", "04")]


def test_documents_round_trip_through_directory_tree(spark, lake, data_root, tmp_path):
    export_dir = str(data_root / "sf0.001")
    tree_dir = str(tmp_path / "tree")
    target_lake = Lake(spark, str(tmp_path / "other"))
    lake.adopt(export_dir, "api-10", "api-17")
    cli.main(["export-documents", lake.root, tree_dir])
    cli.main(["import-documents", target_lake.root, tree_dir])
    for feed in ("api-10", "api-17"):
        assert_same_rows(target_lake.raw.scan(feed), lake.raw.scan(feed))

    dimensions = read_tables(spark, export_dir, "region_names", "product_dim")
    load_market_days(lake, DocumentTree(spark, tree_dir), *dimensions)
    assert_same_rows(
        lake.read("market_prices"), silver_market_prices(spark, export_dir)
    )
