"""Tests for tables, document stores, file I/O and the catalog. The corrupt files are synthetic."""

import json
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from pricelake.lake import Lake
from pricelake.operators.frames import replace_days
from pricelake.schemas import BY_DAY, build_schema
from pricelake.sources import catalog
from pricelake.sources.code_maps import read_code_map, read_code_sets
from pricelake.sources.csv_files import read_csv_table, write_csv_table
from pricelake.sources.document_tree import DocumentTree
from pricelake.sources.documents import (
    DocumentTable,
    NoRawDayError,
    day_range,
    scan_raw,
)
from pricelake.sources.parquet import day_partition, literal_table
from pricelake.sources.scratch import (
    materialize,
    delete_scratch_folder,
    scratch_path,
    replace_materialized,
)
from tests.builders import (
    row_multiset,
    day,
    document,
    market_key,
    shelf_price,
    table,
    values,
)
from tests.comparison import assert_same_rows


def make_prices_df(spark, *dated_prices: tuple[str, float]):
    return table(
        spark,
        "market_prices",
        [shelf_price(date, price) for date, price in dated_prices],
    )


def files(spark, documents: list[dict]):
    return table(spark, "raw_documents", documents)


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_overwriting_day_partitions_preserves_rest_of_month(spark, lake):
    existing_df = make_prices_df(
        spark, ("2026-01-01", 1), ("2026-01-02", 2), ("2026-01-02", 3)
    )
    incoming_df = make_prices_df(spark, ("2026-01-02", 9), ("2026-02-01", 8))
    target = lake.table("market_prices")
    target.overwrite(existing_df)
    for _ in range(2):
        assert target.replace_partitions(incoming_df) == [
            (2026, 1, 20260102),
            (2026, 2, 20260201),
        ]
        assert row_multiset(target.read(), "price") == Counter([1, 8, 9])
    assert_same_rows(target.read(), replace_days(existing_df, incoming_df))


def test_empty_input_clears_only_explicitly_listed_partitions(spark, lake):
    target = lake.table("market_prices")
    target.overwrite(make_prices_df(spark, ("2026-01-01", 1), ("2026-01-02", 2)))
    files_before = list_parquet_files(target.path)
    assert (
        target.replace_partitions(make_prices_df(spark), [day_partition(20260103)])
        == []
    )
    assert list_parquet_files(target.path) == files_before
    target.replace_partitions(make_prices_df(spark), [day_partition(20260102)])
    assert values(target.read(), "price") == [1]


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, lake, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    lake.table("market_prices").overwrite(make_prices_df(spark, ("2026-01-01", 1)))
    lake.table("market_prices").overwrite(make_prices_df(spark, ("2026-01-02", 2)))
    assert values(lake.read("market_prices"), "price") == [2]


def test_directory_with_unrelated_files_is_never_overwritten(spark, lake):
    notes_path = Path(lake.table("market_prices").path, "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep me")
    prices_df = make_prices_df(spark, ("2026-01-01", 1))
    with pytest.raises(FileExistsError, match="notes.txt"):
        lake.table("market_prices").overwrite(prices_df)
    for target_path in (notes_path.parent, notes_path):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv_table(prices_df, str(target_path))
    assert notes_path.read_text() == "keep me"


def test_importing_export_preserves_existing_history(spark, lake, data_root):
    lake.table("market_prices").overwrite(make_prices_df(spark, ("2026-02-01", 1)))
    lake.adopt(str(data_root / "sf0.001"), "market_prices", "region_names")
    assert values(lake.read("market_prices"), "price") == [1]
    assert not lake.read("region_names").isEmpty()


def test_missing_table_reads_as_empty_but_corrupt_table_raises(lake):
    assert lake.read("region_names").isEmpty()
    table_dir = Path(lake.table("region_names").path)
    table_dir.mkdir(parents=True)
    (table_dir / "part-0.parquet").write_text("not a Parquet file at all")
    with pytest.raises(Py4JJavaError):
        lake.read("region_names").collect()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_scratch_path_has_no_local_fallback_on_cluster():
    def make_mock_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(scratch_path(make_mock_session("local[2]"), "x")).is_absolute()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_mock_session("yarn"), "x")


@pytest.fixture(params=["store", "tree"])
def home(request, spark, lake, tmp_path):
    return (
        lake.raw if request.param == "store" else DocumentTree(spark, tmp_path.as_uri())
    )


def test_landing_upserts_documents_by_object_key(spark, home):
    north_key = market_key("2026-01-09", "1")
    south_key = market_key("2026-01-09", "2")
    home.land(
        "api-17", files(spark, [document(north_key, "[1]"), document(south_key, "[2]")])
    )
    home.land(
        "api-17",
        files(spark, [document(north_key, "[4]", 2), document(north_key, "[3]", 1)]),
    )
    stored_rows = values(home.scan("api-17"), "object_key", "payload")
    assert dict(stored_rows) == {north_key: "[4]", south_key: "[2]"}


def test_scan_is_consistent_across_document_sources(spark, home):
    documents = [
        document(market_key("2026-01-08"), '[\n"배추"\n]'),
        document("raw/api-17/dt=2026-01-09/country=07/resent.json", "{}"),
        document(market_key("2026-01-09") + ".tmp", "[]"),
        document(market_key("2026-01-09", "cut"), "[{"),
        document(market_key("2026-01-10"), "[]"),
        document(market_key("2026-13-01"), "[]"),
    ]
    documents_df = files(spark, documents)
    home.land("api-17", documents_df)
    two_days = day_range(day("2026-01-08"), day("2026-01-09"))
    for source in (home, DocumentTable(documents_df)):
        scanned_df = scan_raw(source, "api-17", two_days)
        assert row_multiset(scanned_df, "country_cd", "kind_cd", "payload") == Counter(
            [("1", "06", '[\n"배추"\n]'), ("07", None, "{}")]
        )
        assert scan_raw(source, "api-17").count() == 3
        assert scan_raw(source, "api-17", day("2020-01-01")).isEmpty()
        assert source.latest_day("api-17") == 20260110
        with pytest.raises(NoRawDayError):
            source.latest_day("api-10")


def test_landing_duplicate_or_stale_documents_writes_no_files(spark, lake):
    key = market_key("2026-01-09")
    newer_doc = document(key, "[2]", 2)
    older_doc = document(key, "[1]", 1)
    unrelated_doc = document("raw/api-17/notes.txt", "hello")
    assert lake.raw.land("api-17", files(spark, [newer_doc, unrelated_doc])) == [
        20260109
    ]
    files_before = list_parquet_files(lake.root)
    assert lake.raw.land(
        "api-17", files(spark, [newer_doc, older_doc, unrelated_doc])
    ) == [20260109]
    assert list_parquet_files(lake.root) == files_before


def test_fetched_document_supersedes_imported_one_regardless_of_timestamp(spark, lake):
    key = market_key("2026-01-09")
    lake.raw.land("api-17", files(spark, [document(key, "[1]", 99)]))
    fetched_df = files(spark, [document(key, "[2]", 1)])
    lake.raw.land(
        "api-17", fetched_df.withColumn("response_id", F.lit(5).cast("bigint"))
    )
    assert values(lake.raw.read("api-17"), "payload") == ["[2]"]


def test_scan_includes_hidden_and_special_character_paths(spark, home):
    suffixes = ["_retry.json", ".old.json", "_late/data.json", "a b/c/d/e/*%20é.json"]
    keys = [f"raw/api-17/dt=2026-01-09/{suffix}" for suffix in suffixes]
    home.land("api-17", files(spark, [document(key, "[]") for key in keys]))
    assert row_multiset(scan_raw(home, "api-17", 20260109), "object_key") == Counter(
        keys
    )


@pytest.mark.parametrize("own", [True, False], ids=["made in this run", "given"])
def test_interrupted_compaction_recovers_without_data_loss(
    spark, lake, monkeypatch, own
):
    def inject_failure(*_):
        raise RuntimeError("stopped for the test")

    store = Lake.scratch(spark).raw if own else lake.raw
    duplicate_key = market_key("2026-01-09")
    unique_key = market_key("2026-01-08")
    versions = [
        document(duplicate_key, text, n)
        for n, text in [(1, "[1, 1]"), (2, "배"), (2, "배")]
    ]
    store.land("api-17", files(spark, [*versions, document(unique_key, "[]")]))
    expected = Counter([(duplicate_key, "배"), (unique_key, "[]")])
    files_before = list_parquet_files(store.root)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr("pricelake.sources.raw_store.write_note", inject_failure)
        store.compact("api-17")
    assert row_multiset(store.read("api-17"), "object_key", "payload") == expected

    for expected_dropped in [(2, 9), (0, 0)]:
        stats = row_multiset(
            store.compact("api-17"), "payload_bytes", "dropped_count", "dropped_bytes"
        )
        assert stats == Counter([(3, *expected_dropped), (2, 0, 0)])
        assert (
            row_multiset(store.versions("api-17"), "object_key", "payload") == expected
        )
    assert values(store.scan("api-17", 20260109), "payload") == ["배"]
    assert files_before & list_parquet_files(store.root) == (
        set() if own else files_before
    )


def test_cleanup_deletes_only_owned_scratch_directories(spark, tmp_path):
    original_df = materialize(spark.range(3), "numbers")
    scratch_dir = Path(original_df.inputFiles()[0].removeprefix("file:")).parent
    assert not delete_scratch_folder(
        spark, f"{scratch_dir}/.."
    ) and not delete_scratch_folder(spark, str(tmp_path))
    assert (
        replace_materialized(
            original_df, original_df.filter("id > 0"), "numbers"
        ).count()
        == 2
    )
    assert (
        not scratch_dir.exists() and scratch_dir.parent.exists() and tmp_path.exists()
    )


def test_document_tree_rejects_path_traversal_and_malformed_keys(spark, tmp_path):
    suffixes = [
        "../../../escaped.json",
        "a\\b.json",
        "/x.json",
        "./x.json",
        "x/",
        "ok.json",
    ]
    documents_df = files(
        spark, [document(f"raw/api-17/{suffix}", "{}") for suffix in suffixes]
    )
    assert DocumentTree(spark, str(tmp_path / "tree")).land("api-17", documents_df) == 5
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["ok.json"]


def test_csv_export_round_trips_special_characters_and_is_idempotent(spark, tmp_path):
    texts = [
        "007",
        'a, "b"',
        "a\nb",
        "a\r\nb",
        " a ",
        "\\",
        "#a",
        "\u1100\u1161",
        "null",
        None,
    ]
    schema = build_schema("market_nm res_dt price")
    df = literal_table(
        spark, [(text, day("2026-01-02"), 0.1) for text in [*texts, ""]], schema
    )
    for _ in range(2):
        write_csv_table(df, str(tmp_path / "export"))
    expected = Counter((text, day("2026-01-02"), 0.1) for text in [*texts, None])
    assert (
        row_multiset(read_csv_table(spark, str(tmp_path / "export"), schema))
        == expected
    )


def test_code_maps_are_read_from_json_objects_with_dynamic_keys(spark, tmp_path):
    path = tmp_path / "map.json"
    path.write_text(json.dumps({"01": "가온벌", "a.b": "Hill", "02": "Hill"}, indent=1))
    assert row_multiset(read_code_map(spark, str(path), ["Hill"]), "code") == Counter(
        ["a.b", "02"]
    )
    codes_df = read_code_sets(spark, {"region": str(path), "category": str(path)})
    assert values(codes_df.filter("major_yn")) == [("region", "01", "가온벌", True)]
    with pytest.raises(FileNotFoundError, match="missing.json"):
        read_code_map(spark, str(tmp_path / "missing.json"))


def test_registration_is_idempotent_and_sets_column_comments(spark, lake):
    lake.table("market_prices").overwrite(
        make_prices_df(spark, ("2026-01-01", 1), ("2026-01-01", 2))
    )
    for _ in range(2):
        lake.register("twice", ("market_prices",))
        counts_df = catalog.count_rows_by_partition(spark, "twice.market_prices")
        assert values(counts_df) == [(2026, 1, 20260101, 2)]
    assert all(
        column.description
        for column in spark.catalog.listColumns("twice.market_prices")
    )


def test_only_full_sync_drops_stale_partitions(spark, lake):
    table_name = "synced.market_prices"
    lake.table("market_prices").overwrite(
        make_prices_df(spark, ("2026-01-01", 1), ("2026-01-02", 2))
    )
    lake.register("synced", ("market_prices",))
    lake.table("market_prices").overwrite(
        make_prices_df(spark, ("2026-01-02", 2), ("2026-01-03", 3))
    )

    def list_registered_days() -> list[int]:
        return sorted(
            dt % 100 for dt in values(catalog.list_partitions(spark, table_name), "dt")
        )

    assert list_registered_days() == [1, 2]
    catalog.sync_partitions(spark, table_name)
    assert list_registered_days() == [1, 2, 3]
    catalog.sync_partitions(spark, table_name, drop_vanished=True)
    assert list_registered_days() == [2, 3]


def test_registration_fails_on_schema_mismatch(spark, lake):
    drifted_df = make_prices_df(spark, ("2026-01-01", 1)).withColumn(
        "price", F.lit("1")
    )
    drifted_df.write.partitionBy(*BY_DAY).parquet(lake.table("market_prices").path)
    with pytest.raises(catalog.SchemaMismatchError, match="price"):
        lake.register("drifted", ("market_prices",))


def test_managed_table_is_never_dropped(spark, lake):
    spark.range(3).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(lake.table("market_prices"), "someone_elses")
    assert spark.table("someone_elses").count() == 3
