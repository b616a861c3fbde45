import os
from pathlib import Path

import pytest

from pricelake.lake import Lake
from pricelake.session import build_session
from tests.awkward_export import write_edge_case_export
from tests.builders import dimensions


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use small memory pages and skip local checksum files, as tests run many tiny jobs.
            "spark.buffer.pageSize": "2m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.driver.memory": "2g",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_export(data_root, tmp_path_factory) -> str:
    """Write a small export covering every edge case in the feeds and return its path."""
    export_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_export(data_root / "sf0.001", export_dir)
    return str(export_dir)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def each_export(request, data_root, awkward_export) -> str:
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_export


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def stocked(spark, lake) -> Lake:
    """Return the `lake` fixture seeded with dimension tables for one region and one product."""
    for name, df in dimensions(spark).items():
        lake.table(name).overwrite(df)
    return lake


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
