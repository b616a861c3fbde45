"""External tables in the session's catalog, so that the lake can be queried in SQL by name."""

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.schemas import COLUMNS
from pricelake.sources.parquet import ParquetTable


class SchemaMismatchError(ValueError):
    """Raised when a table's catalog schema does not match the schema of its data files."""


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(f"Not a plain table or namespace name: {name!r}")
    return ".".join(f"`{part}`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_columns(spark: SparkSession, name: str) -> list[str]:
    description = spark.sql(
        f"DESCRIBE TABLE EXTENDED {_quote_identifier(name)} AS JSON"
    ).first()[0]
    return json.loads(description).get("partition_columns", [])


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(location)}"
    )


def register_table(table: ParquetTable, name: str) -> None:
    """Register `table` as external table `name`, with column comments and existing partitions.

    An existing external table definition is replaced without touching any files. A managed table
    with that name raises `ValueError`, because dropping it would delete its data.
    """
    spark = table.spark
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{name} exists and is not an external table")
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()} COMMENT {_quote_literal(COLUMNS[field.name][1])}"
        for field in table.schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partitions)})" if table.partitions else ""
    )
    spark.sql(f"DROP TABLE IF EXISTS {_quote_identifier(name)}")
    spark.sql(
        f"CREATE TABLE {_quote_identifier(name)} ({columns_ddl}) USING parquet {partition_clause} "
        f"LOCATION {_quote_literal(table.path)}"
    )
    _verify_schema(table, name)
    if table.partitions:
        sync_partitions(spark, name)


def _verify_schema(table: ParquetTable, name: str) -> None:
    """Validate the catalog schema against the file schema, or the declared one for empty tables."""
    spark = table.spark
    catalog_types = dict(spark.table(name).dtypes)
    expected = {field.name: field.dataType.simpleString() for field in table.schema}
    if not table.read().isEmpty():
        partition_types = {column: expected[column] for column in table.partitions}
        # Market price loads write `raw_dt` for internal use; it is not part of the table schema.
        internal_cols = {"raw_dt"} - expected.keys()
        expected = (
            dict(spark.read.parquet(table.path).drop(*internal_cols).dtypes)
            | partition_types
        )
    if catalog_types != expected:
        differences = sorted(catalog_types.items() ^ expected.items())
        raise SchemaMismatchError(f"{name} and its files differ in {differences}")


def sync_partitions(
    spark: SparkSession, name: str, drop_vanished: bool = False
) -> None:
    """Register new partitions, and optionally drop those whose directories no longer exist."""
    mode = "SYNC" if drop_vanished else "ADD"
    spark.sql(f"MSCK REPAIR TABLE {_quote_identifier(name)} {mode} PARTITIONS")


def refresh_definition(table: ParquetTable, name: str) -> None:
    """Sync partitions and refresh cached metadata for `name`, if it is registered."""
    if table.spark.catalog.tableExists(name):
        if table.partitions:
            sync_partitions(table.spark, name, drop_vanished=True)
        table.spark.catalog.refreshTable(name)


def read_registered(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Read a registered table after syncing its partitions with the file system."""
    name = f"{namespace}.{table}"
    if _partition_columns(spark, name):
        sync_partitions(spark, name, drop_vanished=True)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Return the partitions currently registered in the catalog, as typed columns."""
    values = F.str_to_map("partition", F.lit("/"), F.lit("="))
    types = dict(spark.table(name).dtypes)
    typed_cols = [
        values[c].try_cast(types[c]).alias(c) for c in _partition_columns(spark, name)
    ]
    return spark.sql(f"SHOW PARTITIONS {_quote_identifier(name)}").select(typed_cols)


def count_rows_by_partition(spark: SparkSession, name: str) -> DataFrame:
    """Return the row count of each registered partition, as read through the catalog."""
    partitions = list_partitions(spark, name)
    counts = (
        spark.table(name)
        .groupBy(partitions.columns)
        .agg(F.count("*").alias("row_count"))
    )
    return partitions.join(counts, partitions.columns, "left").fillna(0, "row_count")
