"""Parquet tables with an explicit schema and partition-level overwrites."""

import datetime
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.schemas import EXPORT_ONLY, TABLES
from pricelake.sources.folders import (
    existing_paths,
    path_exists,
    check_safe_to_overwrite,
)

log = logging.getLogger(__name__)

Partition = tuple[int | str | datetime.date | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REBALANCE_THRESHOLD = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from an export, which has one NAME.parquet file or directory per table."""
    schema = EXPORT_ONLY[name] if name in EXPORT_ONLY else TABLES[name].schema
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from an export, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its exact size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def day_partition(dt: int) -> Partition:
    """Return the (year, month, dt) partition values for a yyyyMMdd integer."""
    return dt // 10000, dt // 100 % 100, dt


def should_rebalance(partitions_per_task: float) -> bool:
    """Return whether writing without a shuffle would produce too many small files."""
    return partitions_per_task > _REBALANCE_THRESHOLD


@dataclass(frozen=True)
class ParquetTable:
    """A table backed by a Parquet directory. All writes except `append` are idempotent."""

    spark: SparkSession
    path: str
    schema: StructType
    partitions: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table's current files. A missing table reads as empty; other errors propagate."""
        return self._read_folders([self.path])

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read partitions by their leading values, without listing other partition directories."""
        return self._read_folders({self._folder(partition) for partition in partitions})

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the entire table with `df`."""
        entry_pattern = (
            f"{self.partitions[0]}=.*" if self.partitions else r"part-.*\.parquet"
        )
        check_safe_to_overwrite(self.spark, self.path, entry_pattern)
        self._write(self._arrange(df, rebalance), "overwrite", "static")
        log.info("Rewrote %s", self.path)

    def copy_from(self, source_df: DataFrame) -> None:
        """Overwrite the table with stored data, shuffling only if tasks span many partitions.

        The check reads only the partition columns.
        """
        partitions_per_task = 0
        if self.partitions:
            tasks_df = source_df.select(*self.partitions).withColumn(
                "task", F.spark_partition_id()
            )
            partitions_per_task = (
                tasks_df.distinct()
                .groupBy("task")
                .count()
                .agg(F.avg("count"))
                .first()[0]
                or 0
            )
        self.overwrite(source_df, should_rebalance(partitions_per_task))

    def clear(self) -> None:
        """Truncate the table."""
        self.overwrite(literal_table(self.spark, [], self.schema))

    def append(self, df: DataFrame) -> list[Partition]:
        """Append `df` to the table and return the partitions written."""
        return self._write_and_list(self._arrange(df), "append")

    def replace_partitions(
        self, df: DataFrame, rebuilt: Iterable[Partition] = (), rebalance: bool = True
    ) -> list[Partition]:
        """Dynamically overwrite the partitions present in `df` and return them.

        `rebuilt` lists partitions that were fully recomputed. Any that exist but have no rows in
        `df` are overwritten with an empty file. Without `rebalance` there is no shuffle, and each
        task writes one file per table partition in its data.
        """
        written = self._write_and_list(self._arrange(df, rebalance), "overwrite")
        data_schema = StructType(
            [field for field in self.schema if field.name not in self.partitions]
        )
        for partition in set(rebuilt).difference(written):
            stale_partition = ParquetTable(
                self.spark, self._folder(partition), data_schema
            )
            if stale_partition.exists():
                stale_partition.clear()
        return written

    def _folder(self, partition: Partition) -> str:
        values = (_NULL_PARTITION if value is None else value for value in partition)
        segments = (
            f"{name}={value}"
            for name, value in zip(self.partitions, values, strict=False)
        )
        return "/".join([self.path, *segments])

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        paths = existing_paths(self.spark, self.path, folders)
        if not paths:
            return literal_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def _arrange(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Select the schema's columns and optionally rebalance to avoid small files and skew."""
        projected_df = df.selectExpr(*self.schema.names)
        if not (self.partitions and rebalance):
            return projected_df
        return projected_df.hint("rebalance", *self.partitions, *self.sort_by)

    def _write_and_list(self, df: DataFrame, mode: str) -> list[Partition]:
        observation = Observation()
        partitions = F.sort_array(F.collect_set(F.struct(*self.partitions))).alias(
            "partitions"
        )
        self._write(df.observe(observation, partitions), mode, "dynamic")
        written = [tuple(partition) for partition in observation.get["partitions"]]
        log.info("Wrote %d partitions of %s (%s)", len(written), self.path, mode)
        return written

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str) -> None:
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partitions, *self.sort_by)
        writer = df.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        writer.partitionBy(*self.partitions).parquet(self.path)
