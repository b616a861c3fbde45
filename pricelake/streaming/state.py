"""Streaming state persisted between micro-batches.

Without a watermark, Spark's state store could never evict entries. The jobs store their state in a
Parquet table instead, and each batch reads only the partitions it affects.
"""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.sources.folders import read_json_metadata, write_note
from pricelake.sources.parquet import ParquetTable, Partition


def _partition_key(partition: Partition) -> str:
    return "/".join(map(str, partition))


class StateTable:
    """A table with at most one partition per day, committed atomically with its `notes` metadata.

    Each partition alternates between two directories (slots). New rows are staged in the inactive
    slot and committed by writing a small manifest, so a failure in between leaves the previous
    state intact. The number of directories does not grow with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        schema: StructType,
        *partition_cols: str,
    ):
        schema_with_slot = StructType([*schema]).add("slot", "integer")
        self._table = ParquetTable(
            spark, f"{state_dir}/rows", schema_with_slot, (*partition_cols, "slot")
        )
        self._manifests = [f"{state_dir}/manifest-{index}.json" for index in (0, 1)]
        manifests = filter(
            None, (read_json_metadata(spark, path) for path in self._manifests)
        )
        self._commits, self._slots, self.notes = max(manifests, default=[0, {}, {}])

    def read(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions, including uncommitted rows staged by this instance."""
        existing = [
            partition
            for partition in partitions
            if _partition_key(partition) in self._slots
        ]
        slot_partitions = [
            (*partition, self._slots[_partition_key(partition)])
            for partition in existing
        ]
        return self._table.read_partitions(slot_partitions).drop("slot")

    def stage(self, df: DataFrame, rebalance: bool = True) -> list[Partition]:
        """Stage replacements for the partitions present in `df`. Call at most once per commit."""
        partition_values = [
            F.expr(f"nvl(string({name}), 'None')")
            for name in self._table.partitions[:-1]
        ]
        slot_zero_keys = [key for key, slot in self._slots.items() if slot == 0]
        inactive_slot = (
            F.concat_ws("/", *partition_values).isin(slot_zero_keys).cast("int")
        )
        staged_df = df.withColumn("slot", inactive_slot)
        written_partitions = self._table.replace_partitions(
            staged_df, rebalance=rebalance
        )
        self._slots |= {
            _partition_key(partition): slot for *partition, slot in written_partitions
        }
        return [tuple(partition) for *partition, _ in written_partitions]

    def commit(self, **metadata: Any) -> None:
        """Commit the staged rows and the given metadata so they are recovered on restart."""
        self._commits, self.notes = self._commits + 1, self.notes | metadata
        manifest = [self._commits, self._slots, self.notes]
        write_note(self._table.spark, self._manifests[self._commits % 2], manifest)
