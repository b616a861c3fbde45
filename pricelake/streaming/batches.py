"""Helpers for micro-batch stream processing."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricelake.functions.documents import allow_duplicate_json_keys
from pricelake.lake import Lake
from pricelake.operators.frames import cached
from pricelake.operators.sizing import task_count
from pricelake.sources.scratch import scratch_path
from pricelake.streaming.state import StateTable


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job whose checkpoint and state tables share one directory in the lake."""

    lake: Lake
    name: str

    @property
    def folder(self) -> str:
        return f"{self.lake.root}/streams/{self.name}"

    def accumulate(
        self,
        batch_df: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame], DataFrame],
        *partition_cols: str,
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Merge a batch into the state table and return the rows of the affected partitions.

        The state records the last committed batch ID, so a replayed batch is not applied twice.
        `keys` are the columns that `merge` groups by in addition to `partition_cols`. When given,
        a single range repartition serves both the merge and the partitioned write.
        """
        state = StateTable(
            self.lake.spark, f"{self.folder}/state", batch_df.schema, *partition_cols
        )
        with cached(batch_df):
            affected_partitions = batch_df.select(*partition_cols).distinct().collect()
            if affected_partitions and state.notes.get("batch_id") != batch_id:
                combined_df = state.read(affected_partitions).unionByName(batch_df)
                if keys:
                    combined_df = combined_df.repartitionByRange(
                        task_count(combined_df), *partition_cols, *keys
                    )
                state.stage(merge(combined_df), rebalance=not keys)
                state.commit(batch_id=batch_id)
        return state.read(affected_partitions)

    def drain(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Process all batches available since the last checkpoint, then stop."""
        allow_duplicate_json_keys(self.lake.spark)
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer.foreachBatch(process_batch).trigger(
            availableNow=True
        ).start().awaitTermination()


def replay(history: DataFrame, batches: int = 3) -> DataFrame:
    """Replay a table as a stream of approximately `batches` micro-batches to backfill a job."""
    spark = history.sparkSession
    path = scratch_path(spark, "replay")
    history.write.option(
        "maxRecordsPerFile", math.ceil(history.count() / batches)
    ).parquet(path)
    file_count = len(spark.read.schema(history.schema).parquet(path).inputFiles())
    reader = spark.readStream.option(
        "maxFilesPerTrigger", math.ceil(file_count / batches)
    )
    return reader.schema(history.schema).parquet(path)
