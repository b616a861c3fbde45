"""The raw store: feed documents keyed by object key, with one Parquet table per feed.

One file per key would create billions of small objects, so documents are stored as rows,
partitioned by raw day. Ingestion is append-only, and readers see the latest version of each key.
An interrupted job therefore cannot corrupt stored data, and a file stream sees every correction.
Different feeds can be ingested concurrently, but each feed supports only one writer at a time.
"""

import logging
import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.domain import FEEDS
from pricelake.operators.frames import cached, join_groups
from pricelake.operators.ranking import first_per_key
from pricelake.schemas import build_schema
from pricelake.sources.documents import (
    Days,
    DocumentTable,
    NoRawDayError,
    day_numbers,
    filter_feed_documents,
)
from pricelake.sources.folders import list_names, read_json_metadata, write_note
from pricelake.sources.parquet import ParquetTable
from pricelake.sources.scratch import materialize, delete_scratch_folder

log = logging.getLogger(__name__)

# Placeholder feed name for keys that match no known feed's prefix.
UNKNOWN_FEED = "unfiled"

_CONTENT_COLUMNS = "object_key landed_at response_id run_date payload"
_COMPLETION_MARKER = "_whole.json"
_LINEAGE_SCHEMA = build_schema("response_id run_date")


def version() -> Column:
    """Build the sort key for document versions, ranking collected ones above imported ones.

    Ties are broken by `run_date` where present, then by `landed_at` and `response_id`.
    """
    is_collected = F.col("response_id").isNotNull().alias("collected")
    return F.struct(is_collected, "run_date", "landed_at", "response_id")


def version_with_position() -> Column:
    """Extend `version` with the file name and row index as tiebreakers for exact duplicates."""
    return F.struct(
        version().alias("version"), "_metadata.file_name", "_metadata.row_index"
    )


def as_versions(documents: DataFrame) -> DataFrame:
    """Select the version columns. `response_id` is null for documents with no source response."""
    missing_fields = [
        field for field in _LINEAGE_SCHEMA if field.name not in documents.columns
    ]
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return documents.withColumns(null_columns).select(*_CONTENT_COLUMNS.split())


def as_corrections(raw_versions: DataFrame) -> DataFrame:
    """Convert versioned object store writes to versions that supersede imported documents."""
    return as_versions(raw_versions.withColumnRenamed("version_id", "response_id"))


def _filter_by_feed(versions: DataFrame, feed: str) -> DataFrame:
    if feed != UNKNOWN_FEED:
        return DocumentTable(versions).of_feed(feed)
    unmatched_df = versions.filter(
        ~F.col("object_key").rlike(f"^raw/({'|'.join(FEEDS)})/")
    )
    return unmatched_df.withColumn("raw_dt", F.lit(None).cast("int"))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each `object_key`, as ordered by `version`."""
    return first_per_key(versions, ["object_key"], [version().desc()])


def _filter_newer_versions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Keep incoming versions newer than all those stored for their key. Reads no stored payloads."""
    latest_df = existing_df.groupBy("object_key").agg(
        F.max(version()).alias("stored_version")
    )
    joined_df = join_groups(incoming_df, latest_df, ["object_key"], "left")
    return joined_df.filter(
        F.isnull("stored_version") | (version() > F.col("stored_version"))
    )


@dataclass(frozen=True)
class RawStore:
    """Versioned documents keyed by `object_key`, each with an optional source `response_id`."""

    spark: SparkSession
    root: str

    def land(self, feed: str, documents: DataFrame) -> list[int]:
        """Append a feed's documents as new versions of their keys and return their raw days.

        Versions no newer than the stored one are skipped, so ingestion is idempotent and its
        order does not affect read results.
        """
        table = self._table(feed)
        incoming_df = _filter_by_feed(as_versions(documents), feed)
        if table.exists():
            with cached(incoming_df):
                partitions = incoming_df.select("raw_dt").distinct().collect()
                table.append(
                    _filter_newer_versions(
                        incoming_df, table.read_partitions(partitions)
                    )
                )
        else:
            partitions = table.append(incoming_df)
        return sorted(raw_dt for (raw_dt,) in partitions if raw_dt is not None)

    def days(self, feed: str) -> list[int]:
        """List the raw days for which the feed has documents."""
        values = (
            n.removeprefix("raw_dt=")
            for n in list_names(self.spark, self._table(feed).path)
        )
        return sorted(int(value) for value in values if value.isdigit())

    def latest_day(self, feed: str) -> int:
        days = self.days(feed)
        if not days:
            raise NoRawDayError(feed)
        return days[-1]

    def versions(self, feed: str, days: Days = None) -> DataFrame:
        """Read all versions, including superseded ones, optionally limited to the given raw days."""
        table = self._table(feed)
        return (
            table.read()
            if days is None
            else table.read_partitions(zip(day_numbers(days)))
        )

    def read(self, feed: str, days: Days = None) -> DataFrame:
        """Read the latest version of each key, optionally limited to the given raw days.

        The few keys with multiple versions are materialized first, using only metadata columns.
        Spark then knows their size and can filter the payloads without shuffling them.
        """
        versions = self.versions(feed, days)
        if versions.isLocal():
            return versions
        indexed_df = versions.withColumn("copy", version_with_position())
        latest_df = indexed_df.groupBy("object_key").agg(
            F.max("copy").alias("winner"), F.count("*").alias("n")
        )
        duplicate_keys = materialize(
            latest_df.filter("n > 1").drop("n"), "contested-keys"
        )
        joined_df = indexed_df.join(duplicate_keys, "object_key", "left")
        deduplicated_df = joined_df.filter("winner IS NULL OR copy = winner")
        return deduplicated_df.select(versions.columns)

    def compact(self, feed: str) -> DataFrame:
        """Write the feed's latest versions to a new table generation and switch to it.

        Returns one row per key: the retained version's `response_id`, `landed_at` and
        `payload_bytes`, plus `dropped_count` and `dropped_bytes` for the other versions.
        A generation becomes visible only once complete, so an interruption loses no data. The old
        one is deleted if it is in this process's scratch space; otherwise its path is logged so
        the lake's owner can delete it once all readers have finished.
        """
        table = self._table(feed)
        payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
        stats_df = (
            table.read()
            .groupBy("object_key", "raw_dt")
            .agg(
                F.max(
                    F.struct(version(), "response_id", "landed_at", payload_bytes)
                ).alias("winner"),
                (F.count("*") - 1).alias("dropped_count"),
                F.sum(payload_bytes).alias("bytes"),
            )
        )
        stats_df = materialize(stats_df, "compaction")
        if not stats_df.filter("dropped_count > 0").isEmpty():
            new_path = (
                f"{self.root}/{feed}.{max(self._generations(feed), default=0) + 1}"
            )
            replace(table, path=new_path).append(self.read(feed))
            write_note(self.spark, f"{new_path}/{_COMPLETION_MARKER}", True)
            if not delete_scratch_folder(self.spark, table.path):
                log.warning("%s has been compacted and is no longer read", table.path)
        return stats_df.selectExpr(
            "object_key",
            *(
                f"winner.{name}"
                for name in ("response_id", "landed_at", "payload_bytes")
            ),
            "dropped_count",
            "bytes - winner.payload_bytes AS dropped_bytes",
        )

    def scan(self, feed: str, days: Days = None) -> DataFrame:
        return filter_feed_documents(self.read(feed, days), feed)

    def stream(self, feed: str, max_files_per_batch: int = 10_000) -> DataFrame:
        """Stream the feed's versions in ingestion order.

        The latest versions are emitted again after a compaction.
        """
        reader = self.spark.readStream.schema(build_schema(_CONTENT_COLUMNS)).options(
            ignoreMissingFiles=True
        )
        reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_batch
        )
        return reader.parquet(self._table(feed).path)

    def _generations(self, feed: str) -> list[int]:
        """List compaction generation numbers, including incomplete ones, newest first."""
        matches = (
            re.fullmatch(rf"{feed}\.(\d+)", n)
            for n in list_names(self.spark, self.root)
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _table(self, feed: str) -> ParquetTable:
        paths = (
            f"{self.root}/{feed}.{generation}" for generation in self._generations(feed)
        )
        committed = (
            path
            for path in paths
            if read_json_metadata(self.spark, f"{path}/{_COMPLETION_MARKER}")
        )
        schema = build_schema(f"{_CONTENT_COLUMNS} raw_dt")
        return ParquetTable(
            self.spark, next(committed, f"{self.root}/{feed}"), schema, ("raw_dt",)
        )
