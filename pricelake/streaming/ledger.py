"""Persist the parsed rows of a feed's current documents to avoid parsing a version twice."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.lake import Lake
from pricelake.operators.frames import union_batches
from pricelake.sources.documents import filter_feed_documents
from pricelake.sources.parquet import ParquetTable, should_rebalance
from pricelake.sources.raw_store import version_with_position, version
from pricelake.streaming.state import StateTable


class Contribution(NamedTuple):
    """One raw day's contribution to partition `dt` of a cleaned table, or of one `branch` of it.

    The digest changes whenever a contributing document changes.
    """

    raw_dt: int
    branch: str
    dt: int
    digest: int


# Parses scanned documents into rows, preserving `object_key`, `raw_dt` and `version`.
Parser = Callable[[DataFrame], DataFrame]
# Aggregates parsed rows into Contribution columns, given the digest's aggregate expression.
ContributionBuilder = Callable[[DataFrame, Column], DataFrame]


def _with_marker_flag(df: DataFrame, is_marker: bool) -> DataFrame:
    return df.withColumn("is_marker", F.lit(is_marker))


class DocumentLedger:
    """Stores each current document's parsed rows and one marker row, partitioned by raw day.

    The ledger also tracks changed contributions not yet written to the cleaned table. These are
    recorded before that write, so a restarted job can find every day that may be partially written.
    """

    def __init__(
        self, lake: Lake, feed: str, parser: Parser, builder: ContributionBuilder
    ):
        self._lake = lake
        self._feed = feed
        self._parse = parser
        self._share_out = builder
        self._folder = f"{lake.root}/streams/ledgers/{feed}"
        empty_df = lake.raw.versions(feed, days=[])
        parsed_schema = parser(filter_feed_documents(empty_df, feed)).schema
        marker_schema = _with_marker_flag(
            empty_df.select(version().alias("version")), True
        ).schema
        schema = StructType([*parsed_schema, *marker_schema]).toNullable()
        self._state = StateTable(lake.spark, self._folder, schema, "raw_dt")

    @property
    def shares(self) -> set[Contribution]:
        """All contributions from the current documents to the cleaned table."""
        return {Contribution(*entry) for entry in self._state.notes.get("shares", [])}

    @property
    def unwritten(self) -> set[Contribution]:
        """Contributions added or removed since the last call to `mark_written`."""
        return {
            Contribution(*entry) for entry in self._state.notes.get("unwritten", [])
        }

    def mark_written(self) -> None:
        self._state.commit(unwritten=[])

    def rows(self, raw_days: Iterable[int]) -> DataFrame:
        """Return the parsed rows for the given raw days."""
        return self._state.read(zip(raw_days)).filter("NOT is_marker")

    def catch_up(self, raw_days: list[int]) -> None:
        """Parse and store the unprocessed current documents for the given raw days."""
        versions = self._lake.raw.versions(self._feed, raw_days)
        if versions.isLocal():
            return
        indexed_df = filter_feed_documents(
            versions.withColumn("copy", version_with_position()), self._feed, "copy"
        )
        unprocessed_df, changed_days = self._unseen(indexed_df, raw_days)
        if not changed_days:
            return
        markers = unprocessed_df.select("object_key", "raw_dt", "copy.version")
        documents = indexed_df.join(unprocessed_df, ["object_key", "copy"], "left_semi")
        parsed_df = self._parse(documents.withColumn("version", F.col("copy.version")))
        unchanged_df = self._state.read(zip(changed_days)).join(
            unprocessed_df, "object_key", "left_anti"
        )
        merged_df = union_batches(
            [
                unchanged_df,
                _with_marker_flag(parsed_df, False),
                _with_marker_flag(markers, True),
            ]
        )
        self._state.stage(merged_df, should_rebalance(len(changed_days)))
        digest = F.xxhash64(
            F.sum(F.xxhash64("object_key", "version").cast("decimal(38)"))
        )
        recomputed_df = self._share_out(self.rows(changed_days), digest.alias("digest"))
        contributions = {
            Contribution(*row)
            for row in recomputed_df.select(*Contribution._fields).collect()
        }
        contributions |= {
            entry for entry in self.shares if entry.raw_dt not in changed_days
        }
        pending = self.unwritten | (contributions ^ self.shares)
        self._state.commit(shares=sorted(contributions), unwritten=sorted(pending))

    def _unseen(
        self, indexed_df: DataFrame, raw_days: list[int]
    ) -> tuple[DataFrame, list[int]]:
        """Return the key and `copy` of each latest version with no marker, and their raw days.

        No payloads are read. The result is materialized so that Spark knows its size.
        """
        latest_df = indexed_df.groupBy("object_key", "raw_dt").agg(
            F.max("copy").alias("copy")
        )
        markers = self._state.read(zip(raw_days)).filter("is_marker")
        unprocessed_df = latest_df.withColumn("version", F.col("copy.version")).join(
            markers, ["object_key", "version"], "left_anti"
        )
        table = ParquetTable(
            self._lake.spark, f"{self._folder}/unseen-keys", latest_df.schema
        )
        observation = Observation()
        table.overwrite(
            unprocessed_df.observe(observation, F.collect_set("raw_dt").alias("days"))
        )
        return table.read(), sorted(observation.get["days"])
