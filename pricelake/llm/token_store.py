"""Storage for a tokenised corpus as Parquet list columns, optimised for partial reads."""

import functools
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.llm.columns import add_package_to_worker_path, sanitise_text
from pricelake.llm.texts import Texts, sizes_to_offsets, to_list_array
from pricelake.llm.tokens import ENCODING_SLICE_BYTES, Vocabulary

_ENCODED_SCHEMA = "n_tokens long, shard_from long, shard_to long, ids array<int>"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding for token ids, and the row group and page sizes used for data skipping.

    Dictionary encoding uses only as many bits per id as the row group's distinct ids require.
    Delta encoding needs no dictionary page, which suits reads of a few documents.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128
    compression: str = "snappy"

    def options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding}")
        return {
            "compression": self.compression,
            # Parquet v2 writes non-dictionary integers as bit-packed deltas.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            # Without a row limit, narrow columns fit in one page and the page index cannot prune.
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary widely, so the writer has to check its limits often.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def _encode_shard(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with its token ids, token count and offsets within the partition."""
    shard_offset = 0
    for batch in batches:
        remaining = batch.drop_columns("text")
        for texts in Texts.of(batch["text"]).slices(ENCODING_SLICE_BYTES):
            ids, offsets = vocabulary.encode(texts)
            rows = remaining[: len(texts)]
            remaining = remaining[len(texts) :]
            yield pa.record_batch(
                {
                    **dict(zip(rows.column_names, rows.columns, strict=True)),
                    "n_tokens": np.diff(offsets),
                    "shard_from": shard_offset + offsets[:-1],
                    "shard_to": shard_offset + offsets[1:],
                    "ids": to_list_array(ids, offsets),
                }
            )
            shard_offset += len(ids)


@dataclass(frozen=True)
class TokenStore:
    """A directory with `tokens` (one file per shard, sorted by `doc_id`) and a `shards` index.

    The index has one row per file and is written last, so a store without it is incomplete.
    """

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        vocabulary: Vocabulary,
        metadata: Sequence[str] = (),
        layout: StorageLayout = StorageLayout(),
    ) -> "TokenStore":
        """Tokenise the documents and write a new store, failing if one already exists.

        Columns listed in `metadata` are nested in a `metadata` struct to avoid name collisions.
        A null or empty text is encoded as just the end id. Null `doc_id` values sort last, and rows
        sharing a `doc_id` are all written, ordered by text hash. Empty input gives an empty store.
        """
        spark = docs.sparkSession
        add_package_to_worker_path(spark)
        metadata_cols = [F.struct(*metadata).alias("metadata")] if metadata else []
        rows = docs.select(
            "doc_id", sanitise_text("text").alias("text"), *metadata_cols
        )
        # The last sort key reduces skew by spreading heavily duplicated rows across shards.
        sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.col("origin")
        shards = (
            rows.withColumn("origin", F.spark_partition_id())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(*rows.columns, F.spark_partition_id().alias("shard"))
        )
        schema = StructType(
            [*shards.drop("text").schema, *StructType.fromDDL(_ENCODED_SCHEMA)]
        )
        encoded = shards.mapInArrow(
            functools.partial(_encode_shard, vocabulary=vocabulary), schema
        )
        encoded.write.options(**layout.options()).parquet(f"{path}/tokens")
        store = cls(spark, path)
        store._index().write.parquet(f"{path}/shards")
        return store

    def shards(self) -> DataFrame:
        """Read `first_doc_id`, `last_doc_id`, `n_docs`, `n_tokens` and `shard_start` by `shard`."""
        return self.spark.read.parquet(f"{self.path}/shards")

    def read(self) -> DataFrame:
        """Read each document's `doc_id`, `start` (token offset), `n_tokens`, `ids` and any metadata.

        Filtering on `doc_id` prunes row groups and pages, and `ids` is only read when selected.
        """
        return self._with_starts(self._tokens())

    def read_tokens(self, start: int, stop: int) -> DataFrame:
        """Read the corpus token range [`start`, `stop`), with one row per document as in `read`.

        The documents at either end are trimmed. Only pages that overlap the range are read.
        """
        shard_start = F.col("shard_start")
        overlaps = (shard_start < stop) & (shard_start + F.col("n_tokens") > start)
        entry = F.struct("shard", "shard_start")
        first, last = (
            self.shards().filter(overlaps).select(F.min(entry), F.max(entry)).first()
        )
        if first is None or start >= stop:
            return self.read().limit(0)
        shard = F.col("shard")
        docs_in_range = self._tokens().filter(
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (F.col("shard_to") > start - first.shard_start))
            & ((shard < last.shard) | (F.col("shard_from") < stop - last.shard_start))
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        trimmed_cols = {"start": slice_start, "n_tokens": length, "ids": ids}
        return self._with_starts(docs_in_range).withColumns(trimmed_cols)

    def _tokens(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/tokens")

    def _index(self) -> DataFrame:
        shards = (
            self._tokens()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                F.count("*").alias("n_docs"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
        running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
        return shards.withColumn("shard_start", running_total - F.col("n_tokens"))

    def _with_starts(self, tokens: DataFrame) -> DataFrame:
        # The broadcast size is bounded: there is at most one shard per shuffle partition.
        joined = tokens.join(
            F.broadcast(self.shards().select("shard", "shard_start")), "shard"
        )
        start = (F.col("shard_start") + F.col("shard_from")).alias("start")
        metadata_cols = ["metadata"] if "metadata" in tokens.columns else []
        return joined.select("doc_id", start, "n_tokens", "ids", *metadata_cols)


def _compute_checksums(lists: pa.Array) -> pa.Array:
    ids = lists.flatten().to_numpy().astype("<i4", copy=False)
    offsets = sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()).tolist()
    return pa.array(
        [zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64()
    )


def ids_checksum(spark: SparkSession, column: str = "ids") -> Column:
    """Return the unsigned CRC-32 of a list of ids, encoded as little-endian 32-bit integers."""
    add_package_to_worker_path(spark)
    return F.arrow_udf(_compute_checksums, "long")(column)
