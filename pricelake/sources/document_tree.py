"""Raw documents stored as one file per key, for use with tools that expect a directory tree."""

import datetime
import os
import re
import string
import sys
import urllib.parse
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.domain import REGION_FEED
from pricelake.schemas import RAW_DOCUMENTS, build_schema
from pricelake.sources.documents import Days, DocumentTable, NoRawDayError, day_numbers
from pricelake.sources.folders import list_names
from pricelake.sources.parquet import literal_table
from pricelake.sources.raw_store import as_versions, get_latest_versions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Temporary files from in-progress writes. These are the only files the reader skips.
_TEMP_FILE_PATTERN = re.compile(r"\.draft-[0-9a-f]{32}")

# The class, region and category directories under each date are distributed across executors.
_LISTING_DEPTH = 3
_FILES_PER_BATCH = 64

# A key with an empty, "." or ".." segment, a backslash or a control character could allow path
# traversal or produce an invalid path.
_UNSAFE_KEY_PATTERN = r"(^|/)\.{0,2}(/|\z)|[\\\p{Cntrl}]"


def open_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or local path to a file system and a path within it."""
    if not re.match(r"[a-z][a-z0-9]*:/", location):
        return fs.LocalFileSystem(), os.path.abspath(location)
    # Hadoop also uses the s3a and s3n schemes, and leaves non-ASCII characters in URIs unescaped.
    uri = urllib.parse.quote(
        re.sub(r"^s3[an]:", "s3:", location), safe=string.punctuation
    )
    return fs.FileSystem.from_uri(uri)


def _parse_partition_dt(feed: str, dir_name: str) -> int | None:
    """Parse a partition directory name in the feed's format to a date key, or None if invalid."""
    if feed == REGION_FEED:
        return int(dir_name[3:]) if re.fullmatch(r"dt=[0-9]{8}", dir_name) else None
    try:
        day = datetime.date.fromisoformat(dir_name.removeprefix("dt="))
    except ValueError:
        return None
    return day_numbers(day)[0] if dir_name == f"dt={day}" else None


def _expand_prefixes(
    batches: Iterator[pa.RecordBatch], filesystem: fs.FileSystem, root: str
) -> Iterator[pa.RecordBatch]:
    """Expand each prefix into its file and directory keys, up to `_LISTING_DEPTH` levels deep."""

    def list_keys(key: str, depth: int) -> Iterator[str]:
        for entry in filesystem.get_file_info(fs.FileSelector(f"{root}/{key}")):
            child = f"{key}/{entry.base_name}"
            yield from (
                [child] if entry.is_file or depth == 1 else list_keys(child, depth - 1)
            )

    for batch in batches:
        for key in batch["object_key"].to_pylist():
            keys = pa.array(list(list_keys(key, _LISTING_DEPTH)), pa.string())
            yield pa.record_batch([keys], ["object_key"])


def _read_files(
    batches: Iterator[pa.RecordBatch], filesystem: fs.FileSystem, root: str
) -> Iterator[pa.RecordBatch]:
    """Read the file at each key, or all files recursively if the key is a directory."""

    def read_document(entry: fs.FileInfo) -> dict:
        with filesystem.open_input_file(entry.path) as file:
            key = entry.path.removeprefix(f"{root}/")
            mtime_micros = entry.mtime_ns // 1000
            return {"object_key": key, "micros": mtime_micros, "content": file.read()}

    for batch in batches:
        for key in batch["object_key"].to_pylist():
            entries = [filesystem.get_file_info(f"{root}/{key}")]
            if entries[0].type == fs.FileType.Directory:
                entries = filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{key}", recursive=True)
                )
            files = [
                e
                for e in entries
                if e.is_file and not _TEMP_FILE_PATTERN.fullmatch(e.base_name)
            ]
            for offset in range(0, len(files), _FILES_PER_BATCH):
                documents = map(
                    read_document, files[offset : offset + _FILES_PER_BATCH]
                )
                yield pa.RecordBatch.from_pylist(list(documents))


@dataclass(frozen=True)
class DocumentTree:
    """Raw documents stored under ROOT/raw/FEED/dt=DAY/..., at a depth that varies by feed."""

    spark: SparkSession
    root: str

    def read(self, feed: str, days: Days = None) -> DataFrame:
        """Read the feed's files for `days` (default: all) as raw document rows.

        Listing and reading run on the executors. Spark's built-in file sources would list every
        file in one process and skip names that start with `_` or `.`.
        """
        partition_dirs = self._day_folders(feed)
        selected_days = (
            partition_dirs
            if days is None
            else partition_dirs.keys() & day_numbers(days)
        )
        if not selected_days:
            return literal_table(self.spark, [], RAW_DOCUMENTS)
        filesystem, root = open_filesystem(self.root)
        fs_kwargs = {"filesystem": filesystem, "root": root.rstrip("/")}
        key_schema = build_schema("object_key")
        files_df = (
            literal_table(
                self.spark,
                [(partition_dirs[day],) for day in selected_days],
                key_schema,
            )
            .mapInArrow(partial(_expand_prefixes, **fs_kwargs), key_schema)
            .repartition(self.spark.sparkContext.defaultParallelism, "object_key")
            .mapInArrow(
                partial(_read_files, **fs_kwargs),
                "object_key string, micros long, content binary",
            )
        )
        return files_df.select(
            "object_key",
            F.timestamp_micros("micros").alias("landed_at"),
            F.col("content").cast("string").alias("payload"),
        )

    def scan(self, feed: str, days: Days = None) -> DataFrame:
        return DocumentTable(self.read(feed, days)).scan(feed)

    def latest_day(self, feed: str) -> int:
        partition_dirs = self._day_folders(feed)
        if not partition_dirs:
            raise NoRawDayError(feed)
        return max(partition_dirs)

    def land(self, feed: str, documents: DataFrame) -> int:
        """Write the latest document for each key and return the number of unsafe keys rejected.

        Executors write each document to a hidden temporary file and then rename it, so readers
        and retried tasks never see a partial write.
        """
        filesystem, root = open_filesystem(self.root)
        rejected_count = self.spark.sparkContext.accumulator(0)

        def write_files(rows):
            for key, payload, is_unsafe in rows:
                if is_unsafe:
                    rejected_count.add(1)
                    continue
                target_path = f"{root}/{key}"
                parent_dir = target_path.rpartition("/")[0]
                temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
                filesystem.create_dir(parent_dir)
                with filesystem.open_output_stream(temp_path) as file:
                    file.write(payload.encode())
                filesystem.move(temp_path, target_path)

        latest_df = get_latest_versions(
            DocumentTable(as_versions(documents)).of_feed(feed)
        )
        flagged_df = latest_df.select(
            "object_key", "payload", F.col("object_key").rlike(_UNSAFE_KEY_PATTERN)
        )
        flagged_df.foreachPartition(write_files)
        return rejected_count.value

    def _day_folders(self, feed: str) -> dict[int, str]:
        """Map date keys to the feed's partition prefixes, without listing the files under them."""
        names = list_names(self.spark, f"{self.root}/raw/{feed}")
        names_by_day = {_parse_partition_dt(feed, name): name for name in names}
        return {
            day: f"raw/{feed}/{name}"
            for day, name in names_by_day.items()
            if day is not None
        }
