"""Directory and metadata file helpers for any Hadoop file system. None of them runs a Spark job."""

import contextlib
import json
import re
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession

# Marker files, checksums and staging directories that Spark writes alongside its output.
_METADATA_FILE_PATTERN = r"_.*|\..*\.crc|\.spark-staging-.*"


def _path_class(spark: SparkSession):
    """Get Hadoop's `Path` by fully qualified name to avoid a classpath search per package level."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = _path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. File system errors propagate to the caller."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def existing_paths(spark: SparkSession, root: str, paths: Iterable[str]) -> list[str]:
    """Filter the given paths under `root` to those that exist."""
    (filesystem, _), path_cls = resolve_hadoop_path(spark, root), _path_class(spark)
    return [path for path in paths if filesystem.exists(path_cls(path))]


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it is missing."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)]


def read_json_metadata(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file, returning None if it is missing or only partially written."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with contextlib.closing(filesystem.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    return json.loads(content) if content.endswith(b"\n") else None


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small single-line JSON file. The trailing newline marks the write as complete."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with contextlib.closing(filesystem.create(hadoop_path)) as stream:
        stream.write(f"{json.dumps(content)}\n".encode())


def check_safe_to_overwrite(
    spark: SparkSession, directory: str, output_pattern: str
) -> None:
    """Raise `FileExistsError` if an overwrite would delete anything other than previous output.

    `output_pattern` is a regex matching that output's data files or partition directories.
    """
    for name in list_names(spark, directory):
        if not re.fullmatch(f"{output_pattern}|{_METADATA_FILE_PATTERN}", name):
            raise FileExistsError(
                f"Not replacing {directory}: {name} is no part of an earlier result"
            )
