"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from pricelake.sources.folders import resolve_hadoop_path

# Scratch paths allocated by this process. Nothing outside them is ever deleted.
_OWNED_FOLDERS: set[str] = set()
_TABLE_FOLDERS: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return this process's temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="pricelake-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _local_temp_dir().name
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path in the folder that the session names in `spark.checkpoint.dir`.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    path = f"{_get_scratch_root(spark)}/pricelake/{label}-{uuid.uuid4().hex}"
    _OWNED_FOLDERS.add(path)
    return path


def delete_scratch_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a directory only if it is at or under a `scratch_path` owned by this process."""
    segments = folder.split("/")
    prefixes = ("/".join(segments[:depth]) for depth in range(1, len(segments) + 1))
    if ".." in segments or _OWNED_FOLDERS.isdisjoint(prefixes):
        return False
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    filesystem.delete(hadoop_path, True)
    return True


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, which determine whether a later join can broadcast the result.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _TABLE_FOLDERS[materialized_df] = path
    return materialized_df


def replace_materialized(
    previous_df: DataFrame, df: DataFrame, label: str
) -> DataFrame:
    """Materialize `df`, then delete the files of `previous_df` if `materialize` returned it.

    This limits an iterative job's storage to two tables, regardless of the number of iterations.
    """
    materialized_df = materialize(df, label)
    if previous_df in _TABLE_FOLDERS:
        delete_scratch_folder(df.sparkSession, _TABLE_FOLDERS.pop(previous_df))
    return materialized_df
