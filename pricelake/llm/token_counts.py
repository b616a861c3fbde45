"""Per-document token counts for flat token files that have no index."""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pricelake.llm.columns import add_package_to_worker_path, get_shuffle_partitions
from pricelake.llm.texts import to_list_array
from pricelake.sources.document_tree import open_filesystem
from pricelake.sources.scratch import materialize

_BLOCKS_PER_STRETCH = 256


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list each file's `path` (URI) and `length` (bytes) without opening it."""
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    reader = spark.read.format("binaryFile").options(**options)
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("path"), "length"
    )


def _find_separators(
    batches: Iterator[pa.RecordBatch], end_id: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Read each block independently and add `ends`, the token offset after each separator."""
    for batch in batches:
        for i, block in enumerate(batch.to_pylist()):
            filesystem, path = open_filesystem(block["path"])
            with filesystem.open_input_file(path) as file:
                n_bytes = (block["stop"] - block["first"]) * id_type.itemsize
                data = file.read_at(n_bytes, block["first"] * id_type.itemsize)
            if len(data) != n_bytes:
                raise OSError(f"{block['path']} is shorter than it was listed")
            ends = (
                np.flatnonzero(np.frombuffer(data, id_type) == end_id)
                + block["first"]
                + 1
            )
            yield batch[i : i + 1].append_column(
                "ends", to_list_array(ends, [0, len(ends)])
            )


def _preceding_rows_window(order_by: str, *keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add_block_offsets(blocks: DataFrame) -> DataFrame:
    """Add the count (`before`) and last end (`open_since`) of documents ending in earlier blocks.

    The per-file prefix scan has two levels, within groups of blocks (`stretch`) and across group
    totals, so that no single task has to process every separator of a very large file.
    """

    def zero_if_null(value: Column) -> Column:
        return F.coalesce(value, F.lit(0))

    doc_count = F.size("ends")
    last_end = F.array_max("ends")
    totals = blocks.groupBy("path", "stretch").agg(
        F.sum(doc_count).alias("n"), F.max(last_end).alias("end")
    )
    group_window = _preceding_rows_window("stretch", "path")
    block_window = _preceding_rows_window("first", "path", "stretch")
    group_offsets = totals.select(
        "path",
        "stretch",
        zero_if_null(F.sum("n").over(group_window)).alias("before"),
        zero_if_null(F.max("end").over(group_window)).alias("open_since"),
    )
    return blocks.join(group_offsets, ["path", "stretch"]).withColumns(
        {
            "before": F.col("before")
            + zero_if_null(F.sum(doc_count).over(block_window)),
            "open_since": F.greatest("open_since", F.max(last_end).over(block_window)),
        }
    )


def count_tokens(
    files: DataFrame, end_id: int, id_type: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return `path`, `position`, `start`, `n_tokens` and `terminated` for each document.

    `files` has a `path` and a `length` in bytes, as returned by `list_token_files`. Each file is a
    flat array of ids with NumPy dtype `id_type`. `end_id` terminates a document and counts as one
    of its tokens. `position` is the document's zero-based index in the file and `start` its token
    offset. Files are read in blocks of `block_tokens`, so a document may span any number of tasks.

    Consecutive separators produce an empty document of one token. Ids after the last separator
    form a document with `terminated` false, and a trailing partial id is ignored. Duplicate paths
    are read once. Empty files and rows with a null path or length produce no output.
    """
    spark = files.sparkSession
    id_type = np.dtype(id_type)
    if block_tokens < 1 or not np.iinfo(id_type).min <= end_id <= np.iinfo(id_type).max:
        raise ValueError(
            f"Blocks must hold a token, and the end id must fit into {id_type}"
        )
    add_package_to_worker_path(spark)
    sizes = files.groupBy("path").agg(
        F.expr(f"max(length) div {id_type.itemsize}").alias("size")
    )
    block_starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_tokens))
    )
    blocks = (
        sizes.filter("path IS NOT NULL AND size > 0")
        .withColumn("first", block_starts)
        .withColumn("stop", F.least(F.col("first") + block_tokens, "size"))
        .withColumn(
            "stretch", F.expr(f"first div {block_tokens * _BLOCKS_PER_STRETCH}")
        )
        .repartition(get_shuffle_partitions(spark), "path", "first")
    )
    scan = functools.partial(_find_separators, end_id=end_id, id_type=id_type)
    schema = f"{blocks.schema.toDDL()}, ends array<long>"
    with_offsets = _add_block_offsets(
        materialize(blocks.mapInArrow(scan, schema), "separators")
    )

    has_unterminated = (F.col("stop") == F.col("size")) & ~F.array_contains(
        "ends", F.col("size")
    )
    ends = F.when(has_unterminated, F.array_append("ends", F.col("size"))).otherwise(
        F.col("ends")
    )
    starts = F.array_prepend("ends", F.col("open_since"))
    spans = F.posexplode(F.arrays_zip(starts.alias("start"), ends.alias("end")))
    with_counts = with_offsets.withColumn("closed", F.size("ends"))
    documents = with_counts.select(
        "path", "before", "closed", spans.alias("place", "span")
    )
    return documents.filter("span.end IS NOT NULL").select(
        "path",
        (F.col("before") + F.col("place")).alias("position"),
        F.col("span.start").alias("start"),
        (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
        (F.col("place") < F.col("closed")).alias("terminated"),
    )
