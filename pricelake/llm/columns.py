"""Helpers for adding computed columns to a DataFrame with arbitrary existing column names."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.llm.texts import Texts

# Small enough that the arrays derived from a slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the Python workers' PYTHONPATH.

    This is sufficient in local mode. On a cluster, install the package or pass it with --py-files.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with those in `df`, ignoring case."""
    existing_names, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def sanitise_text(text_col: str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def uniform_hash(*cols: Column | str) -> Column:
    """Hash columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_text_columns(
    df: DataFrame,
    text_col: str,
    schema: str,
    compute: Callable[[Texts], Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` using `compute`, which maps texts to one array per column.

    Only the text column is sent to Python, where Arrow batches are split into bounded-size slices.
    """
    add_package_to_worker_path(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in Texts.of(batch).slices(slice_bytes):
                results = zip(compute(texts), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # A generator blocks predicate pushdown, so a filter on the new columns cannot rerun the UDF.
    computed = F.inline(
        F.array(F.arrow_udf(process_batches, output_schema)(sanitise_text(text_col)))
    )
    temp_names = unused_column_names(df, *output_schema.names)
    result_df = df.select("*", computed.alias(*temp_names)).drop(*output_schema.names)
    return result_df.withColumnsRenamed(
        dict(zip(temp_names, output_schema.names, strict=True))
    )
