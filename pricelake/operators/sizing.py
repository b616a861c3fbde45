"""Partition sizing that keeps each task's data in memory."""

import math

from pyspark.sql import DataFrame

# Aggregating this many rows takes about 200 MB, even if every grouping key is distinct.
ROWS_PER_TASK = 250_000

# A task that sorts or shuffles buffers its entire input, and spills to disk if it does not fit.
# Price data takes up to 30x its file size in memory.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "8m"}


def task_count(df: DataFrame) -> int:
    """Return the number of tasks needed to aggregate `df` in bounded memory. Triggers a count.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
    count. Price data compresses so well that those tasks' hash tables would not fit in memory.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(df.count() / ROWS_PER_TASK))
