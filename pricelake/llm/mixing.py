"""Mixing sources to target weights by Poisson replication."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.columns import (
    unused_column_names,
    add_package_to_worker_path,
    get_shuffle_partitions,
    uniform_hash,
)
from pricelake.sources.scratch import materialize

# Up to this many entries of distribution tables, about 16 MB, the plan of a mix is broadcast.
MAX_BROADCAST_ENTRIES = 2_000_000

_TAIL_DEVIATIONS = 9
_COPIES_PER_STEP = 4096


def poisson_table(rate: float) -> dict:
    """The Poisson distribution function from the `least` likely count on, as `cdf`.

    Counts further than nine deviations from the mean are too rare for a 53-bit draw to reach.
    Working in logarithms keeps large rates from underflowing.
    """
    if not rate > 0:
        return {"least": 0, "cdf": []}
    reach = _TAIL_DEVIATIONS * (math.sqrt(rate) + 1)
    counts = np.arange(max(0, math.floor(rate - reach)), math.ceil(rate + reach) + 1)
    log_mass = np.concatenate([[0.0], np.cumsum(math.log(rate) - np.log(counts[1:]))])
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return {"least": int(counts[0]), "cdf": (cumulative[:-1] / cumulative[-1]).tolist()}


def _poisson_tables(rates: pa.Array) -> pa.Array:
    table = pa.struct([("least", pa.int64()), ("cdf", pa.list_(pa.float64()))])
    return pa.array([poisson_table(rate) for rate in rates.to_pylist()], table)


def _target_weight(
    weights: Mapping[str | None, float] | None, temperature: float
) -> Column:
    if weights is None:
        return F.pow("size", 1 / temperature)
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    named = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = F.map_from_arrays(F.lit([*named]), F.lit([*named.values()])).cast(
        "map<string,double>"
    )
    weight = F.when(F.col("source").isNull(), weights.get(None, 0.0))
    return F.coalesce(
        weight, F.try_element_at(lookup, F.col("source").cast("string")), F.lit(0.0)
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """One row per `source`: its `size`, its `target` share of the mix and its repetition `rate`.

    Targets follow `weights`, scaled to add up to 1 over the sources that occur; a source without a
    weight gets 0. Without `weights` they follow size to the power 1 / `temperature`, which evens
    out large and small sources. The mix is expected to be `epochs` times as large as the corpus.

    A document's `size` is by default its characters plus one for its end. Null is a source like
    any other, and a null or negative size counts as 0.
    """
    if not (temperature > 0 and 0 <= epochs < math.inf):
        raise ValueError(
            "The temperature must be positive, and the epochs finite and not negative"
        )
    size = F.coalesce(F.length("text"), F.lit(0)) + 1 if size is None else size
    sizes = docs.groupBy("source").agg(F.sum(F.greatest(size, F.lit(0))).alias("size"))
    weight = F.when(F.col("size") > 0, _target_weight(weights, temperature)).otherwise(
        0.0
    )
    sources = materialize(sizes.withColumn("weight", weight), "sources")
    total_size, total_weight = sources.select(F.sum("size"), F.sum("weight")).first()
    target = F.col("weight") / (total_weight or 1.0)
    rate = F.try_divide(target * (epochs * float(total_size or 0)), F.col("size"))
    return sources.select(
        "source",
        "size",
        target.alias("target"),
        F.coalesce(rate, F.lit(0.0)).alias("rate"),
    )


def _build_poisson_lookup(plan: DataFrame) -> DataFrame:
    """Each source with its `poisson_table`. Too many for a broadcast are left to a skew join."""
    add_package_to_worker_path(plan.sparkSession)
    tables = F.arrow_udf(_poisson_tables, "least long, cdf array<double>")
    rows = plan.select(
        "source", tables(F.coalesce(F.col("rate").cast("double"), F.lit(0.0)))
    )
    (entries,) = plan.select(F.sum(2 * _TAIL_DEVIATIONS * (F.sqrt("rate") + 2))).first()
    return F.broadcast(rows) if (entries or 0) <= MAX_BROADCAST_ENTRIES else rows


def _replicate_rows(rows: DataFrame, count: Column, copy: str) -> DataFrame:
    """Each row `count` times, numbered in two steps so that no count becomes one huge array."""
    (times,) = unused_column_names(rows, "times")
    last = F.col(times) - 1
    firsts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(_COPIES_PER_STEP)))
    numbers = F.sequence(F.col(copy), F.least(F.col(copy) + _COPIES_PER_STEP - 1, last))
    steps = rows.withColumn(times, count).withColumn(copy, F.explode(firsts))
    return steps.withColumn(copy, F.explode(numbers)).drop(times)


def _shuffle_globally(rows: DataFrame, draw: str) -> DataFrame:
    """Sort by a uniform draw. Its ranges are known to be even, which saves a sampling pass."""
    partitions = get_shuffle_partitions(rows.sparkSession)
    ranged = rows.repartitionById(
        partitions, F.floor(F.col(draw) * partitions).cast("int")
    )
    return ranged.sortWithinPartitions(draw)


def mix_sources(
    docs: DataFrame, plan: DataFrame, seed: int = 0, annotate: bool = True
) -> DataFrame:
    """Repeat each document a Poisson number of times with its source's rate, in random order.

    `plan` has one `rate` per `source`, as `plan_mix` gives it. A hash of the seed and `doc_id` is
    turned into the count by inverting the distribution function, so the mix and its order do not
    depend on partitioning or on retried tasks. Each copy has a hash of its own to be sorted by, so
    a large source spreads evenly. With `annotate`, the rows get that `shuffle_key` and the number
    of their `copy`, from 0.

    A source that the plan lacks is left out. Rows with equal `doc_id` and source get equal counts,
    and a row without `doc_id` is identified by its text. An empty table stays empty.
    """
    source, table, identity, copy, draw = unused_column_names(
        docs, "source", "table", "id", "copy", "draw"
    )
    tables = _build_poisson_lookup(plan).toDF(source, table)
    unnamed_text = F.when(F.col("doc_id").isNull(), F.col("text"))
    rated = docs.join(tables, F.col("source").eqNullSafe(F.col(source))).withColumn(
        identity, F.xxhash64(F.lit(seed), "doc_id", unnamed_text)
    )
    passed = F.filter(
        F.col(table)["cdf"], lambda share: share <= uniform_hash(identity)
    )
    copies = _replicate_rows(rated, F.col(table)["least"] + F.size(passed), copy)
    drawn = copies.withColumn(draw, uniform_hash(identity, copy)).drop(
        source, table, identity
    )
    mixed = _shuffle_globally(drawn, draw)
    added = {copy: "copy", draw: "shuffle_key"}
    return (
        mixed.drop(*added.values()).withColumnsRenamed(added)
        if annotate
        else mixed.drop(*added)
    )
