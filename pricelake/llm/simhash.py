"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002; Manku et al., 2007).

Fingerprints are deduplicated, then bucketed so that any pair within the Hamming radius shares a
bucket. A bit-sliced comparison within each bucket produces edges, which are merged into connected
components. Candidates are never capped or sampled, so the components are exact.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.bit_planes import BITS, build_spanning_forest
from pricelake.llm.columns import (
    add_text_columns,
    unused_column_names,
    add_package_to_worker_path,
)
from pricelake.llm.texts import Texts, offsets_to_segment_ids
from pricelake.operators.components import find_component_roots
from pricelake.operators.frames import join_groups, union_batches
from pricelake.sources.scratch import materialize

SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _hash_shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash and source text index of each shingle."""
    words = texts.words()
    offsets = words.pieces.bounds
    word_ids = np.arange(len(words.pieces))
    joined = np.insert(words.pieces.data, offsets[1:], ord(" ")).tobytes().lower()
    text_ids = offsets_to_segment_ids(words.bounds)
    text_ends = words.bounds[1:][text_ids]
    start_ids = np.flatnonzero(
        (word_ids + shingle_words <= text_ends) | (word_ids == words.bounds[text_ids])
    )
    end_ids = np.minimum(start_ids + shingle_words, text_ends[start_ids])
    starts = offsets[start_ids] + start_ids
    ends = offsets[end_ids] + end_ids - 1
    shingles = (
        joined[start:end] for start, end in zip(starts.data, ends.data, strict=True)
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED))
    return np.fromiter(hashes, "<u8", len(start_ids)), text_ids[start_ids]


def _compute_fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    hashes, text_ids = _hash_shingles(texts, shingle_words)
    # Building a histogram per hash byte takes 8 passes; counting each bit would take 64.
    bin_offsets, n = text_ids * 256, len(texts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=n * 256).reshape(n, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.bincount(text_ids, minlength=n)[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def add_fingerprints(
    docs: DataFrame, shingle_words: int = 3, column: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint` (long): the bitwise majority of the shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. The words of a shingle are joined with
    spaces, and every occurrence counts. A text shorter than `shingle_words` is a single shingle.
    A text with no words, including null, has fingerprint 0. Tied bits are 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return add_text_columns(
        docs,
        column,
        "fingerprint long",
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
    )


def _refine_mask(mask: int, radius: int, agreeing: int) -> list[int]:
    """Extend `mask` so any pair within `radius` that matches on it matches on some returned mask.

    The remaining bits are split into `radius + agreeing` blocks, so at least `agreeing` blocks
    contain no differing bits. Masks are signed to match Spark's long type.
    """
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)]
    free_bits = [value for value in bit_values if not mask & value]
    n_blocks = radius + agreeing
    blocks = [sum(free_bits[i::n_blocks]) for i in range(n_blocks)]
    return [
        mask + sum(selected) for selected in itertools.combinations(blocks, agreeing)
    ]


def _build_bounded_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return `mask`, `key` and `fingerprint` rows, with at most `max_bucket` per (mask, key).

    Oversized buckets are split on additional bits. This terminates after a few iterations because
    the fingerprints are distinct, so a bucket with n unmasked bits holds at most 2**n of them.
    """
    completed = []
    pending = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    refined_masks = {0: _refine_mask(0, radius, agreeing=2)}
    while True:
        lookup = F.map_from_arrays(
            F.lit([*refined_masks]), F.lit([*refined_masks.values()])
        )
        masks = lookup.cast("map<long, array<long>>")[F.col("mask")]
        bucketed = pending.select("fingerprint", F.explode(masks).alias("mask"))
        bucketed = bucketed.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = bucketed.groupBy("mask", "key").agg(F.count("*").alias("size"))
        oversized = materialize(sizes.filter(F.col("size") > max_bucket), "crowded")
        oversized_masks = [
            mask for (mask,) in oversized.select("mask").distinct().collect()
        ]
        if not oversized_masks:
            return union_batches([*completed, bucketed])
        flagged = materialize(
            join_groups(bucketed, oversized, ["mask", "key"], "left"), "buckets"
        )
        completed.append(flagged.filter("size IS NULL").drop("size"))
        pending = flagged.filter("size IS NOT NULL")
        refined_masks = {
            mask: _refine_mask(mask, radius, agreeing=1) for mask in oversized_masks
        }


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each bucket in a sorted partition, buffering buckets that span batches."""

    def build_edges(rows: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [*build_spanning_forest(rows[2], offsets, radius)], ["one", "other"]
        )

    buffered = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        boundaries = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        offsets = np.concatenate([[0], boundaries])
        buffered = rows[:, offsets[-1] :]
        yield build_edges(rows[:, : offsets[-1]], offsets)
    yield build_edges(buffered, np.array([0, buffered.shape[1]]))


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 3, max_bucket: int = 8192
) -> DataFrame:
    """Return edges that transitively connect distinct fingerprints within `radius` bits."""
    if not 0 <= radius < max_bucket.bit_length():
        raise ValueError(
            "The radius cannot be negative, nor max_bucket below 2 ** radius"
        )
    add_package_to_worker_path(fingerprints.sparkSession)
    buckets = _build_bounded_buckets(
        fingerprints.select("fingerprint"), radius, max_bucket
    )
    return (
        buckets.select("mask", "key", "fingerprint")
        .repartition("mask", "key")
        .sortWithinPartitions("mask", "key")
        .mapInArrow(
            functools.partial(_link_buckets, radius=radius), "one long, other long"
        )
    )


def _add_component_roots(
    distinct: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Add `root`, the minimum fingerprint in each component. Fingerprints must be distinct."""
    distinct = materialize(distinct, "distinct-fingerprints")
    roots = find_component_roots(link_fingerprints(distinct, radius, max_bucket))
    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def add_component_ids(
    fingerprints: DataFrame, radius: int = 3, max_bucket: int = 8192
) -> DataFrame:
    """Add `component_id`, the component's minimum `doc_id`, to (`doc_id`, `fingerprint`) rows."""
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    with_roots = _add_component_roots(distinct, radius, max_bucket)
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    component_lookup = join_groups(
        with_roots.drop("doc_id"), component_ids, ["root"]
    ).drop("root")
    return join_groups(
        fingerprints.select("doc_id", "fingerprint"), component_lookup, ["fingerprint"]
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket: int = 8192
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each document.

    Documents are linked if their fingerprints differ in at most `radius` bits, and each component
    is identified by its minimum `doc_id`. Texts are read once and never shuffled. Texts with no
    words form one group. Duplicate rows are preserved, a component with only null ids gets a null
    `component_id`, other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = add_fingerprints(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    return add_component_ids(
        materialize(fingerprints, "fingerprints"), radius, max_bucket
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket: int = 8192
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, with its columns unchanged.

    The row with the smallest `doc_id` (nulls last) is kept. Ties are broken by text hash, then
    arbitrarily. Texts are shuffled only once, because deduplication and the join to the retained
    rows use the same key.
    """
    (key_col,) = unused_column_names(docs, "identity")
    keyed_docs = docs.withColumn(
        key_col, F.concat_ws(":", F.xxhash64("text"), "doc_id")
    )
    fingerprints = add_fingerprints(
        keyed_docs.select("doc_id", key_col, "text"), shingle_words
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key_col)
    distinct = fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    groups = _add_component_roots(distinct, radius, max_bucket).groupBy("root")
    retained_keys = groups.agg(F.min("first")[key_col].alias(key_col)).drop("root")
    return (
        keyed_docs.dropDuplicates([key_col]).join(retained_keys, key_col).drop(key_col)
    )
