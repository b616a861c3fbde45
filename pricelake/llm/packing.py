"""Pack tokenised documents into training sequences, splitting only those that exceed capacity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.llm.columns import (
    add_text_columns,
    unused_column_names,
    add_package_to_worker_path,
)
from pricelake.llm.packing_plan import Seating, plan_batches
from pricelake.llm.texts import (
    Texts,
    sizes_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
)
from pricelake.llm.tokens import ENCODING_SLICE_BYTES, Vocabulary
from pricelake.sources.parquet import literal_table
from pricelake.sources.scratch import materialize

# Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
ID_TYPE = np.dtype("<u4")

_TOKENS_PER_BUCKET = 1 << 21
_MAX_PIECES_PER_BUCKET = 1 << 15


def split_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, column: str = "text"
) -> DataFrame:
    """Tokenise documents and return one row per piece of at most `capacity` tokens.

    The text column is replaced by `piece`, `start`, `length` and `ids`. Every document ends with an
    end-of-document token, so a null or empty text yields one piece of length 1. Only documents
    longer than `capacity` are split, into full pieces and a remainder. `piece` is the zero-based
    piece index and `start` is its token offset within the document.
    """

    def encode_and_split(texts: Texts) -> list[pa.Array]:
        ids, doc_offsets = vocabulary.encode(texts)
        piece_offsets = sizes_to_offsets(-(-np.diff(doc_offsets) // capacity))
        doc_indices = offsets_to_segment_ids(piece_offsets)
        starts = (
            doc_offsets[doc_indices]
            + (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
        )
        buffers = np.append(starts, len(ids)) * ID_TYPE.itemsize, ids.astype(ID_TYPE)
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        )
        return [to_list_array(pieces, piece_offsets)]

    if capacity < 1:
        raise ValueError("The capacity must be at least 1")
    encoded = add_text_columns(
        docs, column, "ids array<binary>", encode_and_split, ENCODING_SLICE_BYTES
    )
    (pieces_col,) = unused_column_names(encoded, "pieces")
    projected = encoded.withColumnRenamed("ids", pieces_col).drop(
        column, "piece", "start", "length"
    )
    exploded = projected.select(
        "*", F.posexplode(pieces_col).alias("piece", "ids")
    ).drop(pieces_col)
    return exploded.withColumns(
        {
            "start": F.col("piece").cast("long") * capacity,
            "length": (F.octet_length("ids") / ID_TYPE.itemsize).cast("long"),
        }
    )


def _rank_by_length(
    pieces: DataFrame, length_counts: dict[int, int], row_id_col: str, rank: str
) -> DataFrame:
    """Assign each piece a zero-based global rank by length, breaking ties pseudo-randomly.

    Frequent lengths are salted into buckets of bounded size. A piece's rank is the number of
    pieces in earlier buckets plus its position within its own bucket.
    """
    length_offset_col, num_buckets_col, bucket_col, offset_col = unused_column_names(
        pieces, "shorter", "buckets", "bucket", "before"
    )
    lengths, counts = np.array(sorted(length_counts.items()), np.int64).reshape(-1, 2).T
    pieces_per_bucket = np.clip(
        _TOKENS_PER_BUCKET // lengths, 1, _MAX_PIECES_PER_BUCKET
    )
    layout = literal_table(
        pieces.sparkSession,
        np.column_stack(
            [lengths, sizes_to_offsets(counts)[:-1], -(-counts // pieces_per_bucket)]
        ).tolist(),
        StructType.fromDDL(
            f"length long, {length_offset_col} long, {num_buckets_col} long"
        ),
    )
    salted = pieces.join(F.broadcast(layout), "length").withColumn(
        bucket_col, F.pmod(F.xxhash64(row_id_col), F.col(num_buckets_col))
    )
    bucket_sizes = salted.groupBy("length", length_offset_col, bucket_col).agg(
        F.count("*").alias(offset_col)
    )
    preceding_rows = F.sum(offset_col).over(
        Window.partitionBy("length").orderBy(bucket_col)
    ) - F.col(offset_col)
    offsets = bucket_sizes.select(
        "length",
        bucket_col,
        (F.col(length_offset_col) + preceding_rows).alias(offset_col),
    )
    position = F.row_number().over(
        Window.partitionBy("length", bucket_col).orderBy(
            F.xxhash64(row_id_col), row_id_col
        )
    )
    ranked = salted.join(offsets, ["length", bucket_col]).withColumn(
        rank, F.col(offset_col) + position - 1
    )
    return ranked.drop(length_offset_col, num_buckets_col, bucket_col, offset_col)


def pack_pieces(pieces: DataFrame, capacity: int, groups: int = 256) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, with no gaps between pieces in a sequence.

    Large pieces are divided into `groups` equal-count groups, rounded up in length within each
    group and packed using the best bin configurations. The rest are placed by best fit. A single
    plan covers the whole table, and only the count per length is collected to build it.

    Only `length` is read; a null or a value outside 1 to `capacity` raises a ValueError. Duplicate
    rows are placed separately, and pieces of equal length are assigned in an order that is stable
    across task retries. Empty input gives empty output.
    """
    add_package_to_worker_path(pieces.sparkSession)
    row_id_col, rank_col, slot_col = unused_column_names(pieces, "row", "rank", "seat")
    unassigned = pieces.drop("sequence_id", "offset")
    stored = materialize(
        unassigned.withColumn(row_id_col, F.monotonically_increasing_id()), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(stored.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )
    plan = Seating.of(plan_batches(length_counts, capacity, groups))

    def assign_slots(ranks: pa.Array) -> pa.Array:
        slots = plan.seats(ranks.to_numpy())
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    assigned = _rank_by_length(stored, length_counts, row_id_col, rank_col).withColumn(
        slot_col, F.arrow_udf(assign_slots, "sequence_id long, offset long")(rank_col)
    )
    return assigned.select("*", f"{slot_col}.*").drop(row_id_col, rank_col, slot_col)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, column: str = "text"
) -> DataFrame:
    """Tokenise, split and pack documents by running `split_pieces` and then `pack_pieces`."""
    return pack_pieces(split_pieces(docs, vocabulary, capacity, column), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `offsets` and `doc_ids`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.offset").alias("offsets"),
        F.col("parts.doc_id").alias("doc_ids"),
    )
