"""Approximate Euclidean nearest neighbour search over an inverted file (IVF) index.

Each vector is rotated and assigned to the inverted list with the nearest centroid. A query first
scans its nearest lists to get an upper bound on the distance to its k-th neighbour. It then scans
its remaining probed lists, using that bound to prune most candidates on a partial distance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.llm.columns import add_package_to_worker_path, get_shuffle_partitions
from pricelake.llm.dimension_scan import DimensionScan, Found, Vectors, exact_distances
from pricelake.llm.sampling import sample_by_key_hash
from pricelake.llm.texts import sizes_to_offsets, to_list_array
from pricelake.llm.vector_lists import ListModel
from pricelake.operators.ranking import first_per_key, top_per_group
from pricelake.sources.parquet import literal_table
from pricelake.sources.scratch import materialize

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLE_ROWS_PER_LIST = 64
_LEAST_ROWS_PER_LIST = 16
_FIRST_SCAN_PER_NEIGHBOUR = 20
_ROUTING_BATCH_SIZE = 256


def _list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), dimensions)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _to_float32(rotated: np.ndarray) -> pa.ListArray:
    """Convert to float32 lists, clipping extreme values so that differences stay finite.

    Clipping can only reduce distances.
    """
    max_value = np.finfo(np.float32).max / 2
    return _matrix_to_list_array(rotated.clip(-max_value, max_value).astype(np.float32))


def _filter_valid_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and a finite, non-zero vector."""
    is_float32 = vectors.select(column).dtypes[0][1] == "array<float>"
    vector = F.col(column) if is_float32 else F.col(column).cast("array<double>")
    df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    # Spark orders NaN above infinity, so checking the largest magnitude catches both.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    return df.filter(
        F.col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def _rank_top_k(neighbours: DataFrame, k: int) -> DataFrame:
    nearest = top_per_group(
        neighbours, ["query_id"], [F.col("score"), F.col("vec_id")], k, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class VectorIndex:
    """IVF index of materialised (`vec_id`, `vector`, `rotated`, `list_id`) rows and list sizes."""

    model: ListModel
    rows: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        column: str = "embedding",
        max_sample_rows: int = 262_144,
        target_recall: float = 0.97,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index all valid rows, using a model fitted on a sample of at most `max_sample_rows`.

        The number of lists is the square root of the row count, with 64 rows sampled per list. If
        the sample cap leaves fewer than 16 per list, fewer and longer lists are used. A row is
        skipped if its `vec_id` is null, or if its vector is null, is zero, has a null or non-finite
        component, or is not of the most common length.
        """
        add_package_to_worker_path(vectors.sparkSession)
        valid_df = _filter_valid_vectors(vectors, column)
        length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
        dimensions, num_rows = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_df = valid_df.filter(F.size("vector") == dimensions)
        sample_size = min(max_sample_rows, _SAMPLE_ROWS_PER_LIST * math.isqrt(num_rows))
        sample = sample_by_key_hash(
            valid_df, "vec_id", sample_size, num_rows
        ).toArrow()["vector"]
        num_lists = max(
            1, min(math.isqrt(num_rows), len(sample) // _LEAST_ROWS_PER_LIST)
        )
        points = (
            _list_array_to_matrix(sample, dimensions)
            if len(sample)
            else np.zeros((1, dimensions))
        )
        model = ListModel.fit(points, num_lists, target_recall, seed)

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rotated = model.rotate(
                    _list_array_to_matrix(batch["vector"], dimensions)
                )
                list_ids = pa.array(model.nearest_lists(rotated, 1)[:, 0], pa.int32())
                batch = batch.append_column("rotated", _to_float32(rotated))
                yield batch.append_column("list_id", list_ids)

        schema = f"{valid_df.schema.toDDL()}, rotated array<float>, list_id int"
        indexed_df = materialize(
            valid_df.mapInArrow(assign_lists, schema), "vector-index"
        )
        sizes = np.zeros(len(model.centres), np.int64)
        for list_id, size in indexed_df.groupBy("list_id").count().collect():
            sizes[list_id] = size
        return cls(model, indexed_df, sizes)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        column: str = "embedding",
        scan: DimensionScan = DimensionScan(),
        tile_rows: int = 2048,
    ) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query.

        The output has `query_id`, a one-based `rank`, `vec_id` and `score`. The score is the exact
        distance between the original vectors, and ties go to the smaller `vec_id`. Rows with the
        query's own id are excluded; if fewer than `k` others are indexed, all are returned.
        Duplicate index rows count separately, while queries are deduplicated by id, keeping the
        smallest vector. Queries that would be invalid for indexing return no rows.

        To limit skew, large lists and the queries probing a hot list are split into chunks of about
        `tile_rows`. Each pair of chunks is processed as a separate tile, so no group grows large.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        routed = materialize(
            self._route(self._queries(queries, column), k), "routed-queries"
        )
        near = routed.withColumns({"lists": F.col("near"), "bound": F.lit(math.inf)})
        first_pass = materialize(
            _rank_top_k(self._scan(near, k, scan, tile_rows), k), "first-neighbours"
        )
        bounds = first_pass.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id"), "score"
        )
        far = routed.join(bounds, "vec_id", "left").withColumns(
            {"lists": F.col("far"), "bound": F.coalesce("score", F.lit(math.inf))}
        )
        return _rank_top_k(
            first_pass.drop("rank").unionByName(self._scan(far, k, scan, tile_rows)), k
        )

    def search_exactly(
        self,
        queries: DataFrame,
        k: int = 10,
        column: str = "embedding",
        max_queries: int = 1000,
    ) -> DataFrame:
        """Find the exact neighbours of a sample of at most `max_queries` queries by brute force."""
        queries = self._queries(queries, column)
        dimensions = len(self.model.origin)
        sample = sample_by_key_hash(
            queries, "vec_id", max_queries, queries.count()
        ).toArrow()
        query_ids = sample["vec_id"].to_numpy()
        points = _list_array_to_matrix(sample["vector"], dimensions)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["vec_id"].to_numpy()
                candidates = _list_array_to_matrix(batch["vector"], dimensions)
                for query_id, point in zip(query_ids, points, strict=True):
                    is_candidate = ids != query_id
                    distances = exact_distances(candidates[is_candidate], point)
                    matches = Found(
                        np.full(len(distances), query_id), ids[is_candidate], distances
                    )
                    nearest = Found.nothing().merge(matches, k)
                    yield pa.record_batch([*nearest], ["query_id", "vec_id", "score"])

        return _rank_top_k(
            self.rows.select("vec_id", "vector").mapInArrow(
                search_batches, _NEIGHBOURS_SCHEMA
            ),
            k,
        )

    def _queries(self, queries: DataFrame, column: str) -> DataFrame:
        valid_df = _filter_valid_vectors(queries, column).filter(
            F.size("vector") == len(self.model.origin)
        )
        return first_per_key(valid_df, ["vec_id"], [F.col("vector")])

    def _route(self, queries: DataFrame, k: int) -> DataFrame:
        """Add each query's `rotated` vector, first-pass `near` lists and second-pass `far` lists."""
        model, sizes = self.model, self.sizes

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for input_batch in batches:
                for start in range(0, len(input_batch), _ROUTING_BATCH_SIZE):
                    batch = input_batch[start : start + _ROUTING_BATCH_SIZE]
                    rotated = model.rotate(
                        _list_array_to_matrix(batch["vector"], len(model.origin))
                    )
                    probe_order = model.nearest_lists(rotated, len(sizes)).astype(
                        np.int32
                    )
                    preceding_rows = (
                        sizes[probe_order].cumsum(axis=1) - sizes[probe_order]
                    )
                    is_near = preceding_rows <= _FIRST_SCAN_PER_NEIGHBOUR * k
                    is_far = ~is_near & (np.arange(len(sizes)) < model.probes)
                    batch = batch.append_column("rotated", _to_float32(rotated))
                    for name, mask in (("near", is_near), ("far", is_far)):
                        list_ids = to_list_array(
                            probe_order[mask], sizes_to_offsets(mask.sum(axis=1))
                        )
                        batch = batch.append_column(name, list_ids)
                    yield batch

        routing_schema = "rotated array<float>, near array<int>, far array<int>"
        return queries.mapInArrow(
            route_batches, f"{queries.schema.toDDL()}, {routing_schema}"
        )

    def _scan(
        self, queries: DataFrame, k: int, scan: DimensionScan, tile_rows: int
    ) -> DataFrame:
        """Return each query's nearest rows within its `bound`, for every tile of its `lists`."""
        spark = self.rows.sparkSession
        dimensions = len(self.model.origin)
        probes = queries.select(
            "vec_id", "vector", "rotated", "bound", F.explode("lists").alias("list_id")
        )
        # One row per probed list, so this collect and broadcast are bounded by the model size.
        tiling = literal_table(
            spark,
            [
                (
                    list_id,
                    math.ceil(self.sizes[list_id] / tile_rows),
                    math.ceil(num_queries / tile_rows),
                )
                for list_id, num_queries in probes.groupBy("list_id").count().collect()
                if self.sizes[list_id]
            ],
            StructType.fromDDL("list_id int, row_parts long, query_parts long"),
        )

        def group_by_tile(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            """Salt rows on `salt_col` and replicate them across all values of `replica_col`."""
            keys = "list_id", "row_part", "query_part"
            return (
                df.join(F.broadcast(tiling), "list_id")
                .withColumn(
                    salt_col,
                    F.pmod(F.xxhash64("vec_id", "vector"), F.col(f"{salt_col}s")),
                )
                .withColumn(
                    replica_col,
                    F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
                )
                .drop("row_parts", "query_parts")
                .repartition(get_shuffle_partitions(spark), *keys)
                .groupBy(*keys)
            )

        def to_vectors(table: pa.Table) -> Vectors:
            matrices = (
                _list_array_to_matrix(table[name], dimensions)
                for name in ("vector", "rotated")
            )
            return Vectors(table["vec_id"].to_numpy(), *matrices)

        def scan_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
            query_vectors = to_vectors(query_table)
            matches = scan.nearest(
                query_vectors,
                query_table["bound"].to_numpy(),
                to_vectors(index_table),
                k,
            )
            columns = [
                query_vectors.ids[matches.queries],
                matches.ids,
                matches.distances,
            ]
            return pa.table(columns, ["query_id", "vec_id", "score"])

        tiles = group_by_tile(probes, "query_part", "row_part").cogroup(
            group_by_tile(self.rows, "row_part", "query_part")
        )
        return tiles.applyInArrow(scan_tile, _NEIGHBOURS_SCHEMA)


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if the ground truth is empty."""
    retrieved_pairs = retrieved.select(
        "query_id", "vec_id", F.lit(1).alias("hit")
    ).distinct()
    joined = ground_truth.join(retrieved_pairs, ["query_id", "vec_id"], "left")
    hits, total = joined.select(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0
