"""Test nearest-neighbour vector search against brute force."""

import math

import numpy as np
import pytest

from pricelake.llm.dimension_scan import DimensionScan
from pricelake.llm.neighbours import VectorIndex, recall
from pricelake.llm.queries import nearest_neighbours, read_corpus_table
from tests.builders import values
from tests.llm.corpora import make_df, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def exact_neighbours(
    vectors: np.ndarray, query_ids, k: int = 10
) -> dict[tuple[int, int], float]:
    neighbours = {}
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ]
        neighbours |= {
            (query_id, vec_id): distances[vec_id] for vec_id in ranked_ids[:k]
        }
    return neighbours


def test_sample_embeddings_meet_recall_target_with_exact_scores(spark, data_root):
    export = str(data_root / "sf0.1")
    embeddings_df = read_corpus_table(spark, export, "embeddings")
    vectors = np.array(values(embeddings_df.sort("vec_id"), "embedding"))
    expected = exact_neighbours(vectors, range(0, len(vectors), 100))
    rows = sorted(values(nearest_neighbours(spark, export)))
    ranks = [
        (query_id, rank)
        for query_id in range(0, len(vectors), 100)
        for rank in range(1, 11)
    ]
    assert [row[:2] for row in rows] == ranks
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in rows:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-14
        )
    assert len(expected.keys() & {(row[0], row[2]) for row in rows}) >= 0.9 * len(
        expected
    )


def test_clustered_vectors_need_few_probes_and_tiling_handles_skew(spark):
    rng = np.random.default_rng(1)
    vectors = 4 * rng.normal(size=(40, 24))[rng.integers(40, size=3000)]
    vectors = (vectors + rng.normal(size=vectors.shape)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.sizes.sum() == 3000 and index.model.probes < len(index.sizes) / 4
    approx_df = index.search(queries_df, tile_rows=40)
    exact_df = index.search_exactly(queries_df)
    expected = exact_neighbours(vectors, range(0, 3000, 20))
    assert set(values(exact_df, "query_id", "vec_id")) == expected.keys()
    assert recall(approx_df, exact_df) >= 0.95
    assert values(approx_df.filter("query_id = 60").sort("rank"), "vec_id") == list(
        range(0, 30, 3)
    )


def test_scan_prunes_most_candidates_early_and_keeps_near_neighbours():
    rng = np.random.default_rng(2)
    candidates = rng.normal(size=(500, 256)).astype(np.float32)
    queries = candidates[:20] + 0.3 * rng.normal(size=(20, 256)).astype(np.float32)
    query_idx, candidate_idx, num_comparisons = DimensionScan().survivors(
        queries, np.full(20, 6.0), candidates
    )
    assert query_idx.tolist() == candidate_idx.tolist() == list(range(20))
    assert num_comparisons < 0.1 * len(queries) * candidates.size


@pytest.mark.parametrize("bound", [0.0, 4.0, 8.0, 12.0, math.inf])
@pytest.mark.parametrize("offset", [0, 1000])
def test_scan_returns_pairs_within_threshold_after_every_block(bound, offset):
    candidates = (offset + np.random.default_rng(3).normal(size=(200, 70))).astype(
        np.float32
    )
    queries = candidates[:30]
    dims_scanned = np.array([16, 32, 48, 64, 70])
    partial_sq_dists = ((queries[:, None].astype(float) - candidates) ** 2).cumsum(
        axis=2
    )[..., dims_scanned - 1]
    thresholds = (
        bound + 1e-5 * (bound + np.linalg.norm(queries.astype(float), axis=1))
    ) ** 2
    scales = np.minimum(dims_scanned / 70 * (1 + 2.1 / np.sqrt(dims_scanned)) ** 2, 1)
    expected = np.nonzero(
        (partial_sq_dists <= thresholds[:, None, None] * scales).all(axis=2)
    )
    *pairs, _ = DimensionScan().survivors(queries, np.full(30, bound), candidates)
    assert np.array_equal(pairs, expected)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [1, 1]),
        (2, [1, -1]),
        (2, [1, -1]),
        (3, [3e38, -3e38]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    base_df = make_df(
        spark, SCHEMA, [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)]
    )
    vectors_df = with_conflicting_columns(base_df, "vector", "rank", "score", "list_id")
    result_df = VectorIndex.build(vectors_df).search(vectors_df)
    assert set(values(result_df, "query_id")) == {0, 1, 2, 3}
    assert values(result_df.filter("query_id = 0").sort("rank"), "vec_id", "score") == [
        (1, 1),
        (2, 1),
        (2, 1),
        (3, pytest.approx(3e38 * math.sqrt(2))),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]], ids=["empty", "alone"])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors_df = make_df(spark, SCHEMA, rows)
    assert VectorIndex.build(vectors_df).search(vectors_df).isEmpty()
