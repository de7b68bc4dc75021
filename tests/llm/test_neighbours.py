import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import table, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillbook.llm.neighbours import (
    SearchSettings,
    StableHashes,
    find_nearest_neighbours,
)
from tillbook.llm.queries import embedding_neighbours


def create_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def verify_and_compute_recall(result_df, vectors, query_ids, k=10):
    """Verify ranks and distances, and return recall@k against the exact nearest neighbours."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, distance in collect_sorted_rows(result_df):
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
        neighbours_by_query[query_id].append((distance, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    assert list(neighbours_by_query) == query_ids
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        candidate_ids = (key for key in vectors if key != query_id)
        exact_ranking = sorted(
            candidate_ids,
            key=lambda key: (math.dist(vectors[query_id], vectors[key]), key),
        )
        hits += len(set(exact_ranking[:k]) & {key for _, key in neighbours})
    return hits / (k * len(neighbours_by_query))


def test_probes_start_at_query_bucket_and_decrease_in_hit_rate():
    hashes = StableHashes.draw(16, SearchSettings(tables=8, projections=8, probes=40))
    rng = np.random.default_rng(0)
    query = rng.normal(size=16)
    probes = hashes.probe_sequence(query)
    assert (
        np.array_equal(probes[:, 0], hashes.buckets(query))
        and len(np.unique(probes)) == 8 * 40
    )
    neighbour_buckets = hashes.buckets(query + rng.normal(0, 0.06, (4_000, 16)))
    hit_counts = (
        (neighbour_buckets[:, :, None] == probes)
        .sum(axis=(0, 1))
        .reshape(4, 10)
        .sum(axis=1)
    )
    assert (np.diff(hit_counts) < 0).all()


def test_recall_holds_with_small_blocks_and_skewed_vectors(spark):
    rng = np.random.default_rng(1)
    points = 50 * (rng.normal(size=(30, 12))[rng.integers(30, size=1_500)] + 3)
    points = (points + rng.normal(0, 10, points.shape)).astype(np.float32)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    queries_df = vectors_df.where("vec_id % 7 = 0")
    small_block_settings = SearchSettings(block_values=12 * 150)
    result_df = find_nearest_neighbours(
        vectors_df, queries_df, settings=small_block_settings
    )
    assert (
        verify_and_compute_recall(result_df, vectors, list(range(0, 1_500, 7))) >= 0.9
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        find_nearest_neighbours(vectors_df, queries_df)
    )


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (7, [1, 1]),
        (7, [1, 1]),
        (3, [1, -1]),
        (4, [1, 0]),
        (5, [1, 1e6]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 0, 0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 100), (None, [1, 0])]
    )
    vectors_df = with_conflicting_columns(vectors_df)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 100")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 4, 0),
        (0, 2, 3, 1),
        (0, 3, 7, 1),
        (0, 4, 5, 1e6),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    assert find_nearest_neighbours(vectors_df, vectors_df).collect() == []


def test_query_meets_recall_threshold(spark, data_root):
    folder = data_root / "sf0.1"
    embeddings = pq.read_table(folder / "embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    assert (
        verify_and_compute_recall(
            embedding_neighbours(spark, str(folder)), vectors, query_ids
        )
        >= 0.9
    )
