import math

import numpy as np
import pytest

from caskwork.llm import topk

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, queries, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("shard_rows", [40, 1000])
def test_sharded_top_k_matches_brute_force_with_ties(spark, shard_rows):
    points = np.random.default_rng(0).integers(-4, 5, (300, 4))
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist(), -20))
    input_dfs = (
        spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(2)
        for rows in (vectors, vectors[::7])
    )
    result_df = topk.top_inner_products(
        *input_dfs, k=5, shard_rows=shard_rows, block_rows=8, leaf_rows=4
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k(vectors, vectors[::7], 5)
    )


def test_skips_invalid_vectors_and_returns_all_matches_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e30, 1.0],
        [1e12, 1.0],
    ]
    rows = [
        (1, [0.5, -0.3]),
        (1, [0.5, -0.3]),
        (2, [1.0]),
        (3, []),
        (4, [0.25, 1.0, 9.0]),
        (None, [9.0, 9.0]),
    ]
    raw_df = spark.createDataFrame(
        rows + list(enumerate(invalid_vectors, 5)), "vec_id long, score array<double>"
    ).coalesce(1)
    vectors_df = raw_df.withColumn("vector", topk.quantize("score", 4))
    valid_vectors = [(1, [2, -2]), (2, [4]), (3, []), (4, [1, 4, 36])]
    result_df = topk.top_inner_products(vectors_df, vectors_df, k=5, shard_rows=2)
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k(valid_vectors, valid_vectors, 5)
    )


def test_bounding_boxes_and_threshold_prune_most_leaves():
    class ReadCountingArray(np.ndarray):
        reads = 0

        def __getitem__(self, index):
            ReadCountingArray.reads += 1
            return np.asarray(self)[index]

    points = np.random.default_rng(1).integers(-1000, 1000, (4096, 3))
    query = np.array([3, -2, 5])
    tree = topk.KDTree.build(np.arange(4096), points, leaf_rows=16)
    tree = tree._replace(points=tree.points.view(ReadCountingArray))
    hits = tree.search(query, -1, 5, topk.NO_THRESHOLD)
    assert [neg_score for neg_score, _ in hits] == sorted(-(points @ query))[:5]
    assert 0 < (leaves_visited := ReadCountingArray.reads) < 16
    assert (
        tree.search(query, -1, 5, (-(10**6), 0)) == []
        and ReadCountingArray.reads == leaves_visited
    )
