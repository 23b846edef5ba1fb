import math
from collections import defaultdict

import numpy as np
import pytest

from scanledger.llm.neighbours import build_index, calibrate_leaf_visits, search

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rankings = {
        query_id: ids[np.lexsort([ids, -(matrix * vectors[query_id]).sum(axis=1)])]
        for query_id in query_ids
    }
    return {
        query_id: ranked_ids[ranked_ids != query_id][:k].tolist()
        for query_id, ranked_ids in rankings.items()
    }


def collect_neighbour_lists(neighbours_df, vectors):
    neighbours = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        neighbours[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours[row.query_id])
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12, abs=1e-12
        )
    return neighbours


def compute_recall(neighbours, ground_truth):
    assert {query_id: len(ids) for query_id, ids in neighbours.items()} == {
        query_id: len(ids) for query_id, ids in ground_truth.items()
    }
    return np.mean(
        [
            len(set(neighbours[query_id]) & set(ids)) / len(ids)
            for query_id, ids in ground_truth.items()
        ]
    )


@pytest.mark.parametrize(
    ("noise", "most_visited"), [(0.2, 0.25), (20, 0.8)], ids=["clustered", "formless"]
)
def test_calibrated_search_meets_target_recall_without_visiting_every_leaf(
    spark, noise, most_visited
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16))[
        rng.integers(40, size=4000)
    ] + noise * rng.normal(size=(4000, 16))
    vectors = dict(enumerate((points * rng.uniform(0.5, 2, (4000, 1))).tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    index = build_index(vectors_df, branching=4, leaf_size=8, sample_values=16_000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours_df = search(
        index, queries_df, 10, calibration_queries=60, shard_rows=150
    )
    assert index.sizes.sum() == len(vectors)
    assert (
        compute_recall(
            collect_neighbour_lists(neighbours_df, vectors),
            brute_force_knn(vectors, range(0, 4000, 20), 10),
        )
        >= 0.9
    )
    assert calibrate_leaf_visits(
        index, queries_df.toArrow(), 10, 0.95
    ) < most_visited * np.count_nonzero(index.sizes)


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    rng = np.random.default_rng(1)
    vectors = {
        vec_id: [9.1, 9.2, 9.3] if vec_id % 3 == 0 else rng.normal(size=3).tolist()
        for vec_id in range(900)
    }
    vectors_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    neighbours_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id % 60 = 0"), 5, shard_rows=50
    )
    assert collect_neighbour_lists(neighbours_df, vectors) == brute_force_knn(
        vectors, range(0, 900, 60), 5
    )


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    vectors = {-20: [1.0, 0.0], 0: [-1.0, 2.0], 3: [0.5, 0.5], 4: [0.5, 0.5]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 20),
        (None, [1.0, 1.0]),
        (3, [0.5, 0.5]),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS leaf", "2 AS score", "3 AS shard"
    )
    assert collect_neighbour_lists(
        search(build_index(vectors_df), vectors_df, 20), vectors
    ) == brute_force_knn(vectors, vectors, 20)
