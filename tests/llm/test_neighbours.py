"""Test k-means tree nearest-neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.frames import make_df, rows, read_table_rows
from tidetally.llm import queries
from tidetally.llm.kmeans_tree import KMeansTree
from tidetally.llm.neighbours import VectorIndex, nearest_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        top_k = [i for i in np.argsort(-scores, kind="stable") if i != query_id][:k]
        neighbours += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 12))
    return centroids[rng.integers(40, size=count)] + 0.3 * rng.normal(size=(count, 12))


def test_traversal_visits_every_leaf_once_and_assigned_leaf_early():
    vectors = make_clustered_vectors(2000)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = KMeansTree.fit(unit_vectors, branching=4, leaf_rows=10)
    visit_orders = [list(tree.best_bins(vector)) for vector in unit_vectors[:50]]
    assert all(sorted(order) == list(range(len(tree.leaves))) for order in visit_orders)
    assert (
        np.median(
            [
                order.index(leaf)
                for order, leaf in zip(visit_orders, tree.assign(unit_vectors))
            ]
        )
        == 0
    )


def test_calibration_meets_recall_with_few_probes_and_full_search_is_exact(spark):
    vectors = make_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    query_df = df.filter("vec_id % 20 = 0")
    expected = brute_force_neighbours(vectors, range(0, 3000, 20), 5)
    index = VectorIndex.build(df, sample_rows=1500, branching=6, leaf_rows=8)
    assert index.leaf_sizes.sum() == 3000

    num_probes, _ = index.calibrate(query_df, 5, sample_queries=80)
    assert num_probes < len(index.leaf_sizes) / 4
    assert recall(rows(index.search(query_df, 5, num_probes)), expected) >= 0.9
    exact = rows(
        index.search(query_df, 5, len(index.leaf_sizes), cell_rows=400, cell_queries=60)
    )
    assert exact == [(*row[:3], pytest.approx(row[3], abs=1e-14)) for row in expected]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1e-300]),
        (3, [0.0, -2.0]),
    ]
    df = make_df(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
    )
    df = df.selectExpr("*", "0 AS leaf", "0 AS vector")
    assert rows(nearest_neighbours(df, df.filter("vec_id != 3"), 5)) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, -1.0),
    ]


@pytest.mark.parametrize("indexed, asked", [(0, 1), (1, 0)])
def test_empty_tables(spark, indexed, asked):
    df = make_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert rows(nearest_neighbours(df.limit(indexed), df.limit(asked), 5)) == []


def test_recall_on_stored_embeddings(spark, medium_dir):
    embedding_rows = sorted(
        read_table_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in embedding_rows])
    expected = brute_force_neighbours(vectors, range(0, len(embedding_rows), 50), 5)
    actual = rows(queries.similar_vectors(spark, medium_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
