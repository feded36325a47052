"""Test forest-based nearest neighbour search against brute force."""

import numpy as np
import pytest

from quotemill.llm import queries
from quotemill.llm.forest import Forest
from quotemill.llm.neighbours import SearchSettings, find_nearest_neighbours
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    make_df,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def inner_product(a, b):
    return np.cumsum(np.float64(a) * np.float64(b))[-1]


def validate_and_compute_recall(result, vectors, query_ids, k):
    """Validate the rank and score of every result row, and return recall@k."""
    rows, hits = collect_sorted_rows(result), 0
    assert [row[:2] for row in rows] == [
        (query, rank) for query in query_ids for rank in range(1, k + 1)
    ]
    for query in query_ids:
        retrieved = [
            (-score, vec_id) for query_id, _, vec_id, score in rows if query_id == query
        ]
        assert retrieved == sorted(
            {
                (-inner_product(vectors[query], vectors[vec_id]), vec_id)
                for _, vec_id in retrieved
            }
        )
        scores = (np.float64(vectors) * vectors[query]).sum(axis=1)
        ground_truth = [
            vec_id for vec_id in np.argsort(-scores, kind="stable") if vec_id != query
        ][:k]
        hits += len(set(ground_truth) & {vec_id for _, vec_id in retrieved})
    return hits / (k * len(query_ids))


def generate_clustered_vectors(count, seed):
    rng = np.random.default_rng(seed)
    return rng.standard_normal((40, 24))[
        rng.integers(40, size=count)
    ] + 0.3 * rng.standard_normal((count, 24))


def test_forest_neighbours_reaches_90_percent_recall(spark, generated):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(
                read_table_rows(generated, "embeddings"), key=lambda r: r["vec_id"]
            )
        ]
    )
    result = queries.forest_neighbours(spark, generated)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        validate_and_compute_recall(result, vectors, range(0, len(vectors), 20), 20)
        >= 0.9
    )


def test_recall_holds_with_varying_norms_many_duplicates_and_split_leaves(spark):
    vectors = np.float32(
        generate_clustered_vectors(3000, 1)
        * np.random.default_rng(2).lognormal(0, 0.7, (3000, 1))
    )
    vectors[::3] = vectors[0] * 4
    embeddings = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)],
    )
    settings = SearchSettings(sample_size=300, trial_queries=100, tile_size=64)
    result = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 10 = 0"), 10, settings
    )
    assert validate_and_compute_recall(result, vectors, range(0, 3000, 10), 10) >= 0.9


def test_results_are_independent_of_tile_size(spark):
    vectors = np.float32(generate_clustered_vectors(4000, 5))
    vectors[::3] = vectors[0]
    embeddings = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)],
    )
    small_tile_rows, large_tile_rows = (
        collect_sorted_rows(
            find_nearest_neighbours(
                embeddings,
                embeddings.filter("vec_id % 20 = 0"),
                5,
                SearchSettings(tile_size=size),
            )
        )
        for size in (100, 100_000)
    )
    assert small_tile_rows == large_tile_rows and len(large_tile_rows) == 200 * 5


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (7, [3.0], None),
        (5, [3.0, 0.0], 1),
        (-2, [-1.0, -1.0], 1),
    ]
    invalid_rows = [
        (None, [9.0, 9.0], 0),
        *((10 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS)),
    ]
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, valid_rows + invalid_rows)
    result = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert collect_sorted_rows(result) == [
        (1, 1, 5, 3.0),
        (1, 2, 7, 3.0),
        (1, 3, -2, -3.0),
    ]


@pytest.mark.parametrize("sample_size", [1, 50, 4000])
def test_walk_visits_every_leaf_once_starting_with_one_per_tree(sample_size):
    vectors = generate_clustered_vectors(4000, 3)
    forest = Forest.fit(vectors[:sample_size], trees=5, depth=6, seed=0)
    visited = list(forest.walk(vectors[-1]))
    assert sorted(visited) == list(range(5 * 64)) and [
        leaf // 64 for leaf in visited[:5]
    ] == list(range(5))
    if sample_size == len(vectors):
        assert np.ptp(np.bincount(forest.leaves(vectors).ravel())) <= 2


def test_probing_10_percent_of_clustered_vectors_reaches_90_percent_recall():
    vectors = generate_clustered_vectors(8000, 4)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.fit(vectors, trees=8, depth=7, seed=0)
    leaves, recalls = forest.leaves(vectors), []
    for query in vectors[:50]:
        is_candidate = np.isin(leaves, list(forest.walk(query))[:12]).any(axis=1)
        assert is_candidate.mean() < 0.1
        recalls.append(is_candidate[np.argsort(-vectors @ query)[1:11]].mean())
    assert np.mean(recalls) >= 0.9
