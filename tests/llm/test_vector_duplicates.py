"""Test near-duplicate embedding detection against an all-pairs comparison."""

import numpy as np
import pytest

from quotemill.llm import queries, sql
from quotemill.llm.links import find_local_components
from quotemill.llm.polytopes import (
    PolytopeHashing,
    hamming_distances,
    hadamard_transform,
    max_hamming_distance,
)
from quotemill.llm.vector_duplicates import vector_duplicates
from quotemill.llm.vectors import unit_rows
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    assert_equals_sql,
    make_df,
    find_connected_components,
    write_table,
)
from tests.support import collect_sorted_rows


def generate_vectors_with_cosine(unit_vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = unit_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def planted():
    """Pairs just above and below the threshold, a chain, and a dense cluster with duplicates and peripheral points."""
    rng = np.random.default_rng(1)
    base = unit_rows(rng.standard_normal((300, 48)))
    chain = [base[:1]]
    for _ in range(30):
        chain.append(generate_vectors_with_cosine(chain[-1], 0.94, rng))
    centre = np.repeat(base[1:2], 150, axis=0)
    cluster = [
        centre[:50],
        generate_vectors_with_cosine(centre, 0.995, rng),
        generate_vectors_with_cosine(centre, 0.96, rng),
    ]
    vectors = np.vstack(
        [
            base,
            5 * generate_vectors_with_cosine(base, 0.9305, rng),
            generate_vectors_with_cosine(base, 0.9295, rng),
            *chain,
            *cluster,
        ]
    )
    labels = rng.choice([0, 1, None], len(vectors), p=[0.85, 0.1, 0.05])
    rows = [
        *zip(vectors, labels, strict=True),
        *((vector, 0) for vector in INVALID_VECTORS * 2),
    ]
    return [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(rows)), rows, strict=True)
    ]


def test_embedding_dedup_counts_each_pair_once(spark, planted, tmp_path):
    data_dir = write_table(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, planted)
    assert_equals_sql(
        queries.embedding_dedup(spark, data_dir),
        sql.VECTOR_DUPLICATES,
        data_dir,
        "embeddings",
    )


def test_matches_sql_with_small_tiles_and_salted_joins(
    spark, planted, tmp_path, nothing_fits_broadcast
):
    result = vector_duplicates(
        make_df(spark, EMBEDDINGS_SCHEMA, planted), within="label", tile_size=40, seed=5
    )
    data_dir = write_table(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, planted)
    assert_equals_sql(result, sql.VECTOR_DUPLICATES, data_dir, "embeddings")


def test_duplicate_rows_count_once_and_labels_are_ignored_by_default(spark):
    rows = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (2, [2.0], None),
        (None, [1.0, 0.0], 1),
        (4, [0.0, 1.0], 1),
    ]
    assert collect_sorted_rows(
        vector_duplicates(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    ) == [
        (2, 1, 2, True),
        (3, 1, 2, False),
        (4, 0, 4, True),
    ]


def test_hadamard_transform_matches_explicit_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert np.allclose(hadamard_transform(np.eye(16)), matrix / 4)


@pytest.mark.parametrize(
    ("width", "vectors"), [(3, 100), (64, 10**4), (100, 10**6), (64, 10**9)]
)
def test_pairs_at_threshold_collide_at_any_bucket_granularity(width, vectors):
    hasher = PolytopeHashing.sized_for(width, vectors, 0.93, 1e-3, seed=0)
    rng = np.random.default_rng(9)
    unit_vectors = unit_rows(rng.standard_normal((3000, width)))
    a = hasher.keys(unit_vectors)
    b = hasher.keys(generate_vectors_with_cosine(unit_vectors, 0.93, rng))
    assert ((a == b[:, :, :1]) | (b == a[:, :, :1])).any(axis=(1, 2)).mean() >= 0.997
    assert np.array_equal(hasher.keys(unit_vectors[7:9]), a[7:9])
    assert width == 3 or (a[1:] == a[:-1, :, :1]).mean() < 300 / vectors + 1e-4


def test_local_components_are_labelled_by_minimum_id():
    rng = np.random.default_rng(0)
    ids, (src, dst) = rng.permutation(500) - 100, rng.integers(500, size=(2, 400))
    expected = find_connected_components(
        ids.tolist(), zip(ids[src], ids[dst], strict=True)
    )
    assert find_local_components(ids, src, dst).tolist() == list(expected.values())


@pytest.mark.parametrize("width", [2, 64, 700])
def test_hamming_filter_accepts_pairs_at_threshold_and_rejects_orthogonal_pairs(width):
    base, orthogonal = map(
        unit_rows, np.random.default_rng(width).standard_normal((2, 1500, width))
    )
    orthogonal = unit_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    signatures = PolytopeHashing(width, bits=7, tables=3, seed=0).signatures
    threshold_distances, orthogonal_distances = (
        hamming_distances(signatures(base), signatures(other)).diagonal()
        for other in (0.93 * base + np.sqrt(1 - 0.93**2) * orthogonal, orthogonal)
    )
    assert (
        threshold_distances.max()
        <= max_hamming_distance(0.93, miss_rate=1e-7)
        < orthogonal_distances.min()
    )
