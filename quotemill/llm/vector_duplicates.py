"""Near-duplicate embedding detection: cross-polytope LSH finds candidates, and exact cosine similarity verifies them.

Two vectors are a candidate pair if one probes a primary bucket of the other. A pair may collide in several buckets,
but only the first collision counts, so links are counted and merged into components without materializing the pairs.
Only compact signatures are shuffled to every bucket. Full vectors are sent only to buckets where they may have a match.

Large groups are processed at linear cost. Identical vectors are deduplicated before hashing. Vectors within half the
threshold angle of a common centroid form a clique (the ``crowd`` column): the triangle inequality guarantees that they
are all linked, so they are only compared with vectors outside the clique.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from quotemill.llm.batches import to_list_array, split_batches
from quotemill.llm.links import find_local_components
from quotemill.llm.polytopes import (
    PolytopeHashing,
    hamming_distances,
    max_hamming_distance,
)
from quotemill.llm.vectors import (
    as_matrix,
    is_valid_vector,
    deduplicate_by_id,
    sample_vectors,
    unit_rows,
)
from quotemill.operators.components import component_roots
from quotemill.operators.groups import lookup_join
from quotemill.operators.tiles import get_tile_pairs, map_tiles
from quotemill.session import checkpointed

# Sample size for finding centroids. Centroids are only an optimization and do not change the resulting links.
_CENTROID_SAMPLE_SIZE = 2048
_MIN_CLUSTER_SIZE = 4
_ROUNDING_TOLERANCE = 1e-9
_HASH_BATCH_SIZE = 2048

# Fraction of the false-negative budget allocated to signature screening. The rest goes to LSH bucketing.
_SCREENING_FRACTION = 0.01
_BUCKET_KEYS = ("scope", "bucket")


def _find_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the unit-length centroids of the dense clusters in the sample."""
    is_similar = sample @ sample.T >= threshold
    unassigned = np.ones(len(sample), dtype=bool)
    centroids = []
    for i in np.argsort(-is_similar.sum(axis=1), kind="stable"):
        neighbors = is_similar[i] & unassigned
        if neighbors.sum() >= _MIN_CLUSTER_SIZE:
            centroids.append(sample[neighbors].mean(axis=0))
            unassigned &= ~neighbors
    return unit_rows(np.reshape(centroids, (-1, sample.shape[1])))


def _hash_vectors(
    unique_vectors: DataFrame,
    hasher: PolytopeHashing,
    centroids: np.ndarray,
    threshold: float,
) -> DataFrame:
    """Replace each embedding with its bucket ``keys``, ``signature`` and nullable clique id (``crowd``)."""
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _HASH_BATCH_SIZE):
            normed = unit_rows(as_matrix(batch["embedding"], hasher.width))
            clique_ids = np.hstack(
                [np.full((len(normed), 1), half_angle_cosine), normed @ centroids.T]
            ).argmax(axis=1)
            yield (
                batch.drop_columns("embedding")
                .append_column("crowd", pa.array(clique_ids, mask=clique_ids == 0))
                .append_column(
                    "keys", to_list_array(hasher.keys(normed).reshape(len(normed), -1))
                )
                .append_column("signature", to_list_array(hasher.signatures(normed)))
            )

    schema = "vec_id long, scope long, copies long, crowd long, keys array<long>, signature array<long>"
    return unique_vectors.select("vec_id", "scope", "copies", "embedding").mapInArrow(
        hash_batches, schema
    )


def _candidate_pairs(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's pairs where at least one vector is in its primary bucket, excluding pairs within a clique."""
    left, right, pair_mask = get_tile_pairs(tile)
    is_primary, cliques = (
        tile[name].to_numpy(zero_copy_only=False) for name in ("at_home", "crowd")
    )
    return (
        left,
        right,
        pair_mask
        & (is_primary[left, None] | is_primary[right])
        & (cliques[left, None] != cliques[right]),
    )


def _filter_candidate_entries(
    hashed: DataFrame, n_probes: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return one row per vector and probed bucket with a candidate within Hamming distance ``max_distance``."""
    entries = hashed.select("*", posexplode("keys").alias("probe", "bucket")).select(
        *_BUCKET_KEYS,
        "vec_id",
        "crowd",
        (col("probe") % n_probes == 0).alias("at_home"),
        "signature"
    )
    schema = entries.drop("signature").schema

    def filter_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        left, right, pair_mask = _candidate_pairs(tile)
        signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
        pair_mask &= (
            hamming_distances(signatures[left], signatures[right]) <= max_distance
        )
        return tile.select(schema.names).take(
            np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)])
        )

    return map_tiles(
        entries,
        _BUCKET_KEYS,
        "vec_id",
        filter_tile,
        schema.simpleString(),
        tile_size,
        clique="crowd",
    ).distinct()


def _filter_first_collisions(
    keys: np.ndarray, a: np.ndarray, b: np.ndarray, bucket: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the pairs that do not collide in any bucket with a key lower than ``bucket``."""
    for table_keys in keys.swapaxes(0, 1):
        if table_keys.min() >= bucket:
            break
        for _ in range(2):
            primary_bucket = table_keys[a, :1]
            is_first = ~(
                (primary_bucket < bucket) & (table_keys[b] == primary_bucket)
            ).any(axis=1)
            a, b = b[is_first], a[is_first]
    return a, b


def _find_bucket_links(
    entries: DataFrame,
    unique_vectors: DataFrame,
    hasher: PolytopeHashing,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Return one row per tile and linked vector, with its number of ``links`` and component ``root`` in that tile."""

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch | None:
        left, right, pair_mask = _candidate_pairs(tile)
        if not pair_mask.any():
            return None
        normed = unit_rows(as_matrix(tile["embedding"], hasher.width))
        rows, columns = np.nonzero(
            pair_mask & (normed[left] @ normed[right].T >= threshold)
        )
        if not len(rows):
            return None
        linked, endpoints = np.unique(
            np.concatenate([left[rows], right[columns]]), return_inverse=True
        )
        a, b = _filter_first_collisions(
            hasher.keys(normed[linked]),
            *np.split(endpoints, 2),
            tile["bucket"][0].as_py()
        )
        ids = tile["vec_id"].to_numpy()[linked]
        copies = tile["copies"].to_numpy()[linked]
        n_links = (
            np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        ).astype(np.int64)
        return pa.record_batch(
            {"vec_id": ids, "links": n_links, "root": find_local_components(ids, a, b)}
        ).filter(n_links > 0)

    vectors = unique_vectors.select("vec_id", "copies", "embedding")
    schema = "vec_id long, links long, root long"
    return map_tiles(
        entries,
        _BUCKET_KEYS,
        "vec_id",
        verify_tile,
        schema,
        tile_size,
        clique="crowd",
        payload=vectors,
    )


def _build_clique_links(hashed: DataFrame) -> DataFrame:
    """Link each clique member to all the others, using the output schema of :func:`_find_bucket_links`."""
    members = hashed.filter(col("crowd").isNotNull()).drop("keys")
    cliques = members.groupBy("scope", "crowd").agg(
        F.sum("copies").alias("size"), F.min("vec_id").alias("root")
    )
    joined = lookup_join(members, cliques, ["scope", "crowd"], spread_by=["vec_id"])
    return joined.select("vec_id", (col("size") - col("copies")).alias("links"), "root")


def vector_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    miss_rate: float = 1e-5,
    tile_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold``, and mark each component's smallest id as kept.

    ``embeddings`` must have ``vec_id`` and ``embedding`` columns. If ``within`` names a column, only rows with the same
    non-null value in it are compared. The result has one row per id: ``vec_id``, ``n_links`` (the number of links to
    other vectors), ``component_id`` (the smallest id in the connected component), and ``kept``. There are no false
    positives. A pair exactly at the threshold is missed with a probability of about ``miss_rate``, regardless of table
    size, and more similar pairs are missed far less often.

    A vector that is null or zero, or has a null or non-finite element, has no links and is kept. Shorter vectors are
    zero-padded. Rows with a null id are dropped, and rows that share an id are deduplicated to the one that sorts
    first. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be a cosine above 0 and up to 1")
    group_key = col(within) if within else lit(0)
    scope = when(
        is_valid_vector("embedding") & group_key.isNotNull(), xxhash64(group_key)
    )
    vectors = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), "embedding", scope.alias("scope"))
    )
    digest = struct(
        xxhash64("scope", "embedding").alias("high"),
        xxhash64("embedding", "scope").alias("low"),
    )
    vectors = checkpointed(
        vectors.withColumn("digest", when(col("scope").isNotNull(), digest))
    )
    unique_vectors = checkpointed(
        vectors.filter(col("scope").isNotNull())
        .groupBy("digest", "scope", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
    )

    scopes = unique_vectors.groupBy("scope").agg(
        count("*").alias("size"), F.max(size("embedding")).alias("width")
    )
    n_vectors, max_scope_size, dim = (
        value or 0
        for value in scopes.agg(F.sum("size"), F.max("size"), F.max("width")).first()
    )
    hasher = PolytopeHashing.sized_for(
        dim, max_scope_size, threshold, (1 - _SCREENING_FRACTION) * miss_rate, seed
    )
    sample = unit_rows(
        as_matrix(
            sample_vectors(unique_vectors, n_vectors, _CENTROID_SAMPLE_SIZE)[1],
            hasher.width,
        )
    )
    hashed = checkpointed(
        _hash_vectors(
            unique_vectors, hasher, _find_centroids(sample, threshold), threshold
        )
    )
    max_distance = max_hamming_distance(threshold, _SCREENING_FRACTION * miss_rate)
    entries = checkpointed(
        _filter_candidate_entries(hashed, hasher.probes, max_distance, tile_size)
    )
    links = checkpointed(
        _find_bucket_links(entries, unique_vectors, hasher, threshold, tile_size).union(
            _build_clique_links(hashed)
        )
    )

    roots = component_roots(links, "vec_id", "root").withColumnRenamed("node", "vec_id")
    linked = (
        unique_vectors.join(
            links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left"
        )
        .join(roots, "vec_id", "left")
        .select(
            "digest",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "vec_id").alias("root"),
        )
        .filter(col("n_links") > 0)
    )
    component = coalesce("root", "vec_id")
    return lookup_join(
        vectors.select("vec_id", "digest"), linked, ["digest"], spread_by=["vec_id"]
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )
