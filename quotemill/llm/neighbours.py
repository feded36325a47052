"""Approximate nearest neighbour search by inner product, using a random-projection forest with exact reranking.

Each vector is indexed under its leaf in every tree. Each query traverses the forest and probes the first leaves it
reaches. Adjacent leaves form a *cell*, and a query is shuffled once to each cell with the list of leaves it probes
there. Queries and candidates are grouped into tiles of bounded size and scored exactly. The number of probes needed
depends on the data, so it is tuned: a sample of queries is answered by brute force, and the probe count for all
queries is set to reach the target recall on that ground truth.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from quotemill.llm.batches import to_list_array, split_batches
from quotemill.llm.forest import Forest
from quotemill.llm.vectors import (
    as_matrix,
    is_valid_vector,
    deduplicate_by_id,
    sample_vectors,
)
from quotemill.operators.tiles import map_groups
from quotemill.session import checkpointed, shuffle_parallelism

# At this depth a tree's thresholds take 256 KB, and the leaf table has 65,536 rows per tree.
_MAX_TREE_DEPTH = 16
_CELLS_PER_TASK = 4
_ROWS_PER_MATMUL = 1024
_SCORES_PER_MERGE = 1 << 19
_ROUNDING_TOLERANCE = 1e-12
_SCORES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the nearest neighbour search.

    The forest is fitted on about ``sample_size`` vectors, and the probe count is tuned on about ``trial_queries``.
    A tile holds up to about ``tile_size`` queries and as many candidates. Larger tiles mean fewer copies to shuffle.
    """

    trees: int = 8
    recall: float = 0.96
    sample_size: int = 20_000
    trial_queries: int = 200
    tile_size: int = 16_384
    seed: int = 0


@dataclass(frozen=True)
class _Block:
    """A matrix of vectors and their ids."""

    ids: np.ndarray
    matrix: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch, dim: int) -> "_Block":
        return _Block(batch["vec_id"].to_numpy(), as_matrix(batch["embedding"], dim))

    @staticmethod
    def several_of(batch: pa.RecordBatch, dim: int) -> list["_Block"]:
        return [
            _Block.of(chunk, dim) for chunk in split_batches([batch], _ROWS_PER_MATMUL)
        ]


def _select_top_k(scores: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return the top ``k`` distinct candidates per query, breaking ties by smaller id."""
    query, candidate, score = (
        scores[name].to_numpy() for name in ("query_id", "vec_id", "score")
    )
    order = np.lexsort((candidate, -score, query))
    is_first = np.ones(len(order), dtype=bool)
    is_first[1:] = (np.diff(query[order]) != 0) | (np.diff(candidate[order]) != 0)
    order = order[is_first]
    return scores.take(
        order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
    )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> pa.RecordBatch | None:
    """Merge score batches into the top ``k`` per query, pruning periodically to bound memory usage."""
    buffer, pending_rows = [], 0
    for scores in batches:
        buffer.append(scores)
        pending_rows += len(scores)
        if pending_rows >= _SCORES_PER_MERGE:
            buffer = [_select_top_k(pa.concat_batches(buffer), k)]
            pending_rows = 0
    return _select_top_k(pa.concat_batches(buffer), k) if buffer else None


def _score_top_candidates(
    queries: _Block, candidates: _Block, k: int
) -> pa.RecordBatch:
    """Score each query's top candidates, returning at least ``k`` where available and excluding self-matches.

    A matrix product selects the shortlist. Its rounding error depends on a vector's position in the matrix, so the
    shortlist is rescored by summing components in a fixed order. Identical vectors then tie exactly across all tiles.
    """
    not_self = queries.ids[:, None] != candidates.ids
    approx = np.where(not_self, queries.matrix @ candidates.matrix.T, -np.inf)
    kth = max(0, len(candidates.ids) - k)
    tolerance = (
        _ROUNDING_TOLERANCE
        * np.abs(queries.matrix)
        @ np.abs(candidates.matrix).max(axis=0)
    )
    rows, columns = np.nonzero(
        not_self
        & ~(approx < (np.partition(approx, kth, axis=1)[:, kth] - tolerance)[:, None])
    )
    exact = np.zeros(len(rows))
    for query_component, candidate_component in zip(
        queries.matrix.T.copy(), candidates.matrix.T.copy(), strict=True
    ):
        exact += query_component[rows] * candidate_component[columns]
    return pa.record_batch(
        {
            "query_id": queries.ids[rows],
            "vec_id": candidates.ids[columns],
            "score": exact,
        }
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Rank candidates and keep the top ``k`` per query. Spark applies the limit in each task before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = scores.select(
        "query_id", dense_rank().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k).distinct()


def _brute_force_search(vectors: DataFrame, queries: _Block, k: int) -> DataFrame:
    """Find the exact neighbours of a small set of queries, which is shipped in the task closure."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            _Block.of(batch, queries.matrix.shape[1])
            for batch in split_batches(batches, _ROWS_PER_MATMUL)
        )
        if top_k := _merge_top_k(
            (_score_top_candidates(queries, block, k) for block in blocks), k
        ):
            yield top_k

    return _rank_top_k(
        vectors.select("vec_id", "embedding").mapInArrow(
            score_partition, _SCORES_SCHEMA
        ),
        k,
    )


def _assign_leaves(
    vectors: DataFrame, broadcast_forest: Broadcast, dim: int
) -> DataFrame:
    """Add each vector's ``leaves``, one per tree."""

    @arrow_udf("array<int>")
    def leaves_udf(embeddings: pa.Array) -> pa.Array:
        return to_list_array(
            Forest(**broadcast_forest.value).leaves(as_matrix(embeddings, dim))
        )

    return vectors.withColumn("leaves", leaves_udf("embedding"))


def _tune_probe_count(
    index: DataFrame,
    forest: Forest,
    query_sample: _Block,
    k: int,
    settings: SearchSettings,
) -> int:
    """Return the number of leaves to probe for the sampled queries to reach the target recall."""
    ground_truth = _brute_force_search(index, query_sample, k)
    neighbour_leaves = (
        index.join(broadcast(ground_truth), "vec_id")
        .groupBy("query_id")
        .agg(collect_list("leaves"))
    )
    leaves_by_query = dict(neighbour_leaves.collect())
    probe_counts = []
    for query_id, query in zip(
        query_sample.ids.tolist(), query_sample.matrix, strict=True
    ):
        unreached = [set(leaves) for leaves in leaves_by_query.get(query_id, [])]
        for step, leaf in enumerate(forest.walk(query), 1):
            remaining = [leaves for leaves in unreached if leaf not in leaves]
            probe_counts += [step] * (len(unreached) - len(remaining))
            if not (unreached := remaining):
                break
    if not probe_counts:
        return forest.thresholds.size
    # Add a margin of two standard errors, since a small sample can overestimate recall for the other queries.
    target_recall = settings.recall + 2 * math.sqrt(
        settings.recall * (1 - settings.recall) / len(probe_counts)
    )
    return int(np.quantile(probe_counts, min(target_recall, 1.0), method="higher"))


def _assign_probes(
    queries: DataFrame,
    broadcast_forest: Broadcast,
    dim: int,
    leaf_sizes: np.ndarray,
    n_probes: int,
    k: int,
    levels: int,
) -> DataFrame:
    """Add ``visits``, the non-empty leaves each query probes, as one list per cell of ``2**levels`` leaves.

    A query probes its first ``n_probes`` leaves, and continues until one tree has yielded more than ``k`` candidates.
    """
    broadcast_sizes = queries.sparkSession.sparkContext.broadcast(leaf_sizes)

    def probe_leaves(forest: Forest, query: np.ndarray) -> Iterator[int]:
        candidates_per_tree = [0] * len(forest.thresholds)
        for step, leaf in enumerate(forest.walk(query), 1):
            if size := broadcast_sizes.value.item(leaf):
                candidates_per_tree[leaf // forest.thresholds.shape[1]] += size
                yield leaf
            if step >= n_probes and max(candidates_per_tree) > k:
                return

    def group_by_cell(leaves: Iterator[int]) -> list[list[int]]:
        return [
            list(group)
            for _, group in groupby(sorted(leaves), lambda leaf: leaf >> levels)
        ]

    @arrow_udf("array<array<int>>")
    def probes_udf(embeddings: pa.Array) -> pa.Array:
        forest = Forest(**broadcast_forest.value)
        probes = [
            group_by_cell(probe_leaves(forest, query))
            for query in as_matrix(embeddings, dim)
        ]
        return pa.array(probes, pa.list_(pa.list_(pa.int32())))

    return queries.withColumn("visits", probes_udf("embedding"))


def _count_occurrences(df: DataFrame, n_bins: int) -> np.ndarray:
    """Count the occurrences of each integer in ``range(n_bins)`` in a single-column DataFrame."""
    values, counts = df.groupBy(*df.columns).count().toArrow().columns
    occurrences = np.zeros(n_bins, dtype=np.int64)
    occurrences[values.to_numpy()] = counts.to_numpy()
    return occurrences


def _choose_cell_levels(leaf_sizes: np.ndarray, tile_size: int, n_tasks: int) -> int:
    """Return the most tree levels a cell can span while averaging at most half a tile, with several cells per task."""
    min_cells = max(2 * leaf_sizes.sum() / tile_size, _CELLS_PER_TASK * n_tasks)
    return max(0, math.floor(math.log2(len(leaf_sizes) / min_cells)))


def _explode_to_cells(df: DataFrame, leaf_groups: Column, levels: int) -> DataFrame:
    """Explode ``leaf_groups`` into one row per ``cell``, with the vector's ``leaves`` in that cell."""
    exploded = df.select("vec_id", "embedding", explode(leaf_groups).alias("leaves"))
    return exploded.withColumn("cell", shiftright(col("leaves")[0], levels))


def _compute_blocks_per_cell(
    probes: DataFrame, leaf_sizes: np.ndarray, levels: int, tile_size: int
) -> DataFrame:
    """Compute the number of candidate blocks and query blocks for each probed cell.

    Skewed cells are split into blocks of about twice the mean cell size. The result has at most one row per leaf.
    """
    candidate_counts = np.add.reduceat(
        leaf_sizes, np.arange(0, len(leaf_sizes), 1 << levels)
    )
    query_counts = _count_occurrences(probes.select("cell"), len(candidate_counts))
    probed_cells = np.flatnonzero(query_counts)
    block_size = min(tile_size, max(_ROWS_PER_MATMUL, int(2 * candidate_counts.mean())))
    block_counts = {
        "cell": probed_cells.astype(np.int32),
        "candidate_blocks": -(-candidate_counts[probed_cells] // block_size),
        "query_blocks": -(-query_counts[probed_cells] // block_size),
    }
    return probes.sparkSession.createDataFrame(pa.table(block_counts))


def _replicate_to_tiles(
    df: DataFrame, block_counts: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each row into one of its cell's ``side`` blocks, and replicate it for every ``other_side`` block."""
    return (
        df.join(broadcast(block_counts), "cell")
        .withColumn(f"{side}_block", pmod(xxhash64("vec_id"), f"{side}_blocks"))
        .withColumn(
            f"{other_side}_block",
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
        )
        .select(
            *df.columns,
            "query_block",
            "candidate_block",
            lit(side == "query").alias("asks"),
        )
    )


def _group_by_leaf(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Return one batch per leaf in the tile, holding the rows whose ``leaves`` include it."""
    leaves = tile["leaves"].flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(tile)), tile["leaves"].value_lengths())
    order = np.argsort(leaves)
    return map(
        tile.take,
        np.split(row_indices[order], np.flatnonzero(np.diff(leaves[order])) + 1),
    )


def _score_leaves(
    members: DataFrame, probes: DataFrame, block_counts: DataFrame, dim: int, k: int
) -> DataFrame:
    def score_tile(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for batch in _group_by_leaf(tile):
            is_query = batch["asks"].to_numpy(zero_copy_only=False)
            sides = (
                _Block.several_of(batch.filter(mask), dim)
                for mask in (is_query, ~is_query)
            )
            yield from (
                _score_top_candidates(queries, candidates, k)
                for queries, candidates in product(*sides)
            )

    tiles = _replicate_to_tiles(members, block_counts, "candidate", "query").union(
        _replicate_to_tiles(probes, block_counts, "query", "candidate")
    )
    keys = ["cell", "query_block", "candidate_block"]
    return map_groups(
        tiles,
        keys,
        lambda tile: _merge_top_k(score_tile(tile), k),
        _SCORES_SCHEMA,
        combine=lambda scores: _select_top_k(scores, k),
    )


def _filter_valid_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid vectors deduplicated by id, along with their count and maximum dimension."""
    valid = df.select(col("vec_id").cast("long"), "embedding").filter(
        is_valid_vector("embedding")
    )
    deduplicated = checkpointed(deduplicate_by_id(valid))
    return (
        deduplicated,
        *deduplicated.agg(count("*"), F.max(F.size("embedding"))).first(),
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate top ``k`` ``vectors`` by inner product for each row of ``queries``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``, the exact inner product in double precision. Ties are broken by smaller id. A
    query never matches the vector with its own id, and returns all other vectors if there are at most ``k``.

    Rows are dropped if their id is null, or their vector is null, zero or has a null or non-finite component.
    Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors are zero-padded. If either input
    is empty after filtering, the result is empty.
    """
    spark = vectors.sparkSession
    (vectors, n_vectors, dim), (queries, n_queries, query_dim) = _filter_valid_vectors(
        vectors
    ), _filter_valid_vectors(queries)
    if not n_vectors or not n_queries:
        return _rank_top_k(spark.createDataFrame([], _SCORES_SCHEMA), k)
    dim = max(dim, query_dim)

    # Use about sqrt(n) leaves per tree to balance traversal cost against scoring cost.
    depth = min(max(1, round(math.log2(n_vectors) / 2)), _MAX_TREE_DEPTH)
    _, sample = sample_vectors(vectors, n_vectors, settings.sample_size)
    forest = Forest.fit(as_matrix(sample, dim), settings.trees, depth, settings.seed)
    broadcast_forest = spark.sparkContext.broadcast(asdict(forest))
    index = checkpointed(_assign_leaves(vectors, broadcast_forest, dim))
    leaf_sizes = _count_occurrences(
        index.select(explode("leaves")), forest.thresholds.size
    )

    trial_ids, trial_vectors = sample_vectors(
        queries, n_queries, settings.trial_queries
    )
    n_probes = _tune_probe_count(
        index, forest, _Block(trial_ids, as_matrix(trial_vectors, dim)), k, settings
    )
    levels = _choose_cell_levels(
        leaf_sizes, settings.tile_size, shuffle_parallelism(spark)
    )
    routed_queries = checkpointed(
        _assign_probes(queries, broadcast_forest, dim, leaf_sizes, n_probes, k, levels)
    )

    probes = _explode_to_cells(routed_queries, col("visits"), levels)
    members = _explode_to_cells(
        index, transform("leaves", lambda leaf: array(leaf)), levels
    )
    block_counts = _compute_blocks_per_cell(
        probes, leaf_sizes, levels, settings.tile_size
    )
    return _rank_top_k(_score_leaves(members, probes, block_counts, dim, k), k)
