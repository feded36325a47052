"""Pairwise comparison within buckets, using tiles of bounded size and processing many tiles per Python call.

A bucket within the size limit is a single tile. An oversized bucket is hashed into blocks, and each pair of blocks
becomes a tile, which splits the work evenly. Pairs are cells of a tile's matrices and are never materialised as rows.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from quotemill.operators.groups import lookup_join
from quotemill.session import shuffle_parallelism

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GroupFunction = Callable[[pa.RecordBatch], pa.RecordBatch | None]

_ROWS_PER_OUTPUT = 1 << 19
_RESULTS_PER_OUTPUT = 4096


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key from sorted batches, concatenating groups that span batch boundaries."""
    chunks, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        starts = [
            0,
            *(
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            ).tolist(),
        ]
        for start, stop, key in zip(
            starts, [*starts[1:], len(batch)], key_values[starts].tolist(), strict=True
        ):
            if chunks and key != current_key:
                yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
                chunks = []
            chunks.append(batch.slice(start, stop - start))
            current_key = key
    if chunks:
        yield pa.concat_batches(chunks)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupFunction,
    schema: str,
    combine: GroupFunction | None = None,
) -> DataFrame:
    """Group by the integer ``keys`` and apply ``func`` to each group. The caller must keep group sizes bounded.

    ``combine`` optionally reduces the results of multiple groups within each task (a map-side combine).
    """

    def buffer_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_rows = [], 0
        for result in filter(None, map(func, _iter_groups(batches, keys))):
            results.append(result)
            buffered_rows += len(result)
            if buffered_rows >= _ROWS_PER_OUTPUT or len(results) >= _RESULTS_PER_OUTPUT:
                yield pa.concat_batches(results)
                results, buffered_rows = [], 0
        if results:
            yield pa.concat_batches(results)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            map(combine, buffer_results(batches))
            if combine
            else buffer_results(batches)
        )

    # Groups are small but compute-intensive, so set the partition count explicitly to prevent coalescing.
    partitioned_df = df.repartition(shuffle_parallelism(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(
        process_partition, schema
    )


def _find_oversized_buckets(
    entries_df: DataFrame,
    keys: Sequence[str],
    size: int,
    weight: Column,
    clique: Column,
) -> DataFrame:
    """Return buckets exceeding ``size``, with the highest-weight clique and block counts inside and outside it."""
    clique_weight = when(col("_clique").isNotNull(), col("load"))
    return (
        entries_df.groupBy(*keys, clique.alias("_clique"))
        .agg(F.sum(weight).alias("load"))
        .groupBy(*keys)
        .agg(
            F.sum("load").alias("load"),
            coalesce(F.max(clique_weight), lit(0)).alias("clique_load"),
            max_by("_clique", clique_weight).alias("_clique"),
        )
        .filter(col("load") > size)
        .select(
            *keys,
            "_clique",
            ceil((col("load") - col("clique_load")) / size).alias("_open_blocks"),
            ceil(col("clique_load") / size).alias("_clique_blocks"),
        )
    )


def map_tiles(
    entries_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    func: GroupFunction,
    schema: str,
    size: int,
    weight: Column | None = None,
    clique: str | None = None,
    payload: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to tiles such that each pair of entries in a bucket is compared in exactly one tile.

    Buckets are defined by the integer ``keys``. A block holds about ``size`` entries, or that total of an integer
    ``weight``. Entries with the same ``clique`` are already known to match and need no comparison, so an oversized
    bucket with a single clique is skipped. ``payload`` holds the wide columns, one row per ``id_col``, and is
    joined only after bucket sizes are computed. ``func`` gets a tile's pairs from :func:`get_tile_pairs`.
    """
    clique_id = col(clique) if clique else lit(None).cast("long")
    oversized_df = _find_oversized_buckets(
        entries_df, keys, size, lit(1) if weight is None else weight, clique_id
    )

    non_clique_blocks = coalesce("_open_blocks", lit(1))
    clique_blocks = coalesce("_clique_blocks", lit(0))
    in_clique = clique_id == col("_clique")
    id_hash = xxhash64(id_col)
    block = when(in_clique, non_clique_blocks + pmod(id_hash, clique_blocks)).otherwise(
        pmod(id_hash, non_clique_blocks)
    )
    num_paired_blocks = when(in_clique, non_clique_blocks).otherwise(
        non_clique_blocks + clique_blocks
    )
    blocks_df = (
        lookup_join(entries_df, oversized_df, keys, spread_by=[id_col])
        .filter(num_paired_blocks > 0)
        .select(
            *entries_df.columns,
            block.alias("_block"),
            num_paired_blocks.alias("_partners"),
        )
    )
    if payload is not None:
        blocks_df = blocks_df.join(payload, id_col)
    block_id = col("_block")
    paired_block_id = col("_partner")
    tiles_df = (
        blocks_df.withColumn(
            "_partner", explode(sequence(lit(0), col("_partners") - 1))
        )
        .withColumns(
            {
                "_left": least(block_id, paired_block_id),
                "_right": greatest(block_id, paired_block_id),
            }
        )
        .drop("_partner", "_partners")
    )
    return map_groups(tiles_df, [*keys, "_left", "_right"], func, schema)


def get_tile_pairs(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask over their cross product that selects each pair once."""
    blocks = tile["_block"].to_numpy()
    left_block = tile["_left"][0].as_py()
    right_block = tile["_right"][0].as_py()
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    return left, right, (left[:, None] < right) | (left_block != right_block)
