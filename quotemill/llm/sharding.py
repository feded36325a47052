"""Cluster rows into shards along a Hilbert curve to enable data skipping for filters on any of several columns.

Each column is quantised into equal-frequency bins, which together form a grid of cells. The curve only moves between
adjacent cells, so a contiguous range covers a compact region and each shard has tight min/max bounds on every column.
"""

from bisect import bisect_right
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    col,
    count,
    floor,
    inline,
    lit,
    struct,
    when,
)

from quotemill.llm.ordering import with_row_index, with_exclusive_prefix_sum

_INDEX_BITS = 63


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute each point's Hilbert index, given one array of ``bits``-bit coordinates per dimension.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = [np.array(axis, dtype=np.int64) for axis in coordinates]
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _compute_quantile_bins(
    df: DataFrame, axes: Sequence[str], num_rows: int, bits: int
) -> list[tuple[list, list[int]]]:
    """Return the lower edges and ids of the non-empty bins for each axis. Values are binned by their midrank.

    Quantiles are exact and computed over all rows. Rows are first aggregated by value, so frequent values cause no skew.
    """
    axis_structs = [
        struct(
            lit(i).alias("axis"),
            *[when(lit(name == axis), col(name)).alias(name) for name in axes],
        )
        for i, axis in enumerate(axes)
    ]
    counts_df = df.select(inline(array(*axis_structs))).groupBy("axis", *axes).count()
    midrank = col("before") - col("axis").cast("long") * num_rows + col("count") / 2
    edges = (
        with_exclusive_prefix_sum(counts_df, ["axis", *axes], "count", "before")
        .groupBy("axis", floor(midrank / max(num_rows, 1) * (1 << bits)).alias("cell"))
        .agg(*[F.min(name).alias(name) for name in axes])
        .toArrow()
        .sort_by("cell")
    )
    valid_edges = [
        edges.filter(pc.invert(edges[name].is_null(nan_is_null=True))) for name in axes
    ]
    return [
        (table[name].to_pylist(), table["cell"].to_pylist())
        for name, table in zip(axes, valid_edges, strict=True)
    ]


def _assign_cells(values: pa.Array, edges: list, bin_ids: list[int]) -> np.ndarray:
    encoded, bin_ids = pc.dictionary_encode(values, null_encoding="encode"), [
        0,
        *bin_ids,
    ]
    lookup = [
        0 if value is None else bin_ids[bisect_right(edges, value)]
        for value in encoded.dictionary.to_pylist()
    ]
    return np.array(lookup, dtype=np.int64)[encoded.indices.to_numpy()]


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    key: str = "doc_id",
    bits: int = 10,
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard``, and zero-based, consecutive ``slot`` within the shard.

    Shards are contiguous ranges of the curve whose row counts differ by at most one. ``dimensions`` are numeric, string,
    date or time columns, each quantised into ``2**bits`` bins. Nulls sort first and NaN last. Rows in the same cell are
    ordered by ``key`` and may span shards, so frequent values cause no skew. Duplicate rows each get their own slot.
    With fewer rows than shards, the trailing shards are empty. Empty input returns no rows. Existing ``curve_index``,
    ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1 or not 0 < len(dimensions) * bits <= _INDEX_BITS:
        raise ValueError(
            f"sharding needs at least one shard, and from 1 to {_INDEX_BITS} bits over all dimensions"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    row_struct = struct(
        *[df[f"`{name}`"] for name in df.drop("curve_index", "shard", "slot").columns]
    )
    coordinates = [
        col(dimension).alias(axis)
        for dimension, axis in zip(dimensions, axes, strict=True)
    ]
    points_df = df.select(row_struct.alias("row"), col(key).alias("key"), *coordinates)
    num_rows = points_df.count()
    axis_bins = _compute_quantile_bins(points_df, axes, num_rows, bits)

    @arrow_udf("long")
    def compute_curve_index(points: pa.Array) -> pa.Array:
        cells = [
            _assign_cells(values, *bins)
            for values, bins in zip(points.flatten(), axis_bins, strict=True)
        ]
        return pa.array(hilbert_index(cells, bits))

    indexed_df = points_df.select(
        "row", "key", compute_curve_index(struct(*axes)).alias("curve_index")
    )
    base_size, num_larger_shards = divmod(num_rows, shards)
    in_larger_shard = col("position") < num_larger_shards * (base_size + 1)
    shard_size = when(in_larger_shard, base_size + 1).otherwise(base_size)
    adjusted_position = col("position") - when(in_larger_shard, 0).otherwise(
        num_larger_shards
    )
    return with_row_index(indexed_df, ["curve_index", "key"], "position").select(
        "row.*",
        "curve_index",
        call_function("div", adjusted_position, shard_size).cast("int").alias("shard"),
        (adjusted_position % shard_size).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet table partitioned by shard. Rows are already in curve order, so no shuffle is
    needed, and file and row group statistics are as tight as the shard bounds."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build a pruning manifest with each shard's row count (``rows``), ``min_<dimension>`` and ``max_<dimension>``."""
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded_df.groupBy("shard").agg(count("*").alias("rows"), *bounds)
