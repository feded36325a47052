"""Build per-asset vectors of daily changes and compute their pairwise correlations in tiles of bounded size."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from quotemill.functions.kernels import to_dense_matrix, paired_correlations, pearson
from quotemill.functions.span_hashing import SKETCH_SCHEMA, SpanLSH
from quotemill.operators.dates import build_date_index, join_by_date
from quotemill.operators.tiles import get_tile_pairs, map_tiles
from quotemill.operators.versions import current_rows
from quotemill.session import checkpointed, shuffle_parallelism

_PAIR_SCHEMA = "one string, other string"


def _ordered_pair_columns() -> list[Column]:
    return [
        least("one", "other").alias("asset_a"),
        greatest("one", "other").alias("asset_b"),
    ]


def change_series(history_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return each asset's non-null daily ``changes`` on ``dates``, with their indices in ``positions``."""
    changes_df = current_rows(history_df, "change_24h").where(
        col("change_24h").isNotNull()
    )
    # Series are small but expensive to hash, so set the partition count explicitly to prevent coalescing.
    return (
        join_by_date(changes_df, build_date_index(history_df.sparkSession, dates))
        .repartition(shuffle_parallelism(history_df.sparkSession), "asset_id")
        .groupBy("asset_id")
        .agg(
            collect_list(
                struct("position", col("change_24h").cast("double").alias("change"))
            ).alias("days")
        )
        .select(
            "asset_id",
            col("days.position").alias("positions"),
            col("days.change").alias("changes"),
        )
    )


def all_correlations(
    series_df: DataFrame, days: int, min_days: int, block_size: int = 500
) -> DataFrame:
    """Compute the Pearson correlation over shared dates for each unique pair with at least ``min_days`` of overlap.

    Series are hashed into blocks of about ``block_size``, and each pair of blocks is computed as a matrix product.
    """

    def correlate_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        left, right, pair_mask = get_tile_pairs(tile)
        matrix = to_dense_matrix(
            tile["positions"], tile["changes"], days, missing=np.nan
        )
        overlap_days, correlation = pearson(
            matrix[left], matrix[right], pair_mask, min_days
        )
        rows, columns = np.nonzero(pair_mask & (overlap_days >= min_days))
        return pa.record_batch(
            {
                "one": tile["asset_id"].take(left[rows]),
                "other": tile["asset_id"].take(right[columns]),
                "day_count": overlap_days[rows, columns],
                "correlation": pa.array(correlation[rows, columns], from_pandas=True),
            }
        )

    single_bucket_df = checkpointed(series_df.withColumn("bucket", lit(0)))
    output_schema = f"{_PAIR_SCHEMA}, day_count long, correlation double"
    pairs_df = map_tiles(
        single_bucket_df,
        ["bucket"],
        "asset_id",
        correlate_tile,
        output_schema,
        block_size,
    )
    return pairs_df.select(*_ordered_pair_columns(), "day_count", "correlation")


def _bucket_entries(series_df: DataFrame, lsh: SpanLSH) -> DataFrame:
    """Emit an asset's ID and signature for each LSH bucket it is indexed in (``resides``) or probes (``asks``).
    Bands with no probes are skipped, using a broadcast table with one row per date span.
    """
    sketches_df = checkpointed(
        series_df.mapInArrow(lambda batches: lsh.sketches(batches), SKETCH_SCHEMA)
    )
    active_bands_df = sketches_df.groupBy("span").agg(
        F.max("asked_bands").cast("int").alias("bands")
    )
    index_key = col("home")
    is_probe = col("band") < col("asked_bands")
    width = when(is_probe, F.pow(2, "ignored_bits").cast("long")).otherwise(1)
    bucket = (col("span") * lsh.bands + col("band")) * (1 << lsh.bits) + col("key")
    return (
        sketches_df.join(broadcast(active_bands_df), "span")
        .select("*", posexplode(F.slice("keys", 1, col("bands"))).alias("band", "home"))
        .withColumn(
            "key",
            explode(
                sequence(
                    index_key - index_key % width,
                    index_key - index_key % width + width - 1,
                )
            ),
        )
        .withColumns(
            {"bucket": bucket, "asks": is_probe, "resides": col("key") == index_key}
        )
        .select("bucket", "asset_id", "signature", "asks", "resides")
    )


def high_correlations(
    series_df: DataFrame, lsh: SpanLSH, block_size: int = 500
) -> DataFrame:
    """Find pairs of materialised series whose exact correlation is at least ``lsh.threshold``. LSH may miss a few.

    Only IDs and short signatures are shuffled into buckets. Full series are joined once per candidate pair.
    """
    candidates_df = map_tiles(
        _bucket_entries(series_df, lsh),
        ["bucket"],
        "asset_id",
        lsh.screen,
        _PAIR_SCHEMA,
        block_size,
    )
    pairs_df = (
        candidates_df.where(col("one") != col("other"))
        .select(*_ordered_pair_columns())
        .distinct()
    )
    for side in "ab":
        series_struct = struct("positions", "changes").alias(f"series_{side}")
        pairs_df = pairs_df.join(
            series_df.select(col("asset_id").alias(f"asset_{side}"), series_struct),
            f"asset_{side}",
        )
    return (
        pairs_df.withColumn(
            "measured", paired_correlations(col("series_a"), col("series_b"), lsh.days)
        )
        .select("asset_a", "asset_b", "measured.*")
        .where(
            (col("day_count") >= lsh.min_days) & (col("correlation") >= lsh.threshold)
        )
    )
