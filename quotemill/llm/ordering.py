"""Compute global row indices and prefix sums without shuffling all rows into a single partition.

Rows are range-partitioned. Each partition is processed independently, then offset by the totals of earlier partitions.
Sampling the range boundaries scans the input an extra time, so checkpoint inputs that are expensive to compute.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from quotemill.session import checkpointed

# ``monotonically_increasing_id`` stores the per-partition row number in these low bits and the partition id above them.
_ROW_BITS = 33


def _with_partition_offsets(partitioned: DataFrame, weight: Column) -> DataFrame:
    """Add ``_offset``, the total weight of all earlier partitions. Collects and broadcasts one row per partition."""
    totals = (
        partitioned.groupBy("_range")
        .agg(F.sum(weight).alias("total"))
        .toArrow()
        .sort_by("_range")
    )
    offsets = pc.subtract(pc.cumulative_sum(totals["total"]), totals["total"])
    offsets_df = partitioned.sparkSession.createDataFrame(
        pa.table({"_range": totals["_range"], "_offset": offsets})
    )
    return partitioned.join(broadcast(offsets_df), "_range")


def with_row_index(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index. Ties in ``order_by`` are broken arbitrarily."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = checkpointed(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partitioned = indexed.withColumn("_range", shiftright(output_col, _ROW_BITS))
    row_index = col("_offset") + col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return _with_partition_offsets(partitioned, lit(1)).select(
        *df.columns, row_index.alias(output_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer column ``weight_col`` over all preceding rows. ``order_by`` must be a unique key."""
    partitioned = checkpointed(
        df.repartitionByRange(*order_by).withColumn(
            "_range", spark_partition_id().cast("long")
        )
    )
    running_sum = F.sum(weight_col).over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    prefix_sum = col("_offset") + running_sum - col(weight_col)
    return _with_partition_offsets(partitioned, col(weight_col)).select(
        *df.columns, prefix_sum.alias(output_col)
    )
