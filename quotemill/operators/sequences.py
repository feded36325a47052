"""Distributed ``lag`` for sequences that may be too long for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, when


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    slot: Column,
    previous: Mapping[str, str],
) -> DataFrame:
    """Add values from the previous row, like ``lag`` partitioned by ``keys`` and ordered by ``order``.

    ``previous`` maps each output column to its source column. ``order`` must be unique within a key,
    and ``slot`` (for example, the hour) must be non-decreasing as ``order`` increases.

    Each sequence is partitioned into slots that are sorted independently. A second window over only the first
    and last row of each slot fills in the lagged values across slot boundaries.
    """
    slot_window = Window.partitionBy(*keys, "_slot").orderBy(order)
    key_window = Window.partitionBy(*keys).orderBy(order)
    lagged_df = df.withColumn("_slot", slot).withColumns(
        {
            "_first": lag(order).over(slot_window).isNull(),
            "_last": lead(order).over(slot_window).isNull(),
            **{
                name: lag(source).over(slot_window) for name, source in previous.items()
            },
        }
    )
    is_boundary = col("_first") | col("_last")
    boundary_df = lagged_df.filter(is_boundary).withColumns(
        {
            name: when(col("_first"), lag(source).over(key_window)).otherwise(col(name))
            for name, source in previous.items()
        }
    )
    return (
        lagged_df.filter(~is_boundary)
        .unionByName(boundary_df)
        .drop("_slot", "_first", "_last")
    )
