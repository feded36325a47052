"""Exact ranks, running sums and medians within groups that may be too large to sort in one task.

Values are range-partitioned into buckets of similar row counts. Each bucket of a group is sorted independently,
then offset by the totals of the higher buckets. Bucket boundaries affect only load balancing, not the result.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, rank, when

from quotemill.operators.groups import SaltedGroups, salt
from quotemill.session import checkpointed, shuffle_parallelism

_BANDS_PER_TASK = 2


def quantile_boundaries(df: DataFrame, value_col: str) -> list[float]:
    """Return approximate quantiles of ``value_col``, a few per task. Very frequent values appear as boundaries."""
    num_buckets = _BANDS_PER_TASK * shuffle_parallelism(df.sparkSession)
    values_df = df.select(col(value_col).cast("double"))
    return values_df.approxQuantile(
        value_col, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )


def _assign_range_buckets(
    df: DataFrame, value_col: str, boundaries: Sequence[float], spread_by: Sequence[str]
) -> DataFrame:
    """Assign rows to range buckets. Each boundary value gets its own bucket, salted because ties need no ordering."""
    splits = {
        split
        for boundary in boundaries or [0.0]
        for split in (boundary, math.nextafter(boundary, math.inf))
    }
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(splits), math.inf],
        inputCol=value_col,
        outputCol="_split",
    )
    bucket = coalesce(col("_split").cast("int"), lit(0))
    is_boundary = bucket % 2 == 1
    return bucketizer.transform(df).select(
        *df.columns,
        bucket.alias("_band"),
        coalesce(when(is_boundary, col(value_col)), lit(0)).alias("_tie"),
        coalesce(when(is_boundary, salt(df.sparkSession, spread_by)), lit(0)).alias(
            "_part"
        ),
    )


def with_rank_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    boundaries: Sequence[float],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add rank statistics within each group, ordered by ``value_col`` descending. Keys and values must not be null.

    ``rows_above`` counts strictly greater values. ``rows_through`` and ``sum_through`` are the cumulative count
    and sum, including ties. ``group_rows`` and ``group_sum`` are the group totals.
    """
    partition_cols = [*keys, "_band", "_tie", "_part"]
    bucketed_df = _assign_range_buckets(df, value_col, boundaries, spread_by)

    running_window = Window.partitionBy(*keys).orderBy(desc("_band"), desc("_tie"))
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    group_window = running_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*partition_cols)
        .agg(count("*").alias("rows"), F.sum(value_col).alias("sum"))
        .select(
            *partition_cols,
            (
                F.sum("rows").over(running_window) - F.sum("rows").over(ties_window)
            ).alias("_rows_higher"),
            (F.sum("rows").over(running_window) - col("rows")).alias("_rows_elsewhere"),
            (F.sum("sum").over(running_window) - col("sum")).alias("_sum_elsewhere"),
            F.sum("rows").over(group_window).alias("group_rows"),
            F.sum("sum").over(group_window).alias("group_sum"),
        )
    )

    bucket_window = Window.partitionBy(*partition_cols).orderBy(desc(value_col))
    return bucketed_df.join(offsets_df, partition_cols).select(
        *df.columns,
        (col("_rows_higher") + rank().over(bucket_window) - 1).alias("rows_above"),
        (col("_rows_elsewhere") + count("*").over(bucket_window)).alias("rows_through"),
        (col("_sum_elsewhere") + F.sum(value_col).over(bucket_window)).alias(
            "sum_through"
        ),
        "group_rows",
        "group_sum",
    )


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add the exact per-group median of the decimal column ``value_col`` as ``output_col``.

    ``df`` is checkpointed first because it is read several times.
    """
    df = checkpointed(df)
    is_middle = (2 * col("rows_above") <= col("group_rows")) & (
        2 * col("rows_through") >= col("group_rows")
    )
    middle_value = when(is_middle, col(value_col))
    median = (F.min(middle_value) + F.max(middle_value)) * lit(Decimal("0.5"))
    ranked_df = with_rank_stats(
        df, keys, value_col, quantile_boundaries(df, value_col), spread_by
    )
    groups = SaltedGroups(df.sparkSession, keys, spread_by)
    return groups.join(df, groups.agg(ranked_df, median.alias(output_col)))
