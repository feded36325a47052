"""Deduplication of versioned rows to their current version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from quotemill.schemas import SNAPSHOT_KEY, SNAPSHOTS, VERSION_ORDER


def max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing ``order_cols`` from left to right with nulls lowest.

    Partial aggregation means each task shuffles at most one row per key, regardless of the number of duplicates.
    """
    return (
        df.groupBy(*key_cols)
        .agg(F.max(struct(*order_cols)).alias("greatest"))
        .select(*key_cols, "greatest.*")
    )


def current_rows(history: DataFrame, *columns: str) -> DataFrame:
    """Return the current version of each asset and date, with the key and ``columns`` (all columns by default).

    A column depends only on those before it in the version order, so passing ``columns`` prunes the later ones,
    notably the long names, from the scan and the shuffle.
    """
    last_index = max(map(VERSION_ORDER.index, columns or VERSION_ORDER))
    current = max_row_per_key(history, SNAPSHOT_KEY, VERSION_ORDER[: last_index + 1])
    return (
        current.select(*SNAPSHOT_KEY, *columns)
        if columns
        else current.select(*SNAPSHOTS.names)
    )
