"""Operators that rely on the low cardinality of dates.

Data with a fixed number of rows per date grows by only hundreds of rows a year, regardless of market size.
Per-date aggregates are therefore safe to broadcast or sort in a single task, and one asset's current rows fit
in a single window partition. The number of rows within a date has no such bound.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, lead, lit, posexplode, unix_date

Dates = Sequence[date] | None


def collect_distinct_dates(df: DataFrame, date_col: str = "load_date") -> list[date]:
    """Collect the distinct dates in a column, sorted in ascending order."""
    return sorted(row[0] for row in df.select(date_col).distinct().collect())


def filter_by_dates(df: DataFrame, dates: Dates) -> DataFrame:
    """Filter to the given load dates, or return all rows if ``dates`` is ``None``."""
    return df if dates is None else df.filter(col("load_date").isin(list(dates)))


def latest_date(df: DataFrame) -> Column:
    """Return the latest load date in ``df`` as a scalar subquery."""
    return df.agg(F.max("load_date")).scalar()


def filter_latest_date(df: DataFrame) -> DataFrame:
    """Filter to the latest load date."""
    return df.filter(col("load_date") == latest_date(df))


def join_by_date(
    df: DataFrame, per_date_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a table with at most one row per load date, avoiding a shuffle of ``df``."""
    return df.join(broadcast(per_date_df), "load_date", how)


def cumulative_date_window() -> WindowSpec:
    """Return a window from the first date through the current row, for tables with one row per load date."""
    return Window.orderBy(unix_date("load_date"))


def build_date_index(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    """Build a DataFrame of zero-based ``position`` and ``load_date`` from the given dates."""
    indexed_dates = posexplode(lit(list(dates)).cast("array<date>"))
    return spark.range(1, numPartitions=1).select(
        indexed_dates.alias("position", "load_date")
    )


def snapshot_calendar(df: DataFrame) -> DataFrame:
    """Return each distinct load date with the ``previous_date`` and ``next_date`` present in the data."""
    adjacent_dates = {"previous_date": lag("load_date"), "next_date": lead("load_date")}
    dates_df = df.select("load_date").distinct()
    return dates_df.withColumns(
        {
            name: expr.over(cumulative_date_window())
            for name, expr in adjacent_dates.items()
        }
    )


def asset_window() -> WindowSpec:
    """Return a window over current rows, partitioned by asset and ordered by load date."""
    return Window.partitionBy("asset_id").orderBy(unix_date("load_date"))


def asset_range_window(start: int, end: int) -> WindowSpec:
    """Return a window over an asset's current rows from ``start`` to ``end`` calendar days after the row's date."""
    return asset_window().rangeBetween(start, end)
