"""Jobs that maintain the history table and its daily summary."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct

from quotemill.functions.times import month_number, local_timestamp
from quotemill.models.summary import daily_summary
from quotemill.operators.dates import Dates, filter_by_dates
from quotemill.operators.versions import current_rows
from quotemill.schemas import SNAPSHOTS
from quotemill.session import checkpointed
from quotemill.sources.external import ExternalTable
from quotemill.sources.lake import Lake

log = logging.getLogger(__name__)

CURRENT_VIEW = "current_history"


def _exclude_existing_rows(incoming: DataFrame, lake: Lake) -> DataFrame:
    """Drop rows already in the history. The anti-join is skipped when dates and load times do not overlap."""
    version = col("load_datetime")
    dates, earliest, latest = incoming.agg(
        collect_set("load_date"), F.min(version), F.max(version)
    ).first()
    existing = lake.history.read(dates).filter(
        version.between(local_timestamp(earliest), local_timestamp(latest))
    )
    if existing.isEmpty():
        return incoming
    join_conditions = [
        col(f"offered.{name}").eqNullSafe(col(f"held.{name}"))
        for name in SNAPSHOTS.names
    ]
    return incoming.alias("offered").join(
        existing.alias("held"), join_conditions, "left_anti"
    )


def load(core: DataFrame, lake: Lake, dates: Dates = None) -> None:
    """Append the snapshots for the given dates to the history and register its current rows as a temporary view.

    Appending acts as an upsert because readers select the latest version of each key. Assets missing from a reload
    are therefore retained, and load order does not matter. Rows with a null asset ID have no key and are dropped.
    Rows already in the history are skipped, so the load is idempotent.
    """
    lake.history.create()
    lake.history.recover()
    lake.history.append(
        _exclude_existing_rows(
            filter_by_dates(core, dates).filter(col("asset_id").isNotNull()), lake
        )
    )
    current_rows(lake.history.read()).createOrReplaceTempView(CURRENT_VIEW)


def _to_single_partition(summary: DataFrame) -> DataFrame:
    """Coalesce to one partition. With one row per date, a single task can handle the final aggregation and write."""
    return summary.coalesce(1)


def rebuild_summary(history: DataFrame, lake: Lake, at: datetime | None = None) -> None:
    """Recompute and overwrite the daily summary for all dates."""
    lake.daily_summary.replace(_to_single_partition(daily_summary(history, at)))


def refresh_summary(
    lake: Lake, dates: Sequence[date], at: datetime | None = None
) -> None:
    """Recompute the summary for ``dates`` from all their history rows, leaving other dates unchanged.

    Recomputing each date in full yields one complete row even if it was loaded in several batches or reloaded.
    A date with no history rows ends up with no summary row.
    """
    summary = lake.daily_summary
    months = {day.year * 100 + day.month for day in dates}
    summary.create()
    summary.recover()
    unchanged = summary.read_partitions(months).filter(
        ~col("load_date").isin(list(dates))
    )
    summary.rewrite(
        _to_single_partition(
            unchanged.unionByName(daily_summary(lake.history.read(dates), at))
        ),
        months,
    )


def load_and_summarise(core: DataFrame, lake: Lake, dates: Sequence[date]) -> None:
    """Load the given dates and refresh their summary rows."""
    load(core, lake, dates)
    refresh_summary(lake, dates)


def import_history(history: DataFrame, lake: Lake) -> None:
    """Import an external history into the lake, including all row versions, and rebuild the summary."""
    lake.history.append(history)
    rebuild_summary(lake.history.read(), lake)


def compact(lake: Lake, months: Sequence[int] | None = None) -> DataFrame:
    """Rewrite monthly partitions (``yyyyMM``, all by default) with only their current rows and return statistics.

    Readers see the same rows before and after compaction, even if it is interrupted. Partitions are rewritten one
    at a time, which limits extra storage to one month and preserves completed work on failure.
    """
    history = lake.history
    history.recover()
    selected = [
        month
        for month in history.partitions()
        if months is None or int(month) in months
    ]
    load_month = month_number(col("load_date")).alias("load_month")
    before = checkpointed(
        history.read_partitions(selected)
        .groupBy(load_month)
        .agg(count("*").alias("rows_before"))
    )
    for month in selected:
        history.rewrite(current_rows(history.read_partitions([month])), [month])
        log.info("compacted %s", month)
    after = (
        history.read_partitions(selected)
        .groupBy(load_month)
        .agg(
            count("*").alias("rows_after"),
            count_distinct("load_date").alias("date_count"),
            F.sum("market_cap").alias("market_cap_sum"),
        )
    )
    return before.join(after, "load_month")


def export_snapshot(core: DataFrame, load_date: date, target: ExternalTable) -> None:
    """Append the core rows for one date, including those with null IDs, to an external table."""
    target.append(filter_by_dates(core, [load_date]).select(*SNAPSHOTS.names))
