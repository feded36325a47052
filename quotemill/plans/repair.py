"""Reprocessing, backfill and rollback jobs for past dates."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from quotemill.functions.times import local_timestamp
from quotemill.operators.dates import (
    Dates,
    build_date_index,
    collect_distinct_dates,
    join_by_date,
)
from quotemill.operators.versions import current_rows
from quotemill.plans.clean import CleanReport, clean
from quotemill.plans.ingest import ingest
from quotemill.plans.publish import publish_lake
from quotemill.plans.warehouse import load, refresh_summary
from quotemill.schemas import SNAPSHOT_KEY, SNAPSHOTS, ROLLED_BACK_KEYS
from quotemill.session import checkpointed
from quotemill.sources.lake import Lake


def refetch(
    responses: DataFrame, lake: Lake, dates: Dates = None, strict: bool = False
) -> CleanReport:
    """Overwrite the raw and core partitions for refetched dates.

    A date whose new quotes are all invalid keeps its existing core rows and is listed in the report.
    """
    fetched_dates = ingest(responses, lake, dates, strict).fetched_dates
    return clean(lake.raw.read(), lake, fetched_dates)


def backfill(raw: DataFrame, lake: Lake, first: date, last: date) -> DataFrame:
    """Backfill the core, history and summary tables from a range of raw dates in a single batch.

    Returns one row per raw date with the number of snapshots that were ``inserted``, ``updated`` or ``not_newer``
    than the existing version, and the date's totals after the load.
    """
    if last < first:
        raise ValueError(f"the last date {last} lies before the first date {first}")
    report = clean(raw.filter(col("load_date").between(first, last)), lake)
    dates = report.cleaned_dates
    lake.history.create()
    changes = checkpointed(
        _count_load_changes(lake.core.read(dates), lake.history.read(dates))
    )
    load(lake.core.read(), lake, dates)
    raw_dates = dates + report.dates_without_valid_rows
    refresh_summary(lake, raw_dates)

    date_index = build_date_index(lake.spark, raw_dates)
    return join_by_date(
        join_by_date(date_index, changes, "left"),
        lake.daily_summary.read(raw_dates),
        "left",
    ).select(
        "load_date",
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("inserted", "updated", "not_newer")
        ],
        coalesce("total_assets", lit(0)).alias("current_rows"),
        "total_market_cap",
    )


def _count_load_changes(core: DataFrame, history: DataFrame) -> DataFrame:
    existing = history.groupBy(*SNAPSHOT_KEY).agg(
        F.max("load_datetime").alias("held_version")
    )
    incoming_version = col("load_datetime")
    existing_version = col("held_version")
    return (
        core.filter(col("asset_id").isNotNull())
        .join(existing, list(SNAPSHOT_KEY), "left")
        .groupBy("load_date")
        .agg(
            count_if(existing_version.isNull()).alias("inserted"),
            count_if(incoming_version > existing_version).alias("updated"),
            count_if(incoming_version <= existing_version).alias("not_newer"),
        )
    )


def roll_back(lake: Lake, loaded_at: datetime) -> DataFrame:
    """Delete all history rows loaded at ``loaded_at``, then refresh the summary and reports.

    Previous versions become current again unless compaction has removed them. Only affected monthly partitions are
    rewritten. The load's keys are journalled before any data changes, so retrying completes an interrupted rollback
    and is a no-op after a completed one.

    Returns one row per affected key with its outcome ('restored' or 'removed'), its current values, and the
    totals for its date.
    """
    history = lake.history
    journal = lake.table(f"withdrawals/{loaded_at:%Y%m%dT%H%M%S.%f}", ROLLED_BACK_KEYS)
    history.recover()
    journal.create()
    is_target_load = col("load_datetime").eqNullSafe(local_timestamp(loaded_at))
    pending_marker = journal.location / "_UNFINISHED"
    if months := history.partitions_of(history.read().filter(is_target_load)):
        existing = history.read_partitions(months)
        if not pending_marker.exists():
            journal.replace(
                existing.filter(is_target_load)
                .groupBy(*SNAPSHOT_KEY)
                .agg(count("*").alias("withdrawn_rows"))
            )
            pending_marker.write_text("")
        history.rewrite(existing.filter(~is_target_load), months)
    dates = collect_distinct_dates(journal.read())
    if pending_marker.exists():
        refresh_summary(lake, dates)
        publish_lake(lake)
        pending_marker.rename(journal.location / f"_FINISHED-{uuid.uuid4().hex}")

    affected = journal.read().join(
        current_rows(history.read(dates)), list(SNAPSHOT_KEY), "left"
    )
    totals = lake.daily_summary.read(dates).select(
        "load_date", "total_assets", "total_market_cap"
    )
    return join_by_date(affected, totals, "left").select(
        *ROLLED_BACK_KEYS.names,
        when(col("load_datetime").isNull(), "removed")
        .otherwise("restored")
        .alias("outcome"),
        *[name for name in SNAPSHOTS.names if name not in SNAPSHOT_KEY],
        "total_assets",
        "total_market_cap",
    )
