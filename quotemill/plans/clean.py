"""Cleaning job that transforms raw quotes into daily snapshots."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from quotemill.models.quotes import (
    core_rows,
    invalid_quotes,
    row_counts,
    aggregate_quotes,
    untimely_quotes,
)
from quotemill.operators.dates import Dates, collect_distinct_dates, filter_by_dates
from quotemill.session import cached
from quotemill.sources.lake import Lake
from quotemill.sources.table import PartitionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanReport:
    """Row counts for a cleaning run, and the dates with and without valid rows."""

    raw_rows: int
    valid_rows: int
    core_rows: int
    cleaned_dates: list[date]
    dates_without_valid_rows: list[date]


def clean(raw: DataFrame, lake: Lake, dates: Dates = None) -> CleanReport:
    """Overwrite the core partitions for the given dates with the latest valid quote per asset.

    A date with no valid quotes keeps its existing core rows and is listed in the report.
    """
    with cached(aggregate_quotes(filter_by_dates(raw, dates))) as aggregated:
        lake.core.replace_partitions(core_rows(aggregated))
        daily_counts = sorted(row_counts(aggregated).collect())
    report = CleanReport(
        raw_rows=sum(row.raw_rows for row in daily_counts),
        valid_rows=sum(row.valid_rows for row in daily_counts),
        core_rows=sum(row.core_rows for row in daily_counts),
        cleaned_dates=[row.load_date for row in daily_counts if row.valid_rows],
        dates_without_valid_rows=[
            row.load_date for row in daily_counts if not row.valid_rows
        ],
    )
    log.info(
        "read %d raw rows; %d were valid and %d kept",
        report.raw_rows,
        report.valid_rows,
        report.core_rows,
    )
    for load_date in report.dates_without_valid_rows:
        log.warning("%s has no valid quote; its core rows stay as they were", load_date)
    return report


def quarantine_quotes(raw: DataFrame, lake: Lake, dates: Dates = None) -> None:
    """Write invalid quotes to the quarantine table, clearing dates that no longer have any."""
    raw = filter_by_dates(raw, dates)
    lake.rejected_quotes.rewrite(invalid_quotes(raw), collect_distinct_dates(raw))


def quarantine_out_of_range_quotes(
    raw: DataFrame, quarantine: PartitionedTable, range_ms: int
) -> None:
    """Quarantine quotes that a report excludes for a timestamp beyond ``range_ms``, and log the quarantine path."""
    if not (out_of_range := untimely_quotes(raw, range_ms)).isEmpty():
        quarantine.replace(out_of_range)
        log.warning(
            "some quotes have a time out of range; they are kept in %s", quarantine.path
        )
