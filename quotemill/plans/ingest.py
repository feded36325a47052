"""Ingest job that loads landed responses into the raw layer."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quotemill.models.responses import (
    is_accepted,
    select_latest_runs,
    raw_rows,
    with_verdicts,
)
from quotemill.operators.dates import Dates, filter_by_dates
from quotemill.session import cached, run_concurrently
from quotemill.sources.lake import Lake

log = logging.getLogger(__name__)


class IngestError(RuntimeError):
    """Raised in strict mode when a response is rejected or a date has no accepted response."""


@dataclass(frozen=True)
class IngestReport:
    """Accepted and rejected response counts, and the dates whose raw partitions were overwritten."""

    accepted: int
    rejected: int
    fetched_dates: list[date]


def validate_for_storage(responses: DataFrame, lake: Lake) -> DataFrame:
    """Validate responses, retaining the body only for rejected ones, which need it in quarantine."""
    validated = with_verdicts(responses, lake.extra_fields, lake.all_fields)
    return validated.withColumn("body", when(~is_accepted(), col("body")))


def quarantine_responses(validated: DataFrame, lake: Lake) -> None:
    """Append rejected responses that are not already quarantined, preserving those from earlier runs."""
    quarantine = lake.rejected_responses
    rejected = validated.filter(~is_accepted())
    quarantine.append(
        quarantine.unseen(rejected, ["load_date", "load_datetime", "response_id"])
    )


def ingest(
    responses: DataFrame, lake: Lake, dates: Dates = None, strict: bool = False
) -> IngestReport:
    """Overwrite each date's raw partition from its latest run with an accepted response, if there is one.

    Rejected responses are quarantined. In ``strict`` mode, a rejected response or a date with no accepted response
    also fails the job before the raw layer is modified.
    """
    with cached(
        validate_for_storage(filter_by_dates(responses, dates), lake)
    ) as validated:
        counts = (
            validated.groupBy("load_date", is_accepted().alias("accepted"))
            .count()
            .collect()
        )
        report = IngestReport(
            accepted=sum(row["count"] for row in counts if row.accepted),
            rejected=sum(row["count"] for row in counts if not row.accepted),
            fetched_dates=sorted(row.load_date for row in counts if row.accepted),
        )

        def write_raw() -> None:
            if strict:
                _require_successful_fetch(report, dates)
            lake.raw.replace_partitions(
                raw_rows(
                    select_latest_runs(validated), lake.extra_fields, lake.all_fields
                )
            )

        run_concurrently(
            lake.spark, lambda: quarantine_responses(validated, lake), write_raw
        )
    log.info("accepted %d responses and rejected %d", report.accepted, report.rejected)
    return report


def _require_successful_fetch(report: IngestReport, dates: Dates) -> None:
    if report.rejected:
        raise IngestError(
            f"{report.rejected} responses were rejected; the quarantine has the reasons"
        )
    if not report.fetched_dates:
        raise IngestError("no response was accepted")
    if missing_dates := sorted(set(dates or ()) - set(report.fetched_dates)):
        raise IngestError(
            f"no response was accepted for {', '.join(map(str, missing_dates))}"
        )
