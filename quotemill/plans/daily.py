"""Daily pipeline orchestration: run load dates through every stage and resume interrupted runs."""

import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from quotemill.models.marts import staged_assets
from quotemill.plans.clean import clean
from quotemill.plans.ingest import ingest
from quotemill.plans.publish import check_models, publish_lake
from quotemill.plans.warehouse import load, refresh_summary
from quotemill.session import cached
from quotemill.sources.lake import Lake

log = logging.getLogger(__name__)

STAGES = ("ingest", "clean", "load", "summarise", "publish", "check")


@dataclass(frozen=True)
class Run:
    """Progress of a daily run. The run log stores one small file per completed stage.

    ``load_dates`` are the input to the next stage: the fetched dates after ingest, then those with a valid quote.
    """

    run_id: str
    load_dates: list[date]
    stages_done: int


def run_daily(
    responses: DataFrame,
    lake: Lake,
    dates: Sequence[date],
    strict: bool = False,
    stop_after: str = STAGES[-1],
) -> None:
    """Run the pipeline for ``dates`` from ingest through the ``stop_after`` stage (the quality checks by default).

    Each stage processes all dates in one batch. A date with no accepted response or valid quote is skipped without
    blocking the others. An error stops the run at the failing stage, where :func:`resume_daily` restarts it.
    """
    last_stage_index = STAGES.index(stop_after)
    fetched_dates = ingest(responses, lake, dates, strict).fetched_dates
    run = Run(
        f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}",
        fetched_dates,
        stages_done=1,
    )
    _record_progress(run, lake)
    _run_pending_stages(run, lake, last_stage_index)


def resume_daily(lake: Lake) -> list[Run]:
    """Resume and return all runs interrupted after ingest, using the state stored in the lake.

    A stage that completed but was not logged runs again, which is safe because stages are idempotent.
    """
    runs = unfinished_runs(lake)
    for run in runs:
        _run_pending_stages(run, lake, len(STAGES) - 1)
    return runs


def unfinished_runs(lake: Lake) -> list[Run]:
    """Return the runs that have not logged the final stage, oldest first."""
    # Entries are named "<run id>_<stages done>" and listed in sorted order; run IDs begin with the start timestamp.
    last_entries = dict(
        name.split("_")
        for name in lake.run_log.names()
        if re.fullmatch(r"[^_.]+_\d", name)
    )
    return [
        Run(
            run_id,
            list(
                map(
                    date.fromisoformat,
                    (lake.run_log / f"{run_id}_{done}").read_text().split(),
                )
            ),
            int(done),
        )
        for run_id, done in last_entries.items()
        if int(done) < len(STAGES)
    ]


def _run_pending_stages(run: Run, lake: Lake, last_stage_index: int) -> None:
    def mark_complete(stage: str) -> None:
        _record_progress(
            replace(run, load_dates=dates, stages_done=STAGES.index(stage) + 1), lake
        )

    dates, pending_stages = (
        run.load_dates,
        STAGES[run.stages_done : last_stage_index + 1],
    )
    if "clean" in pending_stages:
        dates = clean(lake.raw.read(), lake, dates).cleaned_dates
        mark_complete("clean")
    if "load" in pending_stages:
        load(lake.core.read(), lake, dates)
        mark_complete("load")
    if "summarise" in pending_stages:
        refresh_summary(lake, dates)
        mark_complete("summarise")
    if "publish" in pending_stages or "check" in pending_stages:
        # Spark reuses the cached staged rows in both stages, so the history is shuffled only once.
        with cached(staged_assets(lake.history.read())):
            if "publish" in pending_stages:
                publish_lake(lake)
                mark_complete("publish")
            if "check" in pending_stages:
                check_models(lake.history.read(), lake, lake.daily_summary.read())
                mark_complete("check")


def _record_progress(run: Run, lake: Lake) -> None:
    (lake.run_log / f"{run.run_id}_{run.stages_done}").write_text(
        "\n".join(map(str, run.load_dates))
    )
    log.info("run %s finished stage %s", run.run_id, STAGES[run.stages_done - 1])
