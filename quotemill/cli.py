"""The command line: one subcommand per job, for a scheduler or an operator to call.

The exit status is 0 on success, 3 if the job ran but checks failed, and otherwise that of an error.
"""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill import schemas
from quotemill.analytics import queries as analytics_queries
from quotemill.analytics import sketches
from quotemill.learning import outlook
from quotemill.learning import queries as learning_queries
from quotemill.plans import clean, daily, ingest, publish, repair, serving, warehouse
from quotemill.plans import queries as job_queries
from quotemill.quality import queries as quality_queries
from quotemill.quality.declared import run_declared_rules
from quotemill.quality.summary import find_summary_discrepancies
from quotemill.session import build_session
from quotemill.sources import dataset
from quotemill.sources.external import ExternalTable
from quotemill.sources.lake import Lake
from quotemill.sources.landing import read_landed_files, session_now
from quotemill.sources.table import PartitionedTable, Table
from quotemill.streaming import layers, monitors, prices
from quotemill.streaming import queries as streaming_queries
from quotemill.streaming.job import read_stream

log = logging.getLogger(__name__)

CHECKS_FAILED = 3

# Each streaming job by its name on the command line: the kind of rows that it reads, and how it is made for a lake.
STREAMS = {
    "ingest": ("api_responses", layers.ResponseIngest),
    "core": ("raw_assets", layers.CoreUpsert),
    "summary": ("asset_history", layers.SummaryMaintenance),
    "board": ("raw_assets", prices.PriceBoard),
    "candles": ("raw_assets", prices.HourlyCandles),
    "against-history": (
        "raw_assets",
        lambda lake: prices.QuotesAgainstHistory(lake, lake.history.read()),
    ),
    "quality": ("raw_assets", monitors.QualityMonitor),
    "sessions": ("raw_assets", monitors.FeedSessions),
    "alerts": ("raw_assets", monitors.MoveAlerts),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the ``queries`` modules, by name."""
    modules = (
        job_queries,
        quality_queries,
        analytics_queries,
        learning_queries,
        streaming_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _read_landed_responses(lake: Lake, args: Namespace) -> tuple[DataFrame, list[date]]:
    dates = args.dates or [session_now(lake.spark).date()]
    if args.responses:
        return Table(lake.spark, args.responses, schemas.RESPONSES).read(), dates
    if len(dates) > 1:
        raise ValueError(
            "the files of a landing folder are one run, so they take one date"
        )
    return read_landed_files(lake.spark, args.landing, dates[0]), dates


def _read_required_dates(table: PartitionedTable, dates: Sequence[date]) -> DataFrame:
    """The table's rows of some dates. Asking for a date that it lacks is an error, not an empty job."""
    if missing := sorted(set(map(str, dates)) - set(table.partitions())):
        raise LookupError(f"{table.path} has no rows for {', '.join(missing)}")
    return table.read(dates)


def _read_history(lake: Lake, args: Namespace) -> DataFrame:
    return (
        Table(lake.spark, args.history, schemas.SNAPSHOTS)
        if args.history
        else lake.history
    ).read()


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _get_exit_code(failed_checks: DataFrame) -> int:
    failed = failed_checks.collect()
    for check in failed:
        log.error("check failed: %s", check.asDict())
    return CHECKS_FAILED if failed else 0


def _get_last_checks_exit_code(lake: Lake) -> int:
    return _get_exit_code(lake.check_report.read().filter(~col("passed")))


def _ingest(lake: Lake, args: Namespace) -> None:
    """Validate landed responses and replace the raw rows of their date."""
    responses, dates = _read_landed_responses(lake, args)
    ingest.ingest(responses, lake, dates, args.strict)


def _clean(lake: Lake, args: Namespace) -> None:
    """Turn the raw quotes of a date into one core snapshot per asset."""
    clean.clean(_read_required_dates(lake.raw, args.dates), lake, args.dates)


def _quarantine(lake: Lake, args: Namespace) -> None:
    """Store the raw quotes that cleaning drops, each with its reason."""
    clean.quarantine_quotes(
        _read_required_dates(lake.raw, args.dates), lake, args.dates
    )


def _load(lake: Lake, args: Namespace) -> None:
    """Append core snapshots to the history and refresh the summary of their dates."""
    warehouse.load_and_summarise(
        _read_required_dates(lake.core, args.dates), lake, args.dates
    )


def _publish(lake: Lake, args: Namespace) -> None:
    """Build all reporting models from the history, and name those of the lake's own history in the catalog."""
    publish.describe_models(
        publish.publish_models(_read_history(lake, args), lake)
    ).show(truncate=False)
    if not args.history:
        _register(lake, args)


def _register(lake: Lake, args: Namespace) -> None:
    """Name the published models in the catalog, under the namespace in spark.quotemill.catalog.namespace."""
    settings = {**lake.spark.conf.getAll, serving.LOCATION_SETTING: lake.root}
    serving.ModelCatalog.from_settings(lake.spark, settings).register()


def _audit(lake: Lake, args: Namespace) -> int:
    """Compare the stored daily summary with the history."""
    return _get_exit_code(
        find_summary_discrepancies(lake.daily_summary.read(), lake.history.read())
    )


def _check(lake: Lake, args: Namespace) -> int:
    """Run all assertions on the published models and keep their report."""
    publish.check_models(_read_history(lake, args), lake)
    return _get_last_checks_exit_code(lake)


def _rules(lake: Lake, args: Namespace) -> int:
    """Run a table of declared rules on core and the history."""
    rules = Table(lake.spark, args.rules, schemas.QUALITY_RULES).read()
    stored = {"asset_history": lake.history, "core_assets": lake.core}
    outcomes = run_declared_rules(
        rules, {name: table.read() for name, table in stored.items() if table.exists()}
    )
    return _get_exit_code(outcomes.filter(col("outcome") != "pass"))


def _daily(lake: Lake, args: Namespace) -> int:
    """Take a date through every stage, from landed responses to checked reports."""
    responses, dates = _read_landed_responses(lake, args)
    daily.run_daily(responses, lake, dates, args.strict, args.stop_after)
    if args.stop_after != daily.STAGES[-1]:
        return 0
    _register(lake, args)
    return _get_last_checks_exit_code(lake)


def _resume(lake: Lake, args: Namespace) -> int:
    """Finish the daily runs that stopped halfway."""
    if not daily.resume_daily(lake):
        return 0
    _register(lake, args)
    return _get_last_checks_exit_code(lake)


def _refetch(lake: Lake, args: Namespace) -> None:
    """Replace raw and core for dates that were fetched again."""
    responses, dates = _read_landed_responses(lake, args)
    repair.refetch(responses, lake, dates, args.strict)


def _backfill(lake: Lake, args: Namespace) -> None:
    """Take a range of raw dates through core into the history and the summary."""
    report = repair.backfill(lake.raw.read(), lake, args.first, args.last)
    report.orderBy("load_date").show((args.last - args.first).days + 1, truncate=False)


def _rollback(lake: Lake, args: Namespace) -> None:
    """Withdraw a faulty load from the history, and correct the summary and the reports."""
    _write_or_show(repair.roll_back(lake, args.loaded_at), args)


def _adopt(lake: Lake, args: Namespace) -> None:
    """Bring an existing history into the lake."""
    warehouse.import_history(_read_history(lake, args), lake)


def _compact(lake: Lake, args: Namespace) -> None:
    """Rewrite months of the history without superseded and repeated rows."""
    for month in warehouse.compact(lake, args.months).orderBy("load_month").collect():
        log.info(
            "%s went from %d to %d rows",
            month.load_month,
            month.rows_before,
            month.rows_after,
        )


def _export(lake: Lake, args: Namespace) -> None:
    """Append dates of core to the table described by the spark.quotemill.export.* settings."""
    target = ExternalTable.from_settings(lake.spark.conf.getAll, os.environ)
    core = _read_required_dates(lake.core, args.dates)
    for day in args.dates:
        warehouse.export_snapshot(core, day, target)


def _sketch(lake: Lake, args: Namespace) -> None:
    """Store the sketch of quoted assets for raw dates, and estimate distinct assets from all stored sketches."""
    stored = sketches.get_asset_sketch_table(lake)
    sketches.store_asset_sketches(_read_required_dates(lake.raw, args.dates), stored)
    _write_or_show(sketches.estimate_distinct_assets(stored.read()), args)


def _train(lake: Lake, args: Namespace) -> None:
    """Fit the models of the next day's move to the history and save them."""
    outlook.train(lake.history.read(), args.models)


def _forecast(lake: Lake, args: Namespace) -> None:
    """Forecast the day after the latest date with saved models."""
    _write_or_show(outlook.forecast_next_day(lake.history.read(), args.models), args)


def _stream(lake: Lake, args: Namespace) -> None:
    """Run a streaming job over the Parquet files that appear in a folder."""
    table, make_job = STREAMS[args.job]
    job = make_job(lake)
    if args.job == "summary" and args.source.rstrip("/") == lake.history.path:
        raise ValueError(
            "this job appends its source to the history, so the history cannot be its source"
        )
    stream = read_stream(
        lake.spark, args.source, dataset.INPUT_SCHEMAS[table], args.files_per_batch
    )
    job.start(stream, args.every).awaitTermination()


def _query(lake: Lake, args: Namespace) -> None:
    """Run a named query on a lake or dataset folder, which it only reads."""
    _write_or_show(get_named_queries()[args.name](lake.spark, lake.root), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable[[Lake, Namespace], int | None], **more
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__[1:],
            help=handler.__doc__,
            description=handler.__doc__,
            **more,
        )
        sub.add_argument("--lake", required=True, help="root folder of the tables")
        sub.add_argument(
            "--time-zone",
            default="UTC",
            help="zone of 'today' and of load times (default: UTC)",
        )
        sub.set_defaults(handler=handler, extra_fields=[])
        return sub

    def take_dates(sub: argparse.ArgumentParser, required: bool) -> None:
        hint = "load date as yyyy-mm-dd; may be repeated" + (
            "" if required else " (default: today)"
        )
        sub.add_argument(
            "--date",
            dest="dates",
            type=date.fromisoformat,
            action="append",
            required=required,
            help=hint,
        )

    def take_fields(sub: argparse.ArgumentParser) -> None:
        hint = "a further asset field to get its own column in raw; all the rest go to the map 'other_fields'"
        sub.add_argument(
            "--keep-field", dest="extra_fields", action="append", help=hint
        )

    def take_output(sub: argparse.ArgumentParser) -> None:
        sub.add_argument(
            "--output",
            help="new folder for the result as Parquet (default: print its first rows)",
        )

    for handler in (_daily, _ingest, _refetch):
        sub = command(handler)
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--responses", help="Parquet table of landed responses")
        source.add_argument("--landing", help="folder with one JSON response per file")
        take_dates(sub, required=False)
        sub.add_argument(
            "--strict",
            action="store_true",
            help="fail on a rejected response or if none is accepted",
        )
        take_fields(sub)
        if handler is _daily:
            sub.add_argument(
                "--stop-after", choices=daily.STAGES, default=daily.STAGES[-1]
            )
    for handler in (_resume, _register, _audit):
        command(handler)

    sub = command(_rollback)
    sub.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        required=True,
        help="the load_datetime of the load",
    )
    take_output(sub)

    for handler in (_clean, _quarantine, _load, _export):
        take_dates(command(handler), required=True)
    for handler in (_publish, _check, _adopt):
        command(handler).add_argument(
            "--history", required=handler is _adopt, help="a history outside the lake"
        )
    command(_rules).add_argument(
        "--rules", required=True, help="Parquet table of rules"
    )
    command(_compact).add_argument(
        "--month",
        dest="months",
        type=int,
        action="append",
        help="yyyymm (default: all)",
    )

    sub = command(_backfill)
    sub.add_argument("--first", type=date.fromisoformat, required=True)
    sub.add_argument("--last", type=date.fromisoformat, required=True)

    sub = command(_sketch)
    take_dates(sub, required=True)
    take_output(sub)

    command(_train).add_argument(
        "--models", required=True, help="new folder for the models"
    )
    sub = command(_forecast)
    sub.add_argument("--models", required=True, help="folder that 'train' wrote")
    take_output(sub)

    sub = command(_stream)
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument("--source", required=True, help="folder to watch")
    sub.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    sub.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes in"
    )
    take_fields(sub)

    listing = "\n".join(
        f"  {name:31}{query.__doc__}" for name, query in get_named_queries().items()
    )
    sub = command(
        _query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    sub.add_argument("name", choices=get_named_queries(), metavar="name")
    take_output(sub)
    return parser


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command in an existing session and return its exit status."""
    columns = dict.fromkeys([*dataset.REPORTED_FIELDS, *args.extra_fields])
    return (
        args.handler(Lake(spark, args.lake, list(columns), all_fields=True), args) or 0
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    with build_session(time_zone=args.time_zone) as spark:
        return run(spark, args)
