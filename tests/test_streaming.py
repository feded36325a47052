"""Test that every streaming job converges to its batch result regardless of arrival order or point of failure."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill.models import sql as models_sql
from quotemill.sources import dataset
from quotemill.sources.lake import table_path
from quotemill.sources.table import PartitionedTable
from quotemill.streaming import sql
from quotemill.streaming.job import read_stream
from quotemill.streaming.layers import CoreUpsert, ResponseIngest, SummaryMaintenance
from quotemill.streaming.monitors import FeedSessions, MoveAlerts, QualityMonitor
from quotemill.streaming.prices import HourlyCandles, PriceBoard, QuotesAgainstHistory
from tests.support import (
    BASE_DATE,
    MIDNIGHT_MS,
    EXTREME_TIMESTAMP_QUOTES,
    make_arrow_table,
    assert_matches_sql,
    data_files,
    day,
    make_df,
    make_quote,
    collect_sorted_rows,
    run_sql,
    write_dataset,
)

HOUR_MS = 3_600_000

JOBS = {
    ResponseIngest: ("api_responses", sql.STREAMED_RAW_ROWS),
    CoreUpsert: ("raw_assets", models_sql.CORE_ROWS),
    SummaryMaintenance: ("asset_history", models_sql.DAILY_SUMMARY),
    PriceBoard: ("raw_assets", sql.PRICE_BOARD),
    HourlyCandles: ("raw_assets", sql.HOURLY_CANDLES),
    QuotesAgainstHistory: ("raw_assets", sql.QUOTES_AGAINST_HISTORY),
    QualityMonitor: ("raw_assets", sql.QUALITY_WINDOWS),
    FeedSessions: ("raw_assets", sql.FEED_SESSIONS),
    MoveAlerts: ("raw_assets", sql.MOVE_ALERTS),
}


class StreamInputDirectory:
    """A streaming file source directory that tests write to one Parquet file at a time."""

    def __init__(self, spark, folder, table="raw_assets"):
        self.spark = spark
        self.folder = folder / "inbox"
        self.table = table
        self.folder.mkdir()

    def drop(self, batch):
        pq.write_table(
            batch, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def stream(self):
        return read_stream(
            self.spark,
            str(self.folder),
            dataset.INPUT_SCHEMAS[self.table],
            files_per_batch=1,
        )

    def feed(self, job, *rows):
        self.drop(make_arrow_table(self.table, rows))
        return job.catch_up(self.stream())


def split_into_batches(table):
    """Split a table into three time-ordered batches, an empty batch and a final batch of randomly sampled late rows."""
    table = table.sort_by(
        "api_timestamp" if "api_timestamp" in table.column_names else "load_date"
    )
    batch_ids = np.arange(len(table)) * 3 // len(table)
    batch_ids[np.random.default_rng(5).random(len(table)) < 0.3] = 4
    return [table.filter(batch_ids == batch_id) for batch_id in range(5)]


class WriteFailureInjector:
    """Inject a failure after a job's Nth completed write, incrementing N on each attempt."""

    def __init__(self, monkeypatch):
        self.allowed = self.done = 0
        for method_name in ("append", "append_once", "_exchange"):
            monkeypatch.setattr(
                PartitionedTable,
                method_name,
                self._counting(getattr(PartitionedTable, method_name)),
            )

    def _counting(self, write):
        def wrapper(table, *args):
            write(table, *args)
            self.done += 1
            if self.done == self.allowed:
                raise OSError("stopped on purpose")

        return wrapper

    def until_done(self, run_job):
        while True:
            self.allowed, self.done = self.allowed + 1, 0
            try:
                run_job()
            except StreamingQueryException as error:
                assert "stopped on purpose" in str(error)
            else:
                failure_count, self.allowed = self.allowed - 1, 0
                return failure_count


@pytest.mark.parametrize("job_type", JOBS)
def test_stream_matches_batch_result_despite_late_rows_and_failure_after_any_write(
    spark, lake, awkward, tmp_path, monkeypatch, job_type
):
    table, reference_sql = JOBS[job_type]
    source = StreamInputDirectory(spark, tmp_path, table)
    injector = WriteFailureInjector(monkeypatch)
    static_dfs = (
        [dataset.history(spark, awkward)] if job_type is QuotesAgainstHistory else []
    )

    def restart():
        return job_type(lake, *static_dfs).catch_up(source.stream())

    first_batch, *middle_batches, late_batch = split_into_batches(
        pq.read_table(table_path(awkward, table))
    )
    source.drop(first_batch)
    assert injector.until_done(restart) > 0
    for batch in middle_batches:
        source.drop(batch)
    restart()
    source.drop(late_batch)
    assert injector.until_done(restart) > 0

    assert_matches_sql(restart(), reference_sql, awkward)
    if job_type is ResponseIngest:
        rejected = run_sql(
            f"FROM ({models_sql.VALIDATED_RESPONSES}) WHERE verdict <> 'accepted'",
            awkward,
        )
        assert lake.rejected_responses.read().count() == rejected.num_rows
    if job_type is SummaryMaintenance:
        assert collect_sorted_rows(lake.history.read()) == collect_sorted_rows(
            dataset.history(spark, awkward)
        )


def test_enrichment_matches_sql_when_history_is_too_large_to_broadcast(
    spark, lake, awkward
):
    job = QuotesAgainstHistory(lake, dataset.history(spark, awkward), broadcast_bytes=0)
    stream_df = read_stream(
        spark, table_path(awkward, "raw_assets"), dataset.INPUT_SCHEMAS["raw_assets"]
    )
    assert not job.may_broadcast
    assert_matches_sql(job.catch_up(stream_df), sql.QUOTES_AGAINST_HISTORY, awkward)


@pytest.mark.parametrize(
    "job_type", [CoreUpsert, HourlyCandles, FeedSessions, MoveAlerts]
)
def test_micro_batch_does_not_rewrite_older_date_partitions(
    spark, lake, tmp_path, job_type
):
    source = StreamInputDirectory(spark, tmp_path)
    job = job_type(lake)
    source.feed(job, make_quote("a", change="11"))
    initial_files = data_files(job.output)
    assert (
        source.feed(
            job, make_quote("a", change="-11", ms=72 * HOUR_MS, on=day(3))
        ).count()
        == 2
    )
    assert (
        initial_files
        and all(str(BASE_DATE) in path for path in initial_files)
        and initial_files < data_files(job.output)
    )


def test_late_quote_merges_two_sessions_across_midnight(spark, lake, tmp_path):
    source = StreamInputDirectory(spark, tmp_path)
    job = FeedSessions(lake)
    assert (
        source.feed(
            job,
            *[
                make_quote("a", ms=ms)
                for ms in (20 * HOUR_MS, 34 * HOUR_MS, 41 * HOUR_MS + 1)
            ],
        ).count()
        == 3
    )
    sessions = collect_sorted_rows(
        source.feed(
            job, make_quote("a", ms=27 * HOUR_MS), make_quote("a", ms=20 * HOUR_MS)
        )
    )
    assert [
        (start_ms - MIDNIGHT_MS, end_ms - MIDNIGHT_MS, count)
        for _, start_ms, end_ms, count in sessions
    ] == [
        (20 * HOUR_MS, 34 * HOUR_MS, 3),
        (41 * HOUR_MS + 1, 41 * HOUR_MS + 1, 1),
    ]


def test_late_quote_retracts_alert_and_old_quote_suppresses_repeat_alert(
    spark, lake, tmp_path
):
    def ingest_and_collect_alerts(*quotes):
        alerts_df = source.feed(
            job,
            *[
                make_quote("a", change=change, ms=hour * HOUR_MS)
                for hour, change in quotes
            ],
        )
        return [
            ((row[1] - MIDNIGHT_MS) // HOUR_MS, row[4])
            for row in collect_sorted_rows(alerts_df)
        ]

    source = StreamInputDirectory(spark, tmp_path)
    job = MoveAlerts(lake)
    assert ingest_and_collect_alerts((0, "1"), (200, "12")) == [(200, "Growth")]
    assert ingest_and_collect_alerts((100, "15")) == [(100, "Growth")]
    assert ingest_and_collect_alerts((900, "30")) == [(100, "Growth")]
    assert ingest_and_collect_alerts((500, "0")) == [(100, "Growth"), (900, "Decline")]


def test_redelivered_quote_with_higher_price_updates_candle_low(spark, lake, tmp_path):
    source = StreamInputDirectory(spark, tmp_path)
    job = HourlyCandles(lake)
    source.feed(job, make_quote("a", "1", ms=5), make_quote("a", "3", ms=9))
    assert collect_sorted_rows(source.feed(job, make_quote("a", "2", ms=5)))[0][2:] == (
        2,
        3,
        2,
        3,
        2,
    )


@pytest.mark.parametrize("job_type", [HourlyCandles, FeedSessions, MoveAlerts])
def test_microsecond_timestamp_does_not_fail_stream(spark, lake, tmp_path, job_type):
    source = StreamInputDirectory(spark, tmp_path)
    job = job_type(lake)
    assert (
        source.feed(job, make_quote("a", change="12", ms=999 * MIDNIGHT_MS)).count()
        == 1
    )
    assert source.feed(job, make_quote("a", change="11")).count() == (
        1 if job_type is MoveAlerts else 2
    )


@pytest.mark.parametrize("job_type", [HourlyCandles, QualityMonitor])
def test_out_of_range_timestamps_are_quarantined_once_and_do_not_affect_output(
    spark, lake, tmp_path, job_type
):
    source = StreamInputDirectory(spark, tmp_path)
    job = job_type(lake)
    in_range_quotes = [make_quote("a", "2"), make_quote("a", "n/a", ms=5)]
    source.feed(job, EXTREME_TIMESTAMP_QUOTES[0])
    result = source.feed(job, *in_range_quotes, *EXTREME_TIMESTAMP_QUOTES[1:])
    assert_matches_sql(
        result,
        JOBS[job_type][1],
        write_dataset(tmp_path / "good", raw_assets=in_range_quotes),
    )
    quarantined = collect_sorted_rows(
        lake.untimely_quotes(job.name).read(), "api_timestamp", "reason"
    )
    assert quarantined == [
        (row["api_timestamp"], "time_out_of_range") for row in EXTREME_TIMESTAMP_QUOTES
    ]


@pytest.mark.parametrize(
    ("job_type", "rows"), [(FeedSessions, 4), (MoveAlerts, 1), (PriceBoard, 1)]
)
def test_jobs_storing_epoch_millis_accept_extreme_timestamps(
    spark, lake, tmp_path, job_type, rows
):
    source = StreamInputDirectory(spark, tmp_path)
    job = job_type(lake)
    source.feed(job, EXTREME_TIMESTAMP_QUOTES[0], EXTREME_TIMESTAMP_QUOTES[2])
    assert (
        source.feed(
            job, make_quote("a", change="11"), *EXTREME_TIMESTAMP_QUOTES
        ).count()
        == rows
    )


def test_invalid_row_does_not_rewrite_alert_files(spark, lake, tmp_path):
    source = StreamInputDirectory(spark, tmp_path)
    job = MoveAlerts(lake)
    source.feed(
        job,
        make_quote("a", change="11"),
        make_quote("a", change="-11", ms=30 * HOUR_MS),
    )
    initial_files = [
        data_files(table) for table in (job.output, job.change_log, job.day_closes)
    ]
    source.feed(job, make_quote(None, "n/a", ms=-MIDNIGHT_MS))
    assert [
        data_files(table) for table in (job.output, job.change_log, job.day_closes)
    ] == initial_files


@pytest.mark.parametrize(
    "job_type", [CoreUpsert, HourlyCandles, FeedSessions, MoveAlerts]
)
def test_late_quote_recomputes_only_affected_asset(
    spark, lake, tmp_path, monkeypatch, job_type
):
    source = StreamInputDirectory(spark, tmp_path)
    job = job_type(lake)
    source.feed(
        job,
        make_quote("other", change="11", ms=9),
        make_quote("other", change="-11", ms=50 * HOUR_MS, on=day(2)),
    )
    other_asset_files = data_files(job.output)
    source.feed(job, make_quote("late", change="11", ms=9))
    recomputed_assets = set()
    original_amend = PartitionedTable.amend

    def spy_amend(table, old_df, new_df):
        recomputed_assets.update(collect_sorted_rows(new_df, "asset_id"))
        original_amend(table, old_df, new_df)

    monkeypatch.setattr(PartitionedTable, "amend", spy_amend)
    source.feed(job, make_quote("late", cap="200", change="12"))
    assert recomputed_assets == {("late",)} and other_asset_files < data_files(
        job.output
    )


def test_price_board_appends_small_batch_and_compacts_when_size_doubles(spark, lake):
    job = PriceBoard(lake, shards=1)
    quotes = [make_quote(f"a{i}", f"{i + 1}") for i in range(500)]
    job.apply(make_df(spark, "raw_assets", quotes), 0)
    initial_files = data_files(job.output)
    job.apply(make_df(spark, "raw_assets", [make_quote("a0", "7", ms=1)]), 1)
    assert (
        initial_files < data_files(job.output)
        and job.output.read().count() == job.result().count() + 1
    )
    job.apply(make_df(spark, "raw_assets", quotes), 2)
    assert (
        collect_sorted_rows(job.output.read()) == collect_sorted_rows(job.result())
        and collect_sorted_rows(job.result())[0][3] == 7
    )
