"""Run the streaming jobs over a dataset directory until all available input is processed.

Each function creates a scratch lake in the cluster's shared directory and returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources import dataset
from quotemill.sources.lake import Lake, table_path
from quotemill.streaming.job import read_stream
from quotemill.streaming.layers import CoreUpsert, ResponseIngest, SummaryMaintenance
from quotemill.streaming.monitors import FeedSessions, MoveAlerts, QualityMonitor
from quotemill.streaming.prices import HourlyCandles, PriceBoard, QuotesAgainstHistory


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), dataset.INPUT_SCHEMAS[table])


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the assets from each landed API response to the raw layer exactly once."""
    return ResponseIngest(Lake.scratch(spark)).catch_up(
        _read_table_stream(spark, data_dir, "api_responses")
    )


def stream_core_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid quote per asset and date into the core layer."""
    return CoreUpsert(Lake.scratch(spark)).catch_up(
        _read_table_stream(spark, data_dir, "raw_assets")
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily summary over a stream of history inserts."""
    return SummaryMaintenance(Lake.scratch(spark)).catch_up(
        _read_table_stream(spark, data_dir, "asset_history")
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest valid quote per asset."""
    return PriceBoard(Lake.scratch(spark)).catch_up(
        _read_table_stream(spark, data_dir, "raw_assets")
    )


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly OHLC candles per asset, updating them as late quotes arrive."""
    return HourlyCandles(Lake.scratch(spark)).catch_up(
        _read_table_stream(spark, data_dir, "raw_assets")
    )


def stream_quotes_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each live quote with the asset's latest warehouse price and flag assets with no history."""
    job = QuotesAgainstHistory(Lake.scratch(spark), dataset.history(spark, data_dir))
    return job.catch_up(_read_table_stream(spark, data_dir, "raw_assets"))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late quotes in sliding windows and flag windows above the invalid-rate threshold."""
    return QualityMonitor(Lake.scratch(spark)).catch_up(
        _read_table_stream(spark, data_dir, "raw_assets")
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize quotes per asset. Gaps between sessions indicate feed outages."""
    return FeedSessions(Lake.scratch(spark)).catch_up(
        _read_table_stream(spark, data_dir, "raw_assets")
    )


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time an asset's 24-hour change enters the strong growth or strong decline category."""
    return MoveAlerts(Lake.scratch(spark)).catch_up(
        _read_table_stream(spark, data_dir, "raw_assets")
    )
