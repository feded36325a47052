"""Read a dataset directory with explicit schemas. Each input table is a ``<table>.parquet`` file or directory.

Lake layers follow the same naming convention, so every query can run on either a lake or a flat copy of its tables.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.sources.lake import Lake

# Additional asset fields that reports read from the raw layer. They are null where they were not ingested.
REPORTED_FIELDS = ("supply", "volumeUsd24Hr")

INPUT_SCHEMAS = {
    "api_responses": schemas.RESPONSES,
    "raw_assets": schemas.raw_schema(REPORTED_FIELDS),
    "core_assets": schemas.SNAPSHOTS,
    "asset_history": schemas.SNAPSHOTS,
    "quality_rules": schemas.QUALITY_RULES,
    "archive_history": schemas.SNAPSHOTS,
    "archive_summary": schemas.SUMMARY_REFRESHES,
}


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed price API responses, one JSON body per row."""
    return Lake(spark, data_dir).table("api_responses", schemas.RESPONSES).read()


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw quotes as received, with all asset fields as strings."""
    return Lake(spark, data_dir, REPORTED_FIELDS).raw.read()


def core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned snapshots, one row per asset and date."""
    return Lake(spark, data_dir).core.read()


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full snapshot history, including superseded versions."""
    return Lake(spark, data_dir).history.read()


def read_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a subset of the history containing its latest date. In a lake, only the latest month is read."""
    return Lake(spark, data_dir).history.read_newest()


def read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read a legacy warehouse's daily summary, including all refreshes, and its source history."""
    lake = Lake(spark, data_dir)
    return tuple(
        lake.table(name, INPUT_SCHEMAS[name]).read()
        for name in ("archive_summary", "archive_history")
    )


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read user-defined data quality rules."""
    return Lake(spark, data_dir).table("quality_rules", schemas.QUALITY_RULES).read()
