"""Read API responses from the landing directory, where a fetcher writes one response per file."""

from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, xxhash64

from quotemill.functions.times import local_timestamp
from quotemill.schemas import RESPONSES
from quotemill.sources.files import Location


def session_now(spark: SparkSession) -> datetime:
    """Return the current time in the session time zone, with second precision."""
    return spark.range(1, numPartitions=1).select(local_timestamp()).first()[0]


def with_load_metadata(
    df: DataFrame, load_date: date | None = None, run_time: datetime | None = None
) -> DataFrame:
    """Add the run's logical date (default: today) and execution time (default: now).

    The two are independent: a backfill of an earlier date has a later execution time, so it supersedes the existing
    rows for that date.
    """
    now = session_now(df.sparkSession)
    return df.withColumns(
        {
            "load_date": lit(load_date or now.date()),
            "load_datetime": local_timestamp(run_time or now),
        }
    )


def _response_id(file_url: Column) -> Column:
    """Hash a file URL into a response ID, treating ``file:/`` and ``file:///`` as equivalent."""
    return xxhash64(regexp_replace(file_url, ":/+", ":/")).alias("response_id")


def read_landed_files(
    spark: SparkSession,
    path: str,
    load_date: date | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Read the files under ``path`` as the responses of a single run.

    Spark's readers skip zero-byte files, which indicate failed downloads. If storage reports more files than Spark
    reads, the empty files are listed and added as responses with an empty body.
    """
    landing_dir = Location(spark, path)
    text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    responses_df = text_df.select(
        _response_id(col("_metadata.file_path")), col("value").alias("body")
    )
    if (
        landing_dir.file_count()
        > spark.read.format("binaryFile").load(path, recursiveFileLookup=True).count()
    ):
        empty_files_df = spark.createDataFrame(
            pa.table({"url": pa.array(landing_dir.empty_files(), pa.string())})
        )
        responses_df = responses_df.union(
            empty_files_df.select(_response_id(col("url")), lit(""))
        )
    return with_load_metadata(responses_df, load_date, run_time).select(
        *RESPONSES.names
    )
