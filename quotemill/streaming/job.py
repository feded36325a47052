"""Shared streaming components: a file source with an explicit schema and a checkpointed micro-batch base job."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotemill.sources.files import Location
from quotemill.sources.lake import Lake
from quotemill.sources.table import PartitionedTable, partition_by_utc_date

log = logging.getLogger(__name__)

QUOTE_DATE_PARTITION_SPEC = partition_by_utc_date("quote_date", "api_timestamp")


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    if Location(spark, path).is_file():
        # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for jobs that apply a stream to the ``output`` table, checkpointing in the lake under ``name``."""

    name: str
    output: PartitionedTable

    def __init__(self, lake: Lake):
        self.lake = lake
        self.progress = Location(lake.spark, f"{lake.root}/checkpoints/{self.name}")

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, even after a partial failure."""

    def receipt(self, write_name: str, batch_id: int) -> Location:
        """Return the commit directory for an idempotent append. It is in the checkpoint, so resets with batch IDs."""
        return self.progress / f"receipts/{batch_id}/{write_name}"

    def quarantine(self, out_of_range_df: DataFrame, batch_id: int) -> None:
        """Quarantine any quotes in the batch whose timestamp is out of range for the output."""
        if not out_of_range_df.isEmpty():
            table = self.lake.untimely_quotes(self.name)
            table.append_once(out_of_range_df, self.receipt("untimely", batch_id))
            log.warning(
                "batch %d has quotes with a time out of range; they are kept in %s",
                batch_id,
                table.path,
            )

    def result(self) -> DataFrame:
        """Return the job's current output."""
        return self.output.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose updated rows form each micro-batch."""
        return stream_df

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Run a batch every ``trigger_interval`` (e.g. ``"1 minute"``); if unset, process available data and stop."""
        self.output.create()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option("checkpointLocation", self.progress.path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
