"""Streaming jobs that load the warehouse layers: raw, core and the daily summary."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, sha2
from pyspark.sql.types import StructField, StructType

from quotemill.models.quotes import core_rows, aggregate_quotes
from quotemill.models.responses import raw_rows
from quotemill.operators.dates import collect_distinct_dates
from quotemill.operators.versions import current_rows
from quotemill.plans.ingest import quarantine_responses, validate_for_storage
from quotemill.plans.warehouse import refresh_summary
from quotemill.schemas import SNAPSHOT_KEY, TEXT
from quotemill.session import cached
from quotemill.sources.lake import Lake
from quotemill.streaming.job import StreamJob


class ResponseIngest(StreamJob):
    """Appends the assets from every run's landed responses to the raw table, exactly once per response.

    Raw rows include a digest of their response, which is used to deduplicate redeliveries and replayed batches.
    All rows of a response are written to the same file, so an interrupted write never leaves a partial response.
    """

    name = "response_ingest"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        output_schema = StructType(
            [*lake.raw.schema, StructField("response_digest", TEXT)]
        )
        self.output = replace(lake.raw, schema=output_schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        digest = sha2(concat_ws("|", col("load_datetime").cast("string"), "body"), 256)
        dedup_keys = ["load_date", "response_digest"]
        with cached(
            validate_for_storage(
                batch_df.withColumn("response_digest", digest), self.lake
            )
        ) as validated_df:
            quarantine_responses(validated_df, self.lake)
            new_df = self.output.unseen(
                validated_df.dropDuplicates(dedup_keys), dedup_keys
            )
            self.output.append(
                raw_rows(
                    new_df,
                    self.lake.extra_fields,
                    self.lake.all_fields,
                    keep=["response_digest"],
                )
            )

    def result(self) -> DataFrame:
        return self.lake.raw.read()


class CoreUpsert(StreamJob):
    """Upserts the latest valid quote per asset and date into core. Late quotes never overwrite newer ones."""

    name = "core_upsert"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.output = lake.core

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = core_rows(aggregate_quotes(batch_df))
        self.output.merge(
            latest_df,
            SNAPSHOT_KEY,
            lambda matched_df, updates_df: current_rows(
                matched_df.unionByName(updates_df)
            ),
        )


class SummaryMaintenance(StreamJob):
    """Appends streamed snapshots to the history table and refreshes the summary for the dates in each batch.

    A reload must retract the previous version's contribution, which running totals cannot do, so each affected date
    is recomputed from its current rows. A replayed batch is not appended again.
    """

    name = "summary_maintenance"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.output = lake.daily_summary

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lake.history.append_once(
            batch_df.filter(col("asset_id").isNotNull()),
            self.receipt("history", batch_id),
        )
        refresh_summary(self.lake, collect_distinct_dates(batch_df))

    def result(self) -> DataFrame:
        return self.output.read().drop("load_datetime")
