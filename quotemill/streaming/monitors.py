"""Streaming jobs that monitor the feed for data quality issues, outages and strong price movements."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.labels import STRONG_MOVEMENTS, movement_category
from quotemill.functions.times import (
    DAY_MS,
    HOUR_MS,
    TIME_RANGE_MS,
    elapsed_ms,
    filing_date,
    time_bucket,
    utc_time,
)
from quotemill.models.quotes import (
    asset_quotes,
    is_valid,
    is_timestamp_in_range,
    deduplicate_ticks,
    parse_quotes,
    untimely_quotes,
)
from quotemill.operators.dates import collect_distinct_dates
from quotemill.operators.groups import semi_join, broadcast_if_small
from quotemill.operators.sequences import with_previous
from quotemill.operators.versions import max_row_per_key
from quotemill.schemas import CHANGE, DATE, BOOLEAN, LONG, TEXT, TIMESTAMP, schema
from quotemill.session import cached, checkpointed, with_setting
from quotemill.sources.lake import Lake
from quotemill.sources.table import (
    partition_by_date,
    partition_by_month,
    partition_by_utc_date,
)
from quotemill.streaming.job import QUOTE_DATE_PARTITION_SPEC, StreamJob

QUALITY_WINDOWS_SCHEMA = schema(
    window_start=TIMESTAMP,
    row_count=LONG,
    invalid_rows=LONG,
    late_rows=LONG,
    is_alert=BOOLEAN,
)

QUOTE_TIMESTAMPS_SCHEMA = schema(asset_id=TEXT, api_timestamp=LONG)
SESSIONS_SCHEMA = schema(
    asset_id=TEXT,
    first_timestamp=LONG,
    last_timestamp=LONG,
    quote_count=LONG,
    batch_id=LONG,
)

CHANGES_SCHEMA = schema(asset_id=TEXT, api_timestamp=LONG, change_24h=CHANGE)
DAILY_CLOSES_SCHEMA = schema(
    asset_id=TEXT, api_timestamp=LONG, change_24h=CHANGE, next_date=DATE
)
ALERTS_SCHEMA = schema(
    asset_id=TEXT,
    api_timestamp=LONG,
    change_24h=CHANGE,
    price_movement_category=TEXT,
    previous_category=TEXT,
)

_ASSET_DATE_KEY = ("asset_id", "quote_date")


def _with_quote_date(df: DataFrame) -> DataFrame:
    return df.withColumn("quote_date", QUOTE_DATE_PARTITION_SPEC.value())


class QualityMonitor(StreamJob):
    """Counts invalid and late quotes in one-hour windows sliding every 15 minutes, and flags high invalid rates.

    The state grows by 96 rows a day regardless of feed volume, so it is kept in Spark's state store with a few
    partitions. Quotes are partially aggregated by window before the shuffle. Quotes with an out-of-range timestamp
    have no window; they bypass the aggregation and are quarantined.
    """

    name = "quality_windows"

    def __init__(
        self, lake: Lake, alert_pct: int = 5, late_after: timedelta = timedelta(hours=1)
    ):
        super().__init__(lake)
        self.alert_pct = alert_pct
        self.late_after = late_after
        self.output = lake.partitioned(
            self.name,
            QUALITY_WINDOWS_SCHEMA,
            partition_by_month("month", "window_start"),
            ["window_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        quoted_at = utc_time(col("api_timestamp"))
        windows_df = (
            parse_quotes(stream_df.filter(is_timestamp_in_range(TIME_RANGE_MS)))
            .select(
                quoted_at.alias("quoted_at"),
                is_valid().alias("is_valid"),
                (col("load_datetime") > quoted_at + lit(self.late_after)).alias(
                    "is_late"
                ),
            )
            .groupBy(window("quoted_at", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("row_count"),
                count_if(~col("is_valid")).alias("invalid_rows"),
                count_if("is_late").alias("late_rows"),
            )
            .withColumn("window_start", col("window.start"))
            .withColumn(
                "is_alert",
                100 * col("invalid_rows") > self.alert_pct * col("row_count"),
            )
        )
        return windows_df.unionByName(
            untimely_quotes(stream_df, TIME_RANGE_MS), allowMissingColumns=True
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with with_setting(stream_df.sparkSession, "spark.sql.shuffle.partitions", "4"):
            return super().start(stream_df, trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            is_window = col("reason").isNull()
            self.output.upsert(
                batch_df.filter(is_window).select(*QUALITY_WINDOWS_SCHEMA.names),
                ["window_start"],
            )
            self.quarantine(batch_df.filter(~is_window), batch_id)


class FeedSessions(StreamJob):
    """Sessionizes each asset's quotes, starting a new session after a gap longer than ``max_gap_ms``.

    Sessions are partitioned by end date, so a batch prunes those that end too long before its earliest quote, and
    recomputes only those near its quotes for the same asset. A log of processed quote timestamps prevents redeliveries
    from being double-counted.
    """

    name = "feed_sessions"

    def __init__(self, lake: Lake, max_gap_ms: int = 7 * HOUR_MS):
        super().__init__(lake)
        self.max_gap_ms = max_gap_ms
        self.output = lake.partitioned(
            self.name,
            SESSIONS_SCHEMA,
            partition_by_utc_date("end_date", "last_timestamp"),
        )
        self.sightings = lake.partitioned(
            f"state/{self.name}/sightings",
            QUOTE_TIMESTAMPS_SCHEMA,
            QUOTE_DATE_PARTITION_SPEC,
            ["api_timestamp"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = col("api_timestamp")
        events_df = (
            batch_df.filter(col("id").isNotNull())
            .select(col("id").alias("asset_id"), event_time)
            .distinct()
        )
        new_events_df = checkpointed(
            self.sightings.unseen(events_df, events_df.columns)
        )
        min_date = new_events_df.agg(filing_date(F.min(event_time))).first()[0]
        if min_date is None:
            return
        # A bucket no longer than the maximum gap cannot contain a session boundary, so pre-aggregate it to one row.
        partial_sessions_df = new_events_df.groupBy(
            "asset_id", time_bucket(event_time, self.max_gap_ms).alias("slot")
        ).agg(
            F.min(event_time).alias("first_timestamp"),
            F.max(event_time).alias("last_timestamp"),
            count("*").alias("quote_count"),
        )
        time_ranges_df = new_events_df.groupBy("asset_id").agg(
            F.min(event_time).alias("since"), F.max(event_time).alias("until")
        )
        gap_ms = greatest(
            elapsed_ms(col("last_timestamp"), col("since")),
            elapsed_ms(col("until"), col("first_timestamp")),
        )
        affected_sessions_df = (
            self.output.located_since(
                min_date - timedelta(days=math.ceil(self.max_gap_ms / DAY_MS))
            )
            .join(broadcast_if_small(time_ranges_df), "asset_id")
            .filter(gap_ms <= self.max_gap_ms)
        )
        self.output.amend(
            affected_sessions_df,
            self._join_spans(
                affected_sessions_df.unionByName(
                    partial_sessions_df, allowMissingColumns=True
                ),
                batch_id,
            ),
        )
        self.sightings.append(new_events_df)

    def _join_spans(self, intervals_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge intervals into sessions. Sessions written by a failed attempt of this batch already count its quotes."""
        asset_window = Window.partitionBy("asset_id").orderBy("first_timestamp")
        max_previous_end = F.max("last_timestamp").over(
            asset_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        committed_count = F.max(when(col("batch_id") == batch_id, col("quote_count")))
        return (
            intervals_df.withColumn(
                "after_pause",
                elapsed_ms(max_previous_end, col("first_timestamp")) > self.max_gap_ms,
            )
            .withColumn("session", count_if("after_pause").over(asset_window))
            .groupBy("asset_id", "session")
            .agg(
                F.min("first_timestamp").alias("first_timestamp"),
                F.max("last_timestamp").alias("last_timestamp"),
                coalesce(committed_count, F.sum("quote_count")).alias("quote_count"),
                F.max(coalesce("batch_id", lit(batch_id))).alias("batch_id"),
            )
        )

    def result(self) -> DataFrame:
        return self.output.read().drop("batch_id")


class MoveAlerts(StreamJob):
    """Maintains one alert for each quote at which an asset's 24-hour change enters a strong movement category.

    A late quote can add an alert and retract the next one, so alerts are recomputed from a change log. For each asset
    in a batch, this covers its date range in the batch plus the next date with a quote. The only earlier state needed
    is the asset's preceding quote. Each day's closing quote is partitioned by the next date on which its asset was
    quoted, so that quote and the following dates can be found without scanning older partitions.
    """

    name = "move_alerts"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.output = lake.partitioned(
            self.name, ALERTS_SCHEMA, QUOTE_DATE_PARTITION_SPEC
        )
        self.change_log = lake.partitioned(
            f"state/{self.name}/changes", CHANGES_SCHEMA, QUOTE_DATE_PARTITION_SPEC
        )
        self.day_closes = lake.partitioned(
            f"state/{self.name}/closes",
            DAILY_CLOSES_SCHEMA,
            partition_by_date("next_date"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_quotes_df = checkpointed(
            asset_quotes(batch_df)
            .filter(col("change_24h").isNotNull())
            .select(*CHANGES_SCHEMA.names)
        )
        min_date = _with_quote_date(new_quotes_df).agg(F.min("quote_date")).first()[0]
        if min_date is None:
            return
        self.change_log.append(new_quotes_df)
        self.day_closes.create()

        quote_date = col("quote_date")
        start_date = col("since")
        end_date = col("until")
        date_ranges_df = (
            _with_quote_date(new_quotes_df)
            .groupBy("asset_id")
            .agg(F.min(quote_date).alias("since"), F.max(quote_date).alias("until"))
        )
        date_ranges_df = broadcast_if_small(date_ranges_df)
        closes_df = checkpointed(
            _with_quote_date(self.day_closes.located_since(min_date)).join(
                date_ranges_df, "asset_id"
            )
        )
        affected_keys_df = checkpointed(
            _with_quote_date(new_quotes_df)
            .select(*_ASSET_DATE_KEY)
            .union(
                closes_df.filter(quote_date.between(start_date, end_date)).select(
                    *_ASSET_DATE_KEY
                )
            )
            .union(
                closes_df.filter(quote_date > end_date)
                .groupBy("asset_id")
                .agg(F.min(quote_date))
            )
            .distinct()
        )
        affected_dates = collect_distinct_dates(affected_keys_df, "quote_date")
        logged_df = semi_join(
            _with_quote_date(self.change_log.read_partitions(affected_dates)),
            affected_keys_df,
            _ASSET_DATE_KEY,
        )
        previous_closes_df = closes_df.filter(quote_date < start_date).select(
            *logged_df.columns
        )
        quotes_df = checkpointed(logged_df.union(previous_closes_df))

        alerts_df = self._alerts(quotes_df).join(
            previous_closes_df, ["asset_id", "api_timestamp"], "left_anti"
        )
        self.output.amend(
            semi_join(
                _with_quote_date(self.output.located(affected_dates)),
                affected_keys_df,
                _ASSET_DATE_KEY,
            ),
            alerts_df,
        )
        new_closes_df = self._closes(quotes_df).join(date_ranges_df, "asset_id")
        self.day_closes.amend(
            closes_df.filter(quote_date <= end_date),
            new_closes_df.filter(quote_date <= end_date),
        )

    @staticmethod
    def _alerts(quotes_df: DataFrame) -> DataFrame:
        category = col("price_movement_category")
        transitions_df = with_previous(
            deduplicate_ticks(quotes_df, "change_24h").withColumn(
                "price_movement_category", movement_category(col("change_24h"))
            ),
            ["asset_id"],
            order="api_timestamp",
            slot=time_bucket(col("api_timestamp"), HOUR_MS),
            previous={"previous_category": "price_movement_category"},
        )
        return transitions_df.filter(
            category.isin(*STRONG_MOVEMENTS)
            & ~category.eqNullSafe(col("previous_category"))
        )

    @staticmethod
    def _closes(quotes_df: DataFrame) -> DataFrame:
        closes_df = max_row_per_key(
            quotes_df, _ASSET_DATE_KEY, ["api_timestamp", "change_24h"]
        )
        next_date = lead("quote_date").over(
            Window.partitionBy("asset_id").orderBy("quote_date")
        )
        return closes_df.withColumn("next_date", coalesce(next_date, lit(date.max)))
