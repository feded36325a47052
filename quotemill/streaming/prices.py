"""Streaming price tables: latest quotes, hourly candles, and quotes enriched with warehouse history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, max_by, min_by, struct

from quotemill.functions.exact import percent_change
from quotemill.functions.times import (
    HOUR_MS,
    TIME_RANGE_MS,
    filing_date,
    time_bucket,
    utc_time,
)
from quotemill.models.quotes import (
    asset_quotes,
    is_timestamp_in_range,
    deduplicate_ticks,
    untimely_quotes,
)
from quotemill.operators.groups import (
    BROADCAST_BYTES,
    SaltedGroups,
    semi_join,
    fits_broadcast,
)
from quotemill.operators.versions import max_row_per_key
from quotemill.schemas import (
    CHANGE,
    DATE,
    DOUBLE,
    BOOLEAN,
    LONG,
    MONEY,
    PRICE,
    TEXT,
    TIMESTAMP,
    schema,
)
from quotemill.session import checkpointed
from quotemill.sources.lake import Lake
from quotemill.sources.table import partition_by_day, partition_by_hash
from quotemill.streaming.job import QUOTE_DATE_PARTITION_SPEC, StreamJob

PRICES_SCHEMA = schema(asset_id=TEXT, api_timestamp=LONG, price_usd=PRICE)
HOURLY_PRICES_SCHEMA = schema(
    asset_id=TEXT, api_timestamp=LONG, price_usd=PRICE, hour=LONG
)

PRICE_BOARD_SCHEMA = schema(
    asset_id=TEXT,
    symbol=TEXT,
    api_timestamp=LONG,
    price_usd=PRICE,
    change_24h=CHANGE,
    market_cap=MONEY,
    first_timestamp=LONG,
)

CANDLES_SCHEMA = schema(
    asset_id=TEXT,
    hour_start=TIMESTAMP,
    open_price=PRICE,
    high_price=PRICE,
    low_price=PRICE,
    close_price=PRICE,
    tick_count=LONG,
)

ENRICHED_QUOTES_SCHEMA = schema(
    asset_id=TEXT,
    api_timestamp=LONG,
    price_usd=PRICE,
    history_date=DATE,
    history_price=PRICE,
    move_pct=DOUBLE,
    is_new_asset=BOOLEAN,
)


class PriceBoard(StreamJob):
    """Maintains each asset's latest valid quote and the timestamp of its first.

    In practice every batch touches every shard, so the table is merge-on-read: each batch appends its own latest
    quotes, and reads aggregate them to one row per asset. A shard is compacted once appends have doubled its size.
    Duplicates from a replayed batch are removed by the same aggregation.
    """

    name = "price_board"

    def __init__(self, lake: Lake, shards: int = 8):
        super().__init__(lake)
        self.output = lake.partitioned(
            self.name, PRICE_BOARD_SCHEMA, partition_by_hash("asset_id", shards)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        quotes_df = asset_quotes(batch_df).withColumn(
            "first_timestamp", col("api_timestamp")
        )
        self.output.append(self._latest(quotes_df))
        if shards_to_compact := self.output.outgrown():
            self.output.rewrite(
                self._latest(self.output.read_partitions(shards_to_compact)),
                shards_to_compact,
            )

    def result(self) -> DataFrame:
        return self._latest(self.output.read()).select(*PRICE_BOARD_SCHEMA.names)

    @staticmethod
    def _latest(quotes_df: DataFrame) -> DataFrame:
        latest_quote = F.max(
            struct("api_timestamp", "price_usd", "market_cap", "change_24h", "symbol")
        )
        return (
            quotes_df.groupBy("asset_id")
            .agg(
                latest_quote.alias("latest"),
                F.min("first_timestamp").alias("first_timestamp"),
            )
            .select("asset_id", "latest.*", "first_timestamp")
        )


class HourlyCandles(StreamJob):
    """Maintains OHLC (open, high, low, close) candles per asset and UTC hour.

    A redelivery can raise a tick's price and therefore the hour's low, so candles cannot be merged incrementally.
    Instead, quotes are logged, sorted by hour for data skipping, and the candles affected by each batch are
    recomputed from the log. Quotes whose hour is outside the supported timestamp range are quarantined.
    """

    name = "hourly_candles"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.output = lake.partitioned(
            self.name, CANDLES_SCHEMA, partition_by_day("quote_date", "hour_start")
        )
        self.quote_log = lake.partitioned(
            f"state/{self.name}/quotes",
            HOURLY_PRICES_SCHEMA,
            QUOTE_DATE_PARTITION_SPEC,
            ["hour"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = col("api_timestamp")
        price = col("price_usd")
        hour = col("hour")
        self.quarantine(untimely_quotes(batch_df, TIME_RANGE_MS), batch_id)
        new_ticks_df = deduplicate_ticks(
            asset_quotes(batch_df.filter(is_timestamp_in_range(TIME_RANGE_MS)))
        )
        new_ticks_df = checkpointed(
            new_ticks_df.withColumn("hour", time_bucket(event_time, HOUR_MS))
        )
        date_by_hour = dict(
            new_ticks_df.select(hour, filing_date(event_time)).distinct().collect()
        )
        if not date_by_hour:
            return
        self.quote_log.append(new_ticks_df)
        logged_df = self.quote_log.read_partitions(set(date_by_hour.values())).filter(
            hour.isin(list(date_by_hour))
        )
        candles_df = (
            deduplicate_ticks(semi_join(logged_df, new_ticks_df, ["asset_id", "hour"]))
            .groupBy(
                "asset_id",
                utc_time(time_bucket(event_time, HOUR_MS) * HOUR_MS).alias(
                    "hour_start"
                ),
            )
            .agg(
                min_by(price, event_time).alias("open_price"),
                F.max(price).alias("high_price"),
                F.min(price).alias("low_price"),
                max_by(price, event_time).alias("close_price"),
                count("*").alias("tick_count"),
            )
        )
        self.output.upsert(candles_df, ["asset_id", "hour_start"])


class QuotesAgainstHistory(StreamJob):
    """Appends each distinct valid quote, enriched with its asset's latest warehouse price as of job start.

    Uses a broadcast join if the latest prices fit within ``broadcast_bytes``, and a salted join otherwise.
    """

    name = "quotes_against_history"

    def __init__(
        self, lake: Lake, history: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ):
        super().__init__(lake)
        self.output = lake.partitioned(
            self.name, ENRICHED_QUOTES_SCHEMA, QUOTE_DATE_PARTITION_SPEC
        )
        latest_df = max_row_per_key(
            history,
            ["asset_id"],
            ["load_date", "load_datetime", "market_cap", "price_usd"],
        )
        self.last_prices = checkpointed(
            latest_df.select(
                "asset_id",
                col("load_date").alias("history_date"),
                col("price_usd").alias("history_price"),
            )
        )
        self.may_broadcast = fits_broadcast(self.last_prices, broadcast_bytes)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        quotes_df = asset_quotes(batch_df).select(*PRICES_SCHEMA.names).distinct()
        enriched_df = self._with_last_price(
            self.output.unseen(quotes_df, PRICES_SCHEMA.names)
        ).withColumns(
            {
                "move_pct": percent_change(col("price_usd"), col("history_price")),
                "is_new_asset": col("history_date").isNull(),
            }
        )
        self.output.append(enriched_df)

    def _with_last_price(self, quotes_df: DataFrame) -> DataFrame:
        if self.may_broadcast:
            return quotes_df.join(broadcast(self.last_prices), "asset_id", "left")
        salted_groups = SaltedGroups(
            quotes_df.sparkSession,
            ["asset_id"],
            spread_by=["api_timestamp", "price_usd"],
        )
        return salted_groups.join(
            quotes_df,
            salted_groups.agg(quotes_df).join(self.last_prices, "asset_id"),
            "left",
        )
