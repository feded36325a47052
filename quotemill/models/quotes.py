"""Transform raw rows into typed quotes, daily snapshots and ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    stack,
    struct,
    when,
)

from quotemill.functions.numbers import parse_decimal, parse_int
from quotemill.schemas import (
    CHANGE,
    MONEY,
    PRICE,
    SNAPSHOT_KEY,
    SNAPSHOTS,
    TIMESTAMP,
    VERSION_ORDER,
)


def parse_quotes(raw_df: DataFrame) -> DataFrame:
    """Add the typed snapshot columns to raw rows. Unparseable values become null; text fields are unchanged.

    Price and market cap are produced by a single-row generator to block predicate pushdown, which would
    otherwise parse the strings a second time.
    """
    amounts = stack(
        lit(1),
        parse_decimal(col("priceusd"), PRICE),
        parse_decimal(col("marketcapusd"), MONEY),
    )
    return raw_df.select("*", amounts.alias("price_usd", "market_cap")).withColumns(
        {
            "asset_id": col("id"),
            "asset_name": col("name"),
            "rank": parse_int(col("rank")),
            "change_24h": parse_decimal(col("changepercent24hr"), CHANGE),
            "load_datetime": col("load_datetime").try_cast(TIMESTAMP),
        }
    )


def is_valid() -> Column:
    """Return whether price and market cap are both positive after rounding. The result is never null."""
    return coalesce((col("price_usd") > 0) & (col("market_cap") > 0), lit(False))


def valid_quotes(raw_df: DataFrame) -> DataFrame:
    """Return the typed quotes with a valid price and market cap."""
    return parse_quotes(raw_df).filter(is_valid())


def asset_quotes(raw_df: DataFrame) -> DataFrame:
    """Return the valid quotes with a non-null asset ID."""
    return valid_quotes(raw_df).filter(col("asset_id").isNotNull())


def deduplicate_ticks(quotes_df: DataFrame, value_col: str = "price_usd") -> DataFrame:
    """Keep the maximum ``value_col`` per asset and millisecond so that redelivered quotes count once."""
    return quotes_df.groupBy("asset_id", "api_timestamp").agg(
        F.max(value_col).alias(value_col)
    )


def aggregate_quotes(raw_df: DataFrame) -> DataFrame:
    """Return ``raw_rows``, ``valid_rows`` and the latest valid quote for each asset and load date.

    An older valid quote takes precedence over a newer invalid one. Null asset IDs are grouped together.
    """
    return (
        parse_quotes(raw_df)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("raw_rows"),
            count_if(is_valid()).alias("valid_rows"),
            F.max(when(is_valid(), struct(*VERSION_ORDER))).alias("newest"),
        )
        .select(*SNAPSHOT_KEY, "raw_rows", "valid_rows", "newest.*")
    )


def core_rows(aggregated_df: DataFrame) -> DataFrame:
    """Select daily snapshots from aggregated quotes: one row per asset and load date with a valid quote."""
    return aggregated_df.filter(col("valid_rows") > 0).select(*SNAPSHOTS.names)


def row_counts(aggregated_df: DataFrame) -> DataFrame:
    """Count the raw rows that were rejected, superseded by a newer quote, or retained for each load date."""
    return (
        aggregated_df.groupBy("load_date")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("valid_rows").alias("valid_rows"),
            count_if(col("valid_rows") > 0).alias("core_rows"),
        )
        .select(
            "load_date",
            "raw_rows",
            (col("raw_rows") - col("valid_rows")).alias("rejected_rows"),
            "valid_rows",
            (col("valid_rows") - col("core_rows")).alias("superseded_rows"),
            "core_rows",
        )
    )


def _rejection_reason(prefix: str, raw_col: str, parsed_col: str) -> Column:
    return (
        when(col(raw_col).isNull(), f"{prefix}_missing")
        .when(col(parsed_col).isNull(), f"{prefix}_unreadable")
        .when(col(parsed_col) <= 0, f"{prefix}_not_positive")
    )


def invalid_quotes(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with the first applicable rejection ``reason``."""
    reason = coalesce(
        _rejection_reason("price", "priceusd", "price_usd"),
        _rejection_reason("cap", "marketcapusd", "market_cap"),
    )
    quotes_df = parse_quotes(raw_df.withColumn("received", struct("*")))
    return quotes_df.filter(~is_valid()).select("received.*", reason.alias("reason"))


def is_timestamp_in_range(range_ms: int) -> Column:
    """Return whether the timestamp is within ``range_ms`` of the epoch. Nanosecond values overflow date/time types."""
    return col("api_timestamp").between(-range_ms, range_ms)


def untimely_quotes(raw_df: DataFrame, range_ms: int) -> DataFrame:
    """Return the raw rows with a timestamp outside ``range_ms``, unchanged, with a rejection ``reason``."""
    return raw_df.filter(~is_timestamp_in_range(range_ms)).withColumn(
        "reason", lit("time_out_of_range")
    )
