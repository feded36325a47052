"""Intraday reports. The feed may be skewed by asset or timestamp, so ticks are never windowed by either key alone."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from quotemill.functions.exact import safe_divide
from quotemill.functions.labels import rank_category
from quotemill.functions.numbers import parse_decimal
from quotemill.functions.times import (
    DATE_RANGE_MS,
    DAY_MS,
    HOUR_MS,
    elapsed_ms,
    time_bucket,
    utc_date,
)
from quotemill.models.quotes import (
    asset_quotes,
    is_timestamp_in_range,
    deduplicate_ticks,
    valid_quotes,
)
from quotemill.operators.groups import lookup_join
from quotemill.operators.ranking import with_median
from quotemill.operators.versions import max_row_per_key
from quotemill.schemas import MONEY, SNAPSHOT_KEY
from quotemill.session import checkpointed


def turnover_by_rank_category(raw: DataFrame) -> DataFrame:
    """Compute turnover (volume / market cap) per load date and rank category from each asset's latest valid quote."""
    reported_volume = parse_decimal(col("volumeusd24hr"), MONEY)
    quotes = asset_quotes(raw).withColumn("volume", reported_volume)
    quotes = quotes.withColumn("volume", when(col("volume") >= 0, col("volume")))
    return (
        max_row_per_key(
            quotes, SNAPSHOT_KEY, ["api_timestamp", "market_cap", "volume", "rank"]
        )
        .groupBy("load_date", rank_category(col("rank")).alias("rank_category"))
        .agg(
            count("*").alias("asset_count"),
            count("volume").alias("assets_with_volume"),
            F.sum("volume").alias("total_volume"),
            F.sum(when(col("volume").isNotNull(), col("market_cap"))).alias(
                "total_market_cap"
            ),
        )
        .withColumn(
            "turnover", safe_divide(col("total_volume"), col("total_market_cap"))
        )
    )


def time_weighted_prices(raw: DataFrame) -> DataFrame:
    """Compute the TWAP per asset and UTC day, weighting each tick by the time until the next tick or midnight.

    Ticks are sorted within hourly buckets. Each hour's last tick is weighted using the day's hourly rows (at most 24).
    Quotes outside ``DATE_RANGE_MS`` have no valid date and are excluded; ``untimely_quotes`` lists them.
    """
    ts = col("api_timestamp")
    price = col("price_usd").cast("double")
    hour_window = Window.partitionBy("asset_id", "hour").orderBy(ts)
    hourly = (
        deduplicate_ticks(
            asset_quotes(raw.filter(is_timestamp_in_range(DATE_RANGE_MS)))
        )
        .withColumn("hour", time_bucket(ts, HOUR_MS))
        .withColumn("held_ms", coalesce(lead(ts).over(hour_window) - ts, lit(0)))
        .groupBy("asset_id", "hour")
        .agg(
            count("*").alias("ticks"),
            F.sum(price * col("held_ms")).alias("area"),
            F.min(ts).alias("first"),
            F.max(ts).alias("last"),
            max_by(price, ts).alias("last_price"),
        )
        .withColumn("quote_date", utc_date(col("first")))
    )
    day_window = Window.partitionBy("asset_id", "quote_date").orderBy("hour")
    next_midnight = (time_bucket(col("last"), DAY_MS) + 1) * DAY_MS
    covered_ms = F.sum(col("end") - col("first"))
    weighted_sum = F.sum(col("area") + col("last_price") * (col("end") - col("last")))
    return (
        hourly.withColumn(
            "end", coalesce(lead("first").over(day_window), next_midnight)
        )
        .groupBy("asset_id", "quote_date")
        .agg(
            F.sum("ticks").alias("tick_count"),
            covered_ms.alias("covered_ms"),
            (weighted_sum / covered_ms).alias("weighted_price"),
        )
    )


def _with_asof_benchmark_price(timestamps: DataFrame, max_age_ms: int) -> DataFrame:
    """Match each distinct timestamp to the latest ``btc_price_usd`` at most ``max_age_ms`` old; drop unmatched rows.

    Timestamps are bucketed by that interval, and rows with a price are replicated into the next bucket. Each
    bucket then covers its full lookback and has at most two rows per millisecond, regardless of feed size.
    """
    ts = col("api_timestamp")
    price = col("btc_price_usd")
    bucket = time_bucket(ts, max_age_ms)
    quote = when(price.isNotNull(), struct(ts.alias("btc_timestamp"), price))
    return (
        timestamps.withColumn(
            "slot", explode(sequence(bucket, bucket + price.isNotNull().cast("int")))
        )
        .withColumn(
            "last",
            last(quote, ignorenulls=True).over(Window.partitionBy("slot").orderBy(ts)),
        )
        .filter(
            (col("slot") == bucket) & (ts - col("last.btc_timestamp") <= max_age_ms)
        )
        .select(ts, "last.*")
    )


def convert_prices_to_btc(raw: DataFrame, max_age_ms: int = HOUR_MS) -> DataFrame:
    """Convert each tick's price using the latest BTC quote as of its timestamp, or null if that quote is stale.

    The as-of lookup runs once per distinct timestamp and is then equi-joined to the ticks.
    """
    price = col("price_usd")
    all_ticks = checkpointed(
        valid_quotes(raw)
        .groupBy("asset_id", "api_timestamp")
        .agg(
            F.max(price).alias("price_usd"),
            F.max(when(col("symbol") == "BTC", price)).alias("as_btc"),
        )
    )
    timestamps = all_ticks.groupBy("api_timestamp").agg(
        F.max("as_btc").alias("btc_price_usd")
    )
    asset_ticks = all_ticks.filter(col("asset_id").isNotNull())
    return (
        lookup_join(
            asset_ticks,
            _with_asof_benchmark_price(timestamps, max_age_ms),
            ["api_timestamp"],
            spread_by=["asset_id"],
        )
        .select(
            "asset_id", "api_timestamp", "price_usd", "btc_timestamp", "btc_price_usd"
        )
        .withColumn("price_btc", safe_divide(col("price_usd"), col("btc_price_usd")))
    )


def _merge_runs(segments: DataFrame, keys: list[str], continues: Column) -> DataFrame:
    """Merge each segment into the previous one when ``continues`` is true and their prices are equal."""
    window = Window.partitionBy(*keys).orderBy("first_timestamp")
    same_price = col("price_usd").eqNullSafe(lag("price_usd").over(window))
    return (
        segments.withColumn("starts_run", ~(continues & same_price))
        .withColumn("run", count_if("starts_run").over(window))
        .groupBy(*keys, "run", "price_usd")
        .agg(
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
            F.sum("tick_count").alias("tick_count"),
        )
    )


def find_stale_price_runs(
    raw: DataFrame, min_ticks: int = 3, min_duration_ms: int = 12 * HOUR_MS
) -> DataFrame:
    """Find long runs of consecutive ticks where an asset's price is unchanged, which indicate a stale feed.

    The first pass finds runs within buckets of up to an hour. Only a bucket's first and last runs can belong to
    a long run, so the second pass processes at most two rows per asset and bucket.
    """
    ts = col("api_timestamp")
    segments = deduplicate_ticks(asset_quotes(raw)).withColumns(
        {
            "slot": time_bucket(ts, max(1, min(HOUR_MS, min_duration_ms))),
            "first_timestamp": ts,
            "last_timestamp": ts,
            "tick_count": lit(1),
        }
    )
    is_first_run = col("run") == 1
    boundary_runs = (
        _merge_runs(segments, ["asset_id", "slot"], continues=lit(True))
        .withColumn(
            "last_run", F.max("run").over(Window.partitionBy("asset_id", "slot"))
        )
        .filter(is_first_run | (col("run") == col("last_run")))
    )
    duration = elapsed_ms(col("first_timestamp"), col("last_timestamp"))
    return (
        _merge_runs(boundary_runs, ["asset_id"], continues=is_first_run)
        .filter((col("tick_count") >= min_ticks) & (duration >= min_duration_ms))
        .select(
            "asset_id", "first_timestamp", "last_timestamp", "price_usd", "tick_count"
        )
    )


def find_price_outliers(
    raw: DataFrame,
    min_ticks: int = 3,
    mad_multiplier: int = 10,
    min_move: Decimal = Decimal("0.2"),
) -> DataFrame:
    """Find ticks that deviate from the asset's daily median price by more than both ``mad_multiplier`` times the
    median absolute deviation (MAD) and the fraction ``min_move`` of the median.

    A day whose price range is within ``min_move`` of its lowest price cannot contain an outlier, so a cheap
    aggregation filters it out before exact medians are computed.
    """
    day_keys = ["asset_id", "day"]
    price = col("price_usd")
    is_candidate = (count("*") >= min_ticks) & (
        F.max(price) - F.min(price) > lit(min_move) * F.min(price)
    )
    all_ticks = checkpointed(
        deduplicate_ticks(asset_quotes(raw)).withColumn(
            "day", time_bucket(col("api_timestamp"), DAY_MS)
        )
    )
    candidate_days = (
        all_ticks.groupBy(*day_keys)
        .agg(is_candidate.alias("is_suspect"))
        .filter("is_suspect")
    )
    candidates = lookup_join(
        all_ticks, candidate_days, day_keys, spread_by=["api_timestamp"]
    ).filter("is_suspect")

    median = col("median_price")
    abs_deviation = col("distance")
    mad = col("median_deviation")
    deviations = with_median(
        candidates, day_keys, "price_usd", "median_price", ["api_timestamp"]
    )
    deviations = deviations.withColumn("distance", F.abs(price - median))
    return (
        with_median(
            deviations, day_keys, "distance", "median_deviation", ["api_timestamp"]
        )
        .filter(
            (abs_deviation > mad_multiplier * mad)
            & (abs_deviation > lit(min_move) * median)
        )
        .select(
            "asset_id",
            "api_timestamp",
            price,
            median.cast("double"),
            mad.cast("double"),
        )
    )
