"""Per-asset time series. Window functions run over current rows, which are unique per asset and date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    when,
)

from quotemill.functions.exact import (
    compare_change,
    percent_change,
    price_ratio_sort_key,
    safe_divide,
)
from quotemill.functions.kernels import exponential_moving_average
from quotemill.functions.times import week_start
from quotemill.models.quotes import is_valid
from quotemill.operators.dates import asset_range_window, asset_window, latest_date
from quotemill.operators.versions import current_rows
from quotemill.schemas import SNAPSHOT_KEY


def compute_daily_returns(history: DataFrame, tolerance_pct: int = 1) -> DataFrame:
    """Compute returns between an asset's consecutive rows and flag mismatches with the API's 24-hour change.

    The comparison is exact, so a difference equal to the tolerance is never flagged, regardless of price.
    """
    window = asset_window()
    price = col("price_usd")
    prev_price = col("previous_price")
    change = col("change_24h")
    upper_cmp, lower_cmp = (
        compare_change(price, prev_price, change + tol)
        for tol in (tolerance_pct, -tolerance_pct)
    )
    return (
        current_rows(history, "price_usd", "change_24h")
        .withColumns(
            {
                "previous_price": lag(price).over(window),
                "gap_days": datediff("load_date", lag("load_date").over(window)),
            }
        )
        .withColumn("return_pct", percent_change(price, prev_price))
        .withColumn(
            "disagrees", when(col("gap_days") == 1, (upper_cmp > 0) | (lower_cmp < 0))
        )
        .drop("change_24h")
    )


def compute_trailing_performance(
    history: DataFrame, horizons: tuple[int, ...] = (7, 30, 90)
) -> DataFrame:
    """Compute returns over ``horizons`` days and the distance from the all-time high for the latest date's assets."""
    price = col("price_usd")
    all_time_high = col("record.price_usd")

    def price_as_of(days_ago: int) -> Column:
        return max_by(price, when(col("age") >= days_ago, col("load_date")))

    return (
        current_rows(history, "price_usd")
        .withColumn("age", datediff(latest_date(history), "load_date"))
        .groupBy("asset_id")
        .agg(
            F.max(when(col("age") == 0, price)).alias("latest_price"),
            F.max(struct(price, "age", "load_date")).alias("record"),
            *[price_as_of(days).alias(f"base_{days}") for days in horizons],
        )
        .withColumnRenamed("latest_price", "price_usd")
        .filter(price.isNotNull())
        .select(
            "asset_id",
            price,
            *[
                percent_change(price, col(f"base_{days}")).alias(f"return_{days}d_pct")
                for days in horizons
            ],
            all_time_high.alias("record_price"),
            col("record.load_date").alias("record_date"),
            (100 * safe_divide(all_time_high - price, all_time_high)).alias(
                "below_record_pct"
            ),
        )
    )


def compute_rolling_stats(history: DataFrame) -> DataFrame:
    """Compute moving averages, price range and volatility over trailing windows of 7 and 30 calendar days."""
    window_7d = asset_range_window(-6, 0)
    window_30d = asset_range_window(-29, 0)
    prices = current_rows(history, "price_usd", "change_24h").withColumns(
        {
            "price": col("price_usd").cast("double"),
            "change": col("change_24h").cast("double"),
        }
    )
    return prices.select(
        *SNAPSHOT_KEY,
        avg("price").over(window_7d).alias("avg_price_7d"),
        avg("price").over(window_30d).alias("avg_price_30d"),
        count("*").over(window_30d).alias("days_30d"),
        F.min("price_usd").over(window_30d).alias("low_30d"),
        F.max("price_usd").over(window_30d).alias("high_30d"),
        stddev_samp("change").over(window_30d).alias("volatility_30d"),
    )


def build_period_candles(history: DataFrame) -> DataFrame:
    """Build weekly and monthly OHLC candles for each asset.

    An asset's rows are spread across all partitions, so shuffling them is cheaper than shuffling partial aggregates.
    """
    day = col("load_date")
    periods = create_map(
        lit("week"), week_start(day), lit("month"), trunc(day, "month")
    )
    return (
        current_rows(history, "market_cap", "price_usd", "rank")
        .repartition("asset_id")
        .select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("asset_id", "grain", "period_start")
        .agg(
            min_by("price_usd", day).alias("open_price"),
            F.max("price_usd").alias("high_price"),
            F.min("price_usd").alias("low_price"),
            max_by("price_usd", day).alias("close_price"),
            max_by("market_cap", day).alias("close_market_cap"),
            F.min("rank").alias("best_rank"),
            count("*").alias("day_count"),
        )
    )


def compute_max_drawdown(history: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown and recovery date, breaking ties by the earliest trough."""
    window = asset_window()
    price = col("price_usd")
    day = col("load_date")
    drawdown = when(
        price < col("peak"),
        struct(price_ratio_sort_key(price, col("peak")), day, price, "peak"),
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peak = col("worst.peak")
    trough_date = col("worst.load_date")
    return (
        current_rows(history, "market_cap", "price_usd")
        .filter(is_valid())
        .withColumn("peak", F.max(price).over(window))
        .withColumn("worst", F.min(drawdown).over(unbounded_window))
        .groupBy("asset_id", "worst")
        .agg(
            F.min(when(price == peak, day)).alias("peak_date"),
            F.min(when((day > trough_date) & (price >= peak), day)).alias(
                "recovery_date"
            ),
        )
        .select(
            "asset_id",
            coalesce(
                100 * safe_divide(peak - col("worst.price_usd"), peak), lit(0.0)
            ).alias("max_drawdown_pct"),
            "peak_date",
            trough_date.alias("trough_date"),
            "recovery_date",
        )
    )


def find_movement_streaks(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each asset's streaks of gains or losses lasting at least ``min_days`` consecutive calendar days."""
    change = col("change_24h")
    row_num = row_number().over(
        Window.partitionBy("asset_id", "direction").orderBy("load_date")
    )
    return (
        current_rows(history, "change_24h")
        .filter(change != 0)
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
        .withColumn("streak", date_sub("load_date", row_num))
        .groupBy("asset_id", "direction", "streak")
        .agg(
            F.min("load_date").alias("start_date"),
            F.max("load_date").alias("end_date"),
            count("*").alias("day_count"),
            F.sum(change).alias("change_sum"),
        )
        .filter(col("day_count") >= min_days)
        .select(
            "asset_id", "start_date", "end_date", "direction", "day_count", "change_sum"
        )
        .withColumn("is_ongoing", col("end_date") == latest_date(history))
    )


def forward_fill_calendar(history: DataFrame) -> DataFrame:
    """Return one row per asset and calendar day from its first snapshot to its last, forward-filling gaps."""
    fill_end_date = coalesce(
        date_sub(lead("load_date").over(asset_window()), 1), "load_date"
    )
    return (
        current_rows(history, "price_usd", "market_cap")
        .withColumn("holds_until", fill_end_date)
        .select(
            "asset_id",
            explode(sequence("load_date", "holds_until")).alias("calendar_date"),
            col("load_date").alias("source_date"),
            "price_usd",
            "market_cap",
        )
        .withColumn("is_filled", col("source_date") < col("calendar_date"))
    )


def build_label_periods(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per validity period of an asset's symbol and name.

    Only rows where the label changes are kept. Each period's end and length are derived from the next change.
    """
    window = asset_window()
    label = struct("symbol", "asset_name")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        current_rows(history, "symbol", "asset_name")
        .withColumns(
            {
                "rows_from_here": count("*").over(unbounded_window)
                - row_number().over(window)
                + 1,
                "is_unchanged": label.eqNullSafe(lag(label).over(window)),
            }
        )
        .filter(~col("is_unchanged"))
        .select(
            "asset_id",
            row_number().over(window).alias("version_no"),
            "symbol",
            "asset_name",
            col("load_date").alias("valid_from"),
            lead("load_date").over(window).alias("valid_to"),
            (
                col("rows_from_here") - lead("rows_from_here", default=0).over(window)
            ).alias("days_seen"),
        )
    )


def compute_trend_indicators(history: DataFrame) -> DataFrame:
    """Compute exponential moving averages over 12 and 26 snapshots and Wilder's RSI over 14.

    Window functions cannot express the recursion, so each series is collected and smoothed in Arrow batches.
    """
    price = col("price_usd")
    price_delta = coalesce(
        (price - lag(price).over(asset_window())).cast("double"), lit(0.0)
    )
    daily_record = struct(
        "load_date",
        price.cast("double").alias("price"),
        greatest(col("step"), lit(0.0)).alias("rise"),
        greatest(-col("step"), lit(0.0)).alias("fall"),
    )
    smoothed_cols = {
        "load_date": col("days.load_date"),
        "ema_12": exponential_moving_average(col("days.price"), 2 / 13),
        "ema_26": exponential_moving_average(col("days.price"), 2 / 27),
        "gain": exponential_moving_average(col("days.rise"), 1 / 14),
        "loss": exponential_moving_average(col("days.fall"), 1 / 14),
    }
    return (
        current_rows(history, "price_usd")
        .withColumn("step", price_delta)
        .groupBy("asset_id")
        .agg(sort_array(collect_list(daily_record)).alias("days"))
        .withColumns(smoothed_cols)
        .select("asset_id", inline(arrays_zip(*smoothed_cols)))
        .withColumn("rsi_14", 100 * safe_divide(col("gain"), col("gain") + col("loss")))
        .drop("gain", "loss")
    )
