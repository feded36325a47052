"""Daily summary of market size, prices, breadth and price movement."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from quotemill.functions.exact import exact_mean
from quotemill.functions.labels import MOVEMENT_LABELS, movement_category
from quotemill.functions.times import local_timestamp
from quotemill.operators.versions import current_rows
from quotemill.schemas import CHANGE, MONEY, PRICE


def daily_summary(
    history_df: DataFrame, refreshed_at: datetime | None = None
) -> DataFrame:
    """Aggregate the current rows by load date and add the refresh timestamp.

    Null ranks and changes are excluded from the conditional counts. An unchanged price is neither growing nor
    declining, but is included in ``decline_count``, which uses the movement categories. The top 50 includes the top 10.
    """
    market_cap = col("market_cap")
    price = col("price_usd")
    change = col("change_24h")
    rank = col("rank")
    movement = when(change.isNotNull(), movement_category(change))
    return (
        current_rows(history_df, "market_cap", "price_usd", "change_24h", "rank")
        .withColumn("movement", movement)
        .groupBy("load_date")
        .agg(
            count("*").alias("total_assets"),
            F.sum(market_cap).alias("total_market_cap"),
            exact_mean(market_cap, MONEY).alias("avg_market_cap"),
            exact_mean(price, PRICE).alias("avg_price"),
            F.max(price).alias("max_price"),
            F.min(price).alias("min_price"),
            exact_mean(change, CHANGE).alias("avg_change_24h"),
            count_if(change > 0).alias("growing_count"),
            count_if(change < 0).alias("declining_count"),
            count_if(rank <= 10).alias("top_10_count"),
            count_if(rank <= 50).alias("top_50_count"),
            *[
                count_if(col("movement") == label).alias(f"{label.lower()}_count")
                for label in MOVEMENT_LABELS
            ],
        )
        .withColumn("load_datetime", local_timestamp(refreshed_at))
    )
