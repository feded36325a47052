"""Reporting models built on the history table: staged assets, enriched assets, top assets and market overview."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from quotemill.functions.exact import dollar_change, exact_mean, percent_of
from quotemill.functions.labels import movement_category, rank_category, sentiment
from quotemill.operators.dates import join_by_date, filter_latest_date
from quotemill.operators.versions import current_rows
from quotemill.schemas import CHANGE, MARKET_OVERVIEW, TOP_ASSETS

ShareScope = Literal["history", "day"]

TOP_ASSETS_MAX_RANK = 100

# Maps history column names to their reporting names.
REPORTING_NAMES = {
    "rank": "market_rank",
    "change_24h": "price_change_24h_pct",
    "load_datetime": "loaded_at",
}

# Maps each dominance column in the market overview to its ticker symbol.
DOMINANCE_SYMBOLS = {"btc_dominance_pct": "BTC", "eth_dominance_pct": "ETH"}


def staged_assets(history: DataFrame) -> DataFrame:
    """Return the current version of each history row, with columns renamed for reporting."""
    return current_rows(history).withColumnsRenamed(REPORTING_NAMES)


def with_market_share(
    df: DataFrame, scope: ShareScope = "history", summary: DataFrame | None = None
) -> DataFrame:
    """Add ``market_share_pct``: each row's percentage of the total market cap across all dates or on its own date.

    Pass an up-to-date daily ``summary`` of ``df`` to avoid an extra scan to compute the totals.
    """
    market_cap = col("market_cap")
    market_caps = (
        df
        if summary is None
        else summary.withColumnRenamed("total_market_cap", "market_cap")
    )
    if scope == "history":
        with_total = df.withColumn("total", market_caps.agg(F.sum(market_cap)).scalar())
    elif scope == "day":
        with_total = join_by_date(
            df, market_caps.groupBy("load_date").agg(F.sum(market_cap).alias("total"))
        )
    else:
        raise ValueError(f"scope must be 'history' or 'day', not {scope!r}")
    return with_total.select(
        *df.columns, percent_of(market_cap, col("total")).alias("market_share_pct")
    )


def row_measures() -> dict[str, Column]:
    """Return row-level expressions for the rank category, price movement category and 24-hour price change in USD."""
    change_pct = col("price_change_24h_pct")
    return {
        "rank_category": rank_category(col("market_rank")),
        "price_movement_category": movement_category(change_pct),
        "price_change_usd": dollar_change(col("price_usd"), change_pct),
    }


def enriched_assets(
    staged: DataFrame,
    share_scope: ShareScope = "history",
    summary: DataFrame | None = None,
) -> DataFrame:
    """Add the market share and the :func:`row_measures` columns to the staged rows."""
    return with_market_share(staged, share_scope, summary).withColumns(row_measures())


def sort_for_report(df: DataFrame) -> DataFrame:
    """Sort by date descending, then rank. The asset id breaks ties and lets a skewed rank span multiple partitions."""
    return df.orderBy(desc("load_date"), "market_rank", "asset_id")


def top_assets(enriched: DataFrame, max_rank: int = TOP_ASSETS_MAX_RANK) -> DataFrame:
    """Return the assets ranked ``max_rank`` or better on each date. Ties are all kept and rank gaps are not filled."""
    return sort_for_report(
        enriched.filter(col("market_rank") <= max_rank).select(*TOP_ASSETS.names)
    )


def _min_symbol_by(measure: Column) -> Column:
    """Aggregate to the symbol with the minimum non-null ``measure``, breaking ties by the smallest non-null symbol."""
    symbol = col("symbol")
    return F.min(when(measure.isNotNull(), struct(measure, symbol.isNull(), symbol)))[
        "symbol"
    ]


def _aggregate_market_totals(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    change_pct = col("change_24h")
    return df.groupBy("load_date").agg(
        F.sum("market_cap").alias("total_market_cap"),
        exact_mean(change_pct, CHANGE).alias("avg_change_24h"),
        _min_symbol_by(-col("price_usd")).alias("highest_price_symbol"),
        _min_symbol_by(-change_pct).alias("top_gainer_symbol"),
        _min_symbol_by(change_pct).alias("top_loser_symbol"),
        sentiment(change_pct).alias("market_sentiment"),
        *extra_aggs,
    )


def _with_dominance(totals_and_caps: DataFrame) -> DataFrame:
    shares = {
        name: percent_of(col(symbol), col("total_market_cap"))
        for name, symbol in DOMINANCE_SYMBOLS.items()
    }
    return totals_and_caps.withColumns(shares).select(*MARKET_OVERVIEW.names)


def _overview_input(history: DataFrame) -> DataFrame:
    return current_rows(history, "market_cap", "price_usd", "change_24h", "symbol")


def market_overview(history: DataFrame) -> DataFrame:
    """Return the total market cap, dominance, highest-priced asset, top movers and sentiment for the latest date.

    Symbols are not unique, so the result has one row per pair of BTC and ETH assets: usually one, or none if either
    is missing. :func:`market_overview_by_day` always returns one row per date.
    """
    latest = _overview_input(filter_latest_date(history))
    btc, eth = (
        latest.filter(col("symbol") == symbol).select(
            "load_date", col("market_cap").alias(symbol)
        )
        for symbol in DOMINANCE_SYMBOLS.values()
    )
    return _with_dominance(
        join_by_date(btc.join(eth, "load_date"), _aggregate_market_totals(latest))
    )


def market_overview_by_day(history: DataFrame) -> DataFrame:
    """Return the market overview for each date.

    Dominance uses the largest market cap among assets with the symbol, and is null if there is no such asset.
    """
    max_cap_aggs = [
        F.max(when(col("symbol") == symbol, col("market_cap"))).alias(symbol)
        for symbol in DOMINANCE_SYMBOLS.values()
    ]
    return _with_dominance(
        _aggregate_market_totals(_overview_input(history), *max_cap_aggs)
    )
