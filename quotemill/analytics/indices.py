"""Market indices: a chain-linked price index, market cap attribution and capped index weights."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    least,
    lit,
    product,
    row_number,
    struct,
    when,
)

from quotemill.functions.exact import safe_divide
from quotemill.models.quotes import is_valid
from quotemill.operators.dates import asset_window, join_by_date, cumulative_date_window
from quotemill.operators.versions import current_rows


def _get_constituents(history: DataFrame) -> DataFrame:
    return current_rows(history, "market_cap", "price_usd").filter(is_valid())


def _compute_chain_links(history: DataFrame) -> DataFrame:
    """Compute each date's ``total`` market cap and, for the ``members`` also in the previous snapshot, their current
    ``cap``, their ``earlier_cap`` and their ``repriced_cap`` (the previous cap at current prices).

    Rows are aggregated by load date and the asset's previous load date. Only pairs that are consecutive in the
    snapshot calendar count, so new assets and assets returning after a gap are not members.
    """
    window = asset_window()
    price = col("price_usd")
    cap = col("market_cap")
    lagged = _get_constituents(history).select(
        "load_date",
        cap,
        lag("load_date").over(window).alias("earlier_date"),
        lag(cap).over(window).alias("earlier_cap"),
        safe_divide(price, lag(price).over(window)).alias("growth"),
    )
    aggs = {
        "members": count("*"),
        "cap": F.sum(cap),
        "earlier_cap": F.sum("earlier_cap"),
        "repriced_cap": F.sum(col("earlier_cap") * col("growth")),
    }
    daily_links = (
        lagged.groupBy("load_date", "earlier_date")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
        .groupBy("load_date")
        .agg(
            F.sum("cap").alias("total"),
            F.max(struct("earlier_date", *aggs)).alias("link"),
        )
    )
    is_consecutive = col("link.earlier_date") == lag("load_date").over(
        cumulative_date_window()
    )
    return daily_links.select(
        "load_date",
        "total",
        *[
            when(is_consecutive, col("link")[name]).otherwise(0).alias(name)
            for name in aggs
        ],
    )


def compute_cap_weighted_index(
    history: DataFrame, base_level: float = 1000.0
) -> DataFrame:
    """Compute a chain-linked price index over the assets common to consecutive snapshots, weighted by their
    previous market caps. Listings and delistings do not affect the index level."""
    growth = coalesce(safe_divide(col("repriced_cap"), col("earlier_cap")), lit(1.0))
    return _compute_chain_links(history).select(
        "load_date",
        col("members").alias("member_count"),
        growth.alias("growth_factor"),
        (base_level * product(growth).over(cumulative_date_window())).alias(
            "index_level"
        ),
    )


def compute_cap_attribution(history: DataFrame) -> DataFrame:
    """Decompose the change in total market cap between consecutive snapshots.

    ``change_pct`` is the sum of four effects: prices, supply (units issued or burnt), listings and delistings.
    Only the price effect is a return to holders. A large delisting effect often indicates a partial load.
    """
    total = col("total")
    prev_total = col("earlier_total")
    effects = {
        "change_pct": total - prev_total,
        "from_prices_pct": col("repriced_cap") - col("earlier_cap"),
        "from_supply_pct": col("cap") - col("repriced_cap"),
        "from_listings_pct": total - col("cap"),
        "from_delistings_pct": col("earlier_cap") - prev_total,
    }
    return (
        _compute_chain_links(history)
        .withColumn("earlier_total", lag(total).over(cumulative_date_window()))
        .filter(prev_total.isNotNull())
        .select(
            "load_date",
            total.alias("total_market_cap"),
            *[
                (100 * safe_divide(effect, prev_total)).alias(name)
                for name, effect in effects.items()
            ],
        )
    )


def compute_capped_weights(
    history: DataFrame, max_weight: Decimal = Decimal("0.1")
) -> DataFrame:
    """Compute daily market cap weights capped at ``max_weight``, or equal weights if there are too few assets.

    Redistributing the excess weight needs no iteration. If the m largest assets are capped, the rest share the
    remaining weight in proportion to market cap, and the correct m maximises their weight per dollar.
    Fewer than ``1 / max_weight`` assets can be capped, so only that many are evaluated per date.
    """
    constituents = _get_constituents(history)
    cap = col("market_cap")
    totals = constituents.groupBy("load_date").agg(
        F.sum(cap).alias("total"), count("*").alias("assets")
    )

    cap_rank = row_number().over(Window.partitionBy("load_date").orderBy(cap.desc()))
    top_assets = constituents.withColumn("place", cap_rank).filter(
        col("place") <= math.ceil(1 / max_weight)
    )
    preceding_cap = (
        F.sum(cap).over(Window.partitionBy("load_date").orderBy("place")) - cap
    )
    weight_per_dollar = safe_divide(
        1 - (col("place") - 1) * lit(max_weight), col("total") - preceding_cap
    )
    rates = (
        join_by_date(top_assets, totals)
        .withColumn("rate", weight_per_dollar)
        .groupBy("load_date", "total", "assets")
        .agg(F.max("rate").alias("rate"))
    )

    capped = least(lit(float(max_weight)), col("rate") * cap.cast("double"))
    return join_by_date(constituents, rates).select(
        "load_date",
        "asset_id",
        safe_divide(cap, col("total")).alias("raw_weight"),
        when(col("assets") * lit(max_weight) <= 1, 1 / col("assets"))
        .otherwise(capped)
        .alias("capped_weight"),
    )
