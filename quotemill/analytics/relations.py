"""Cross-asset betas and correlations computed from daily price changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    covar_pop,
    size,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from quotemill.functions.span_hashing import SpanLSH
from quotemill.models.marts import TOP_ASSETS_MAX_RANK
from quotemill.operators.dates import (
    collect_distinct_dates,
    join_by_date,
    filter_by_dates,
)
from quotemill.operators.groups import fits_broadcast
from quotemill.operators.series import (
    all_correlations,
    change_series,
    high_correlations,
)
from quotemill.operators.versions import current_rows
from quotemill.session import checkpointed


def compute_betas(
    history: DataFrame, benchmark_symbol: str = "BTC", min_days: int = 20
) -> DataFrame:
    """Compute the beta and correlation of each asset's daily change against a benchmark.

    On each date, the benchmark is the largest asset by market cap with ``benchmark_symbol``. Both metrics are null
    if the benchmark series is constant. Otherwise, a constant asset series has a beta of 0 and a null correlation.
    """
    current = current_rows(history, "market_cap", "change_24h", "symbol")
    largest_asset = F.min(struct(-col("market_cap"), "asset_id", "change_24h"))
    benchmark = (
        current.filter(col("symbol") == benchmark_symbol)
        .groupBy("load_date")
        .agg(largest_asset["change_24h"].alias("benchmark"))
    )
    asset_change = col("change_24h")
    market_change = col("benchmark")
    covariance = covar_pop(asset_change, market_change)
    market_variance = var_pop(market_change)
    # Merging partial variances introduces floating-point error, so detect constant series by comparing min and max.
    asset_varies = F.min(asset_change) < F.max(asset_change)
    market_varies = F.min(market_change) < F.max(market_change)
    beta = when(asset_varies, try_divide(covariance, market_variance)).otherwise(0.0)
    correlation = when(
        asset_varies,
        try_divide(covariance, sqrt(market_variance * var_pop(asset_change))),
    )
    return (
        join_by_date(current, benchmark)
        .filter(asset_change.isNotNull() & market_change.isNotNull())
        .groupBy("asset_id")
        .agg(
            count("*").alias("day_count"),
            when(market_varies, beta).alias("beta"),
            when(market_varies, correlation).alias("correlation"),
        )
        .filter(col("day_count") >= min_days)
    )


def _get_eligible_series(
    history: DataFrame, dates: list[date], min_days: int
) -> DataFrame:
    """Return the daily change series with at least ``min_days`` observations; shorter ones cannot form a pair."""
    return change_series(history, dates).filter(size("changes") >= min_days)


def compute_top_asset_correlations(
    history: DataFrame, max_rank: int = TOP_ASSETS_MAX_RANK, min_days: int = 20
) -> DataFrame:
    """Compute correlations of daily changes among the latest date's top-ranked assets, one row per pair.

    Ranks can tie, so the number of top assets is unbounded. When they are few enough to broadcast (the usual case),
    the history is filtered before any shuffle.
    """
    dates = collect_distinct_dates(history)
    latest_snapshot = current_rows(filter_by_dates(history, dates[-1:]), "rank")
    top_assets = checkpointed(
        latest_snapshot.filter(col("rank") <= max_rank).select("asset_id")
    )
    if fits_broadcast(top_assets):
        history = history.join(broadcast(top_assets), "asset_id", "left_semi")
    series = _get_eligible_series(history, dates, min_days)
    return all_correlations(
        series.join(top_assets, "asset_id", "left_semi"), len(dates), min_days
    )


def find_comoving_pairs(
    history: DataFrame, threshold: float = 0.95, min_days: int = 60, seed: int = 0
) -> DataFrame:
    """Find asset pairs across the whole market whose daily changes have a correlation of at least ``threshold``.

    Candidates come from locality-sensitive hashing and are verified exactly, so there are no false positives, but a
    few pairs may be missed. The probability of finding a pair depends only on its two series; see
    ``functions.span_hashing``.
    """
    dates = collect_distinct_dates(history)
    series = checkpointed(_get_eligible_series(history, dates, min_days))
    return high_correlations(
        series, SpanLSH(series.count(), len(dates), min_days, threshold, seed)
    )
