"""Analytical queries over a dataset directory. Queries that write tables use a scratch lake in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import (
    assets,
    indices,
    intraday,
    lineage,
    market,
    relations,
    sketches,
)
from quotemill.functions.times import DATE_RANGE_MS
from quotemill.models import marts
from quotemill.plans.clean import quarantine_out_of_range_quotes
from quotemill.sources import dataset
from quotemill.sources.lake import Lake


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all assets for the most recent date."""
    return market.get_latest_snapshot(dataset.read_recent_history(spark, data_dir))


def daily_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's daily market share and the cumulative share in descending market cap order."""
    return market.compute_daily_shares(dataset.history(spark, data_dir))


def market_overview_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total market cap, dominance, leaders and sentiment for each date."""
    return marts.market_overview_by_day(dataset.history(spark, data_dir))


def top_movers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each date."""
    return market.get_top_movers(dataset.history(spark, data_dir))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates by rank category and movement category, with subtotals."""
    return market.compute_category_breakdown(dataset.history(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advance-decline line and counts of assets at 30-day highs and lows."""
    return market.compute_breadth(dataset.history(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market cap concentration metrics for each date."""
    return market.compute_concentration(dataset.history(spark, data_dir))


def rank_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets that enter or exit the top 10, 50 or 100, or the market itself."""
    return market.find_rank_category_changes(dataset.history(spark, data_dir))


def listing_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asset retention by weekly listing cohort."""
    return market.compute_cohort_retention(dataset.history(spark, data_dir))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a chain-linked market price index that is unaffected by listings and delistings."""
    return indices.compute_cap_weighted_index(dataset.history(spark, data_dir))


def market_cap_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily change in total market cap, split into price, supply, listing and delisting effects."""
    return indices.compute_cap_attribution(dataset.history(spark, data_dir))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily index weights capped at 10% per asset."""
    return indices.compute_capped_weights(dataset.history(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns between snapshots and flag mismatches with the API's 24-hour change."""
    return assets.compute_daily_returns(dataset.history(spark, data_dir))


def trailing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7, 30 and 90-day returns and the distance from the all-time high for the latest date's assets."""
    return assets.compute_trailing_performance(dataset.history(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving averages, price range and volatility over trailing calendar windows."""
    return assets.compute_rolling_stats(dataset.history(spark, data_dir))


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly OHLC candles per asset."""
    return assets.build_period_candles(dataset.history(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's maximum drawdown and recovery date."""
    return assets.compute_max_drawdown(dataset.history(spark, data_dir))


def movement_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's streaks of gains or losses lasting three or more consecutive days."""
    return assets.find_movement_streaks(dataset.history(spark, data_dir))


def filled_price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily series per asset."""
    return assets.forward_fill_calendar(dataset.history(spark, data_dir))


def smoothed_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponential moving averages and the relative strength index per asset and date."""
    return assets.compute_trend_indicators(dataset.history(spark, data_dir))


def asset_label_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the asset dimension, with a validity period for each symbol and name."""
    dimension = Lake.scratch(spark).asset_labels
    dimension.replace(assets.build_label_periods(dataset.history(spark, data_dir)))
    return dimension.read()


def asset_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the beta and correlation of each asset's daily change against BTC."""
    return relations.compute_betas(dataset.history(spark, data_dir))


def top_asset_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the latest top 100 assets."""
    return relations.compute_top_asset_correlations(dataset.history(spark, data_dir))


def approx_comoving_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asset pairs that move almost identically, such as wrapped tokens that inflate the total market cap."""
    return relations.find_comoving_pairs(dataset.history(spark, data_dir))


def asset_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that refer to the same asset across migrations and renames."""
    return lineage.resolve_asset_lineages(dataset.history(spark, data_dir))


def turnover_by_rank_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily turnover (trading volume / market cap) per rank category."""
    return intraday.turnover_by_rank_category(dataset.raw(spark, data_dir))


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's daily time-weighted average price, quarantining quotes with out-of-range timestamps."""
    raw = dataset.raw(spark, data_dir)
    quarantine_out_of_range_quotes(
        raw, Lake.scratch(spark).untimely_quotes("time_weighted_prices"), DATE_RANGE_MS
    )
    return intraday.time_weighted_prices(raw)


def prices_in_btc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert intraday prices to BTC using the latest BTC quote as of each timestamp."""
    return intraday.convert_prices_to_btc(dataset.raw(spark, data_dir))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of twelve hours or more in which an asset's price was unchanged."""
    return intraday.find_stale_price_runs(dataset.raw(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price spikes that pass validation but are far from the asset's daily median price."""
    return intraday.find_price_outliers(dataset.raw(spark, data_dir))


def approx_market_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of market cap, price and change per date, per month and overall."""
    return sketches.estimate_market_quantiles(dataset.history(spark, data_dir))


def approx_distinct_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-date sketches and use them to estimate daily, weekly and cumulative distinct asset counts."""
    sketch_table = sketches.get_asset_sketch_table(Lake.scratch(spark))
    sketches.store_asset_sketches(dataset.raw(spark, data_dir), sketch_table)
    return sketches.estimate_distinct_assets(sketch_table.read())


def approx_busiest_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed's heavy hitters: all assets with at least 0.5% of its rows and none below 0.4%."""
    return sketches.find_frequent_assets(dataset.raw(spark, data_dir))
