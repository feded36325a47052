"""Anomaly detection for quotes: fit a model of normal quotes and score each quote by its distance from it.

Prices, market caps and volumes differ between assets by many orders of magnitude, so each quote is first converted to
dimensionless signals. The model holds robust market-wide estimates of their location, scale and correlation.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    last,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from quotemill.analytics.intraday import find_stale_price_runs
from quotemill.functions.numbers import parse_decimal
from quotemill.functions.times import DAY_MS, HOUR_MS, elapsed_ms, time_bucket
from quotemill.learning.storage import JsonPersistable
from quotemill.models.quotes import is_valid, parse_quotes
from quotemill.operators.groups import SaltedGroups
from quotemill.operators.versions import current_rows
from quotemill.schemas import MONEY

SIGNALS = (
    "price_spike",
    "price_drift",
    "cap_mismatch",
    "supply_shift",
    "turnover",
    "change_spike",
    "frozen_price",
)
_QUOTE_COLUMNS = ("asset_id", "api_timestamp", "load_date", "price_usd", "market_cap")

# Floor on daily volatility, so that pegged assets are not flagged for tiny moves.
_MIN_VOLATILITY = 0.005
# Daily volatility assumed for an asset with no history.
_DEFAULT_VOLATILITY = 0.05
# Floor on a signal's spread. Market cap and supply normally agree exactly, but a 1% error is not significant.
_MIN_SPREAD = 0.01
# Number of standard deviations between the 5th and 95th percentiles of a normal distribution.
_NORMAL_SPAN = 3.29
# Quotes with any absolute z-score above this are excluded when estimating correlations.
_INLIER_LIMIT = 4.0
# A price is stale if it is unchanged for this long while its expected move is several units of its last decimal place.
_MIN_STALE_DURATION_MS = 2 * HOUR_MS
_MIN_DETECTABLE_MOVE_USD = 3e-8


def _with_baselines(asset_days: DataFrame, history: DataFrame) -> DataFrame:
    """Add each asset's warehouse baselines from before ``day``: its last day, log price, implied log supply and
    daily volatility. An asset has at most two rows per date here, so its window partition stays small.
    """
    price = col("price_usd").cast("double")
    cap = col("market_cap").cast("double")
    day = unix_date("load_date").cast("long")
    baseline = struct(
        day.alias("last_day"),
        log(price).alias("last_log_price"),
        log(cap / price).alias("last_log_supply"),
    )
    snapshots = (
        current_rows(history, "market_cap", "price_usd", "change_24h")
        .filter(is_valid())
        .select(
            "asset_id",
            day.alias("day"),
            baseline.alias("last"),
            (col("change_24h") / 100).alias("move"),
        )
    )
    lookback = (
        Window.partitionBy("asset_id")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        asset_days.unionByName(snapshots, allowMissingColumns=True)
        .withColumns(
            {
                "known": last("last", True).over(lookback),
                "volatility": stddev_samp("move").over(lookback),
            }
        )
        .filter(col("last").isNull())
        .select(*asset_days.columns, "known.*", "volatility")
    )


def _with_stale_runs(asset_days: DataFrame, raw: DataFrame) -> DataFrame:
    """Add the stale price runs that overlap ``day``. Each run lasts hours, so the date range bounds the array size."""

    def overlaps_day(run: Column) -> Column:
        return col("day").between(
            *[
                time_bucket(run[name], DAY_MS)
                for name in ("first_timestamp", "last_timestamp")
            ]
        )

    runs = find_stale_price_runs(raw, min_duration_ms=_MIN_STALE_DURATION_MS)
    asset_runs = runs.groupBy("asset_id").agg(
        collect_list(struct("first_timestamp", "last_timestamp")).alias("runs")
    )
    return asset_days.join(asset_runs, "asset_id", "left").withColumn(
        "runs", F.filter("runs", overlaps_day)
    )


def _stale_duration_days() -> Column:
    """Return the duration in days of the stale run containing a quote, or 0 if there is none or no move is expected."""
    timestamp = col("api_timestamp")
    run = get(
        F.filter(
            "runs",
            lambda r: timestamp.between(r["first_timestamp"], r["last_timestamp"]),
        ),
        0,
    )
    days = (
        elapsed_ms(run["first_timestamp"], run["last_timestamp"]).cast("double")
        / DAY_MS
    )
    volatility = coalesce(
        "volatility", F.abs("typical_change"), lit(_DEFAULT_VOLATILITY)
    )
    should_move = (volatility > _MIN_VOLATILITY) & (
        col("price_usd") * volatility * sqrt(days) > _MIN_DETECTABLE_MOVE_USD
    )
    return when(should_move, days).otherwise(0.0)


def compute_quote_signals(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate raw quotes, count their ``copies`` and compute these signals (null where inputs are missing).

    - ``price_spike``, ``change_spike``: price and 24-hour change relative to the asset's median for that day.
    - ``price_drift``: price relative to the last warehouse price, adjusted for elapsed days.
    - ``cap_mismatch``: market cap relative to price times supply.
    - ``supply_shift``: supply relative to that implied by the warehouse, adjusted for elapsed days.
    - ``turnover``: volume relative to market cap, which reveals wash trading and inactive markets.
    - ``frozen_price``: number of days the price stayed unchanged, unless the asset is pegged.

    Spikes and drift are scaled by the asset's daily volatility. Only warehouse dates before the quote's date are
    used, so later loads do not change its signals.
    """
    supply, volume = (
        parse_decimal(col(name), MONEY) for name in ("supply", "volumeusd24hr")
    )
    parsed = parse_quotes(raw).select(
        *_QUOTE_COLUMNS,
        time_bucket(col("api_timestamp"), DAY_MS).alias("day"),
        log(supply).alias("log_supply"),
        log1p(volume).alias("log_volume"),
        (col("change_24h").cast("double") / 100).alias("change"),
    )
    deduplicated = parsed.groupBy(*parsed.columns).agg(count("*").alias("copies"))
    log_price = log("price_usd")
    log_cap = log("market_cap")
    log_supply = col("log_supply")

    daily_groups = SaltedGroups(
        raw.sparkSession, ["asset_id", "day"], spread_by=_QUOTE_COLUMNS
    )
    daily_medians = daily_groups.agg(
        parsed,
        percentile_approx(log_price, 0.5, 100).alias("typical_log_price"),
        percentile_approx("change", 0.5, 100).alias("typical_change"),
    )
    enriched = daily_groups.join(
        deduplicated,
        _with_stale_runs(_with_baselines(daily_medians, history), raw),
        "left",
    )

    volatility = greatest(
        coalesce("volatility", lit(_DEFAULT_VOLATILITY)), lit(_MIN_VOLATILITY)
    )
    time_scale = sqrt(1 + col("day") - col("last_day"))
    return enriched.select(
        *_QUOTE_COLUMNS,
        "copies",
        is_valid().alias("is_valid"),
        ((log_price - col("typical_log_price")) / volatility).alias("price_spike"),
        ((log_price - col("last_log_price")) / (volatility * time_scale)).alias(
            "price_drift"
        ),
        (log_cap - log_price - log_supply).alias("cap_mismatch"),
        ((log_supply - col("last_log_supply")) / time_scale).alias("supply_shift"),
        (col("log_volume") - log_cap).alias("turnover"),
        ((col("change") - col("typical_change")) / volatility).alias("change_spike"),
        _stale_duration_days().alias("frozen_price"),
    )


@dataclass(frozen=True)
class NormalQuotes(JsonPersistable):
    """Centre and spread of each signal, and the whitening matrix that decorrelates the standardised signals."""

    centres: list[float]
    spreads: list[float]
    whitening: list[list[float]]

    @classmethod
    def fit(cls, signals: DataFrame) -> "NormalQuotes":
        """Fit the model to the valid quotes in two aggregations, using percentiles for robustness to outliers."""
        valid = signals.filter("is_valid")
        quantiles = [
            q or [0.0, 0.0, 0.0]
            for q in valid.approxQuantile(list(SIGNALS), [0.05, 0.5, 0.95], 0.002)
        ]
        # Never treat stale prices as normal, however much of the feed they affect.
        quantiles[SIGNALS.index("frozen_price")] = [0.0, 0.0, 0.0]
        identity = np.eye(len(SIGNALS))
        base_model = cls(
            centres=[median for _, median, _ in quantiles],
            spreads=[
                max((high - low) / _NORMAL_SPAN, _MIN_SPREAD)
                for low, _, high in quantiles
            ],
            whitening=identity.tolist(),
        )

        inliers = base_model._standardise(valid).filter(
            greatest(*map(F.abs, SIGNALS)) <= _INLIER_LIMIT
        )
        mean_products = inliers.agg(
            *[avg(col(a) * col(b)) for a in SIGNALS for b in SIGNALS]
        ).first()
        moments = np.nan_to_num(np.array(mean_products, dtype=float)).reshape(
            identity.shape
        )
        np.fill_diagonal(moments, np.maximum(moments.diagonal(), 1.0) * 1.01)
        return replace(
            base_model, whitening=np.linalg.inv(np.linalg.cholesky(moments)).tolist()
        )

    def score(self, signals: DataFrame, threshold: float = 8.0) -> DataFrame:
        """Add each quote's Mahalanobis distance from the fitted centre as ``anomaly_score``.

        ``is_anomaly`` is true if the score exceeds ``threshold`` or the quote lacks a valid price or market cap.
        ``main_signal`` is then the signal with the largest absolute z-score, or 'unusable_values' for invalid quotes.
        """
        distance = sqrt(
            sum(self._component(weights) ** 2 for weights in self.whitening)
        )
        max_signal = greatest(
            *[
                struct(F.abs(name).alias("size"), lit(name).alias("name"))
                for name in SIGNALS
            ]
        )
        main_signal = when(~col("is_valid"), "unusable_values").when(
            col("anomaly_score") > threshold, max_signal["name"]
        )
        return (
            self._standardise(signals)
            .withColumn("anomaly_score", distance)
            .withColumns(
                {"is_anomaly": main_signal.isNotNull(), "main_signal": main_signal}
            )
            .drop("is_valid", *SIGNALS)
        )

    def _standardise(self, signals: DataFrame) -> DataFrame:
        signal_stats = zip(SIGNALS, self.centres, self.spreads, strict=True)
        return signals.withColumns(
            {
                name: coalesce((col(name) - centre) / spread, lit(0.0))
                for name, centre, spread in signal_stats
            }
        )

    @staticmethod
    def _component(weights: list[float]) -> Column:
        return sum(
            weight * col(name)
            for name, weight in zip(SIGNALS, weights, strict=True)
            if weight
        )
