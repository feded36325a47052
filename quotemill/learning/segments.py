"""Clustering of assets by trend, volatility and market cap."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from quotemill.operators.versions import current_rows
from quotemill.session import checkpointed

_FEATURE_COLUMNS = ("mean_change", "volatility", "log_market_cap")

# A standard deviation this small relative to the mean is rounding noise, so the feature is treated as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def build_behaviour_profiles(history: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute mean daily change, volatility and log mean market cap for assets with at least ``min_days`` of data."""
    change = col("change_24h")
    market_cap = col("market_cap")
    day_count = count("*")
    return (
        current_rows(history, "market_cap", "change_24h")
        .filter(change.isNotNull() & (market_cap > 0))
        .groupBy("asset_id")
        .agg(
            day_count.alias("days"),
            (F.sum(change).cast("double") / day_count).alias("mean_change"),
            when(F.min(change) < F.max(change), stddev_samp(change))
            .otherwise(0.0)
            .alias("volatility"),
            log(avg(market_cap.cast("double"))).alias("log_market_cap"),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )


def segment_assets(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``cluster_id`` to each profile using k-means on the standardised, non-constant features."""
    profiles = checkpointed(profiles)
    feature_stats = profiles.agg(
        *[struct(avg(name), stddev_pop(name)) for name in _FEATURE_COLUMNS]
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats, strict=True)
        if stddev and stddev > _CONSTANT_FEATURE_TOLERANCE * abs(mean)
    ]
    if not scaled_features:
        return profiles.withColumn("cluster_id", lit(0))
    assembled = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=40, tol=0.01, predictionCol="cluster_id"
    ).fit(assembled)
    return model.transform(assembled).drop("features")
