"""Queries that fit and apply models on a dataset folder. Fitted models are saved in the cluster's shared folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotemill.functions.labels import is_strong_move
from quotemill.learning import anomalies, factors, forecasts, outlook, segments
from quotemill.schemas import SNAPSHOT_KEY
from quotemill.session import checkpointed, scratch_path
from quotemill.sources import dataset


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three market factors from the daily changes of all assets."""
    return factors.compute_market_factors(dataset.history(spark, data_dir))


def asset_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into five segments by trend, volatility and market cap."""
    return segments.segment_assets(
        segments.build_behaviour_profiles(dataset.history(spark, data_dir))
    )


def strong_move_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save the next-day strong-move classifier, then score the holdout set (the last two weeks)."""
    examples = checkpointed(
        forecasts.build_move_examples(dataset.history(spark, data_dir))
    )
    model = forecasts.fit_strong_move_model(examples.filter(~col("held_out")))
    model.save(spark, model_path or scratch_path(spark, "strong-move-model"))
    scored = forecasts.with_strong_move_probability(examples.filter("held_out"), model)
    return scored.select(
        *SNAPSHOT_KEY,
        is_strong_move(col("next_change")).alias("is_strong"),
        "probability"
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save the next-day move-size model, then forecast the holdout set (the last two weeks)."""
    examples = checkpointed(
        forecasts.build_move_examples(dataset.history(spark, data_dir))
    )
    model = forecasts.fit_move_size_model(examples.filter(~col("held_out")))
    model.save(spark, model_path or scratch_path(spark, "move-size-model"))
    return examples.filter("held_out").select(
        *SNAPSHOT_KEY,
        F.abs("next_change").alias("actual_move"),
        model.response().alias("forecast_move")
    )


def next_day_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the whole history, then forecast each current asset's move for the day after the latest date."""
    history = dataset.history(spark, data_dir)
    model_dir = scratch_path(spark, "outlook-models")
    outlook.train(history, model_dir)
    return outlook.forecast_next_day(history, model_dir)


def learned_quote_anomalies(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save the anomaly detection model, then score every raw quote."""
    signals = checkpointed(
        anomalies.compute_quote_signals(
            dataset.raw(spark, data_dir), dataset.history(spark, data_dir)
        )
    )
    model = anomalies.NormalQuotes.fit(signals)
    model.save(spark, model_path or scratch_path(spark, "normal-quotes-model"))
    return model.score(signals)
