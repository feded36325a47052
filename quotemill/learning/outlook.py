"""Forecasting jobs: periodic training on the full history and daily scoring of the latest date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.learning import forecasts
from quotemill.operators.dates import latest_date
from quotemill.schemas import SNAPSHOT_KEY
from quotemill.session import checkpointed


def train(history: DataFrame, model_dir: str) -> None:
    """Fit the move-size and strong-move models on all examples and save them to a new folder."""
    examples = checkpointed(forecasts.build_move_examples(history).drop("held_out"))
    forecasts.fit_move_size_model(examples).save(
        history.sparkSession, f"{model_dir}/move_size"
    )
    forecasts.fit_strong_move_model(examples).save(
        history.sparkSession, f"{model_dir}/strong_move"
    )


def forecast_next_day(history: DataFrame, model_dir: str) -> DataFrame:
    """Use the saved models to predict the next move's size and the probability of a strong move for each asset
    with a non-null change on the latest date."""
    move_size_model, strong_move_model = (
        forecasts.LinearModel.load(history.sparkSession, f"{model_dir}/{name}")
        for name in ("move_size", "strong_move")
    )
    latest_features = forecasts.build_move_features(history).filter(
        col("load_date") == latest_date(history)
    )
    return forecasts.with_strong_move_probability(
        latest_features, strong_move_model
    ).select(
        *SNAPSHOT_KEY,
        move_size_model.response().alias("forecast_move"),
        col("probability").alias("strong_move_probability"),
    )
