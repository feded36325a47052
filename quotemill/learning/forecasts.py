"""Market-wide models that forecast the size of an asset's next daily move and the probability of a strong move."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    exp,
    lead,
    lit,
    log1p,
    when,
)

from quotemill.functions.labels import is_strong_move
from quotemill.learning.storage import JsonPersistable
from quotemill.operators.dates import asset_range_window, asset_window, latest_date
from quotemill.operators.versions import current_rows
from quotemill.schemas import SNAPSHOT_KEY

_MOVE_FEATURE_COLUMNS = ("move", "move_7d", "move_30d")

# Features are treated as collinear when their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel(JsonPersistable):
    """An intercept and one weight per feature column. The intercept is None if the model could not be fitted."""

    intercept: float | None
    weights: dict[str, float]

    def response(self) -> Column:
        """Return the linear predictor for :func:`build_move_features` rows, or null if the model was not fitted."""
        terms = (weight * col(name) for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept).cast("double"))


def build_move_features(history: DataFrame) -> DataFrame:
    """Build point-in-time move features and the ``next_change`` target per asset and date with a non-null change.

    A move is the absolute value of a change. ``next_change`` is the next calendar day's change, or null if there is
    none. This includes the latest date, whose rows are the input for the next-day forecast.
    """
    window = asset_window()
    move = col("move")
    change = col("change_24h")
    has_next_day = datediff(lead("load_date").over(window), "load_date") == 1
    return (
        current_rows(history, "change_24h")
        .filter(change.isNotNull())
        .withColumn("move", F.abs(change).cast("double"))
        .select(
            *SNAPSHOT_KEY,
            move,
            avg(move).over(asset_range_window(-2, 0)).alias("move_3d"),
            avg(move).over(asset_range_window(-6, 0)).alias("move_7d"),
            avg(move).over(asset_range_window(-29, 0)).alias("move_30d"),
            avg(move).over(window).alias("move_ever"),
            when(has_next_day, lead(change).over(window)).alias("next_change"),
        )
    )


def build_move_examples(history: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Return labelled feature rows, flagged ``held_out`` if the target date is in the last ``holdout_days`` days."""
    days_to_latest = datediff(latest_date(history), "load_date")
    labelled = build_move_features(history).filter(col("next_change").isNotNull())
    return labelled.withColumn("held_out", days_to_latest <= holdout_days)


def fit_move_size_model(training: DataFrame) -> LinearModel:
    """Fit an ordinary least squares regression of the next move on the current move and its 7- and 30-day means.

    The covariances are computed in one aggregation. If a feature is constant or collinear, the solution is not unique
    and an unfitted model is returned; Spark's own regression would silently pick one of the solutions.
    """
    columns = [*map(col, _MOVE_FEATURE_COLUMNS), F.abs("next_change").cast("double")]
    num_examples, means, covariances = training.agg(
        count("*"),
        array(*map(avg, columns)),
        array(
            *[
                array(*[covar_pop(feature, column) for column in columns])
                for feature in columns[:-1]
            ]
        ),
    ).first()
    if num_examples < len(columns):
        return LinearModel(None, {})

    means = np.array(means)
    covariances = np.array(covariances)
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    stddevs = np.sqrt(cov_xx.diagonal())
    has_constant_feature = (
        stddevs <= _COLLINEARITY_TOLERANCE * np.abs(means[:-1])
    ).any()
    if (
        has_constant_feature
        or np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        < _COLLINEARITY_TOLERANCE
    ):
        return LinearModel(None, {})
    weights = np.linalg.solve(cov_xx, cov_xy)
    return LinearModel(
        float(means[-1] - weights @ means[:-1]),
        dict(zip(_MOVE_FEATURE_COLUMNS, weights.tolist(), strict=True)),
    )


def _log_move_features() -> dict[str, Column]:
    return {
        f"log_{name}": log1p(name)
        for name in ("move", "move_3d", "move_7d", "move_30d", "move_ever")
    }


def fit_strong_move_model(training: DataFrame) -> LinearModel:
    """Fit a logistic regression that predicts a strong next move from log-transformed recent mean moves.

    If the training data does not contain both classes, return an intercept-only model of the smoothed base rate.
    """
    features = _log_move_features()
    labelled = training.withColumns(
        {**features, "label": is_strong_move(col("next_change")).cast("double")}
    )
    num_positive, num_negative = labelled.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if not num_positive or not num_negative:
        return LinearModel(math.log((num_positive + 1) / (num_negative + 1)), {})
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(
        regParam=1 / (num_positive + num_negative), tol=1e-5
    ).fit(assembled)
    return LinearModel(
        model.intercept,
        dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
    )


def with_strong_move_probability(features: DataFrame, model: LinearModel) -> DataFrame:
    """Add the ``probability`` of a strong next-day move to the output of :func:`build_move_features`."""
    probability = 1 / (1 + exp(-model.response()))
    return features.withColumns(_log_move_features()).select(
        *features.columns, probability.alias("probability")
    )
