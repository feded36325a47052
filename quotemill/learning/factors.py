"""Market factors: the leading uncentred principal components of the daily changes of all assets."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.functions.kernels import make_partial_gram_mapper
from quotemill.operators.dates import collect_distinct_dates
from quotemill.operators.series import change_series


def _compute_gram_matrix(series: DataFrame, num_days: int) -> np.ndarray:
    """Compute X^T X for the assets-by-dates change matrix X by summing per-partition Gram matrices."""
    partial_grams = series.mapInArrow(
        make_partial_gram_mapper(num_days), "position int, products array<double>"
    )
    gram_rows = partial_grams.groupBy("position").agg(
        Summarizer.sum(array_to_vector(col("products")))
    )
    gram = np.zeros((num_days, num_days))
    for position, products in gram_rows.collect():
        gram[position] = products.toArray()
    return gram


def compute_market_factors(history: DataFrame, num_factors: int = 3) -> DataFrame:
    """Return each factor's ``score`` per date and the share of the total sum of squared changes that it explains.

    The factors are the leading eigenvectors of X^T X, with missing values as zero and no centring. That matrix has
    one row and column per date, so the decomposition cost is independent of the number of assets. Each factor's sign
    is chosen so that its largest-magnitude score is positive.
    """
    dates = collect_distinct_dates(history)
    gram = _compute_gram_matrix(change_series(history, dates), len(dates))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.argsort(eigenvalues)[::-1][: num_factors if gram.any() else 0]
    scores = [
        vector * np.sign(vector[np.abs(vector).argmax()])
        for vector in eigenvectors.T[top_indices]
    ]
    result = {
        "factor": np.repeat(
            np.arange(1, len(top_indices) + 1, dtype=np.int32), len(dates)
        ),
        "load_date": pa.array(dates * len(top_indices), pa.date32()),
        "explained_share": np.repeat(
            eigenvalues[top_indices].clip(min=0) / gram.trace(), len(dates)
        ),
        "score": np.ravel(scores),
    }
    return history.sparkSession.createDataFrame(pa.table(result))
