"""Helpers to validate, deduplicate and sample embeddings, and to convert them to matrices inside a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit, struct

from quotemill.llm.lots import hash_to_uniform


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null and non-zero, and that all its elements are finite numbers."""
    all_finite = forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite & exists(vector_col, lambda x: x != 0), lit(False))


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``vec_id``, and keep the row that sorts first for each id."""
    value_struct = struct(*df.drop("vec_id").columns)
    valid_rows = df.filter(col("vec_id").isNotNull())
    return (
        valid_rows.groupBy("vec_id")
        .agg(F.min(value_struct).alias("row"))
        .select("vec_id", "row.*")
    )


def sample_vectors(
    df: DataFrame, n_rows: int, sample_size: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the ids and embeddings of about ``sample_size`` out of ``n_rows`` rows with distinct ids.

    The sample is deterministic regardless of partitioning.
    """
    sampled = df.filter(
        hash_to_uniform("vector sample", "vec_id") < sample_size / max(n_rows, 1)
    )
    table = sampled.select("vec_id", "embedding").toArrow().sort_by("vec_id")
    return table["vec_id"].to_numpy(), table["embedding"].combine_chunks()


def as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector. Shorter vectors are zero-padded."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == dim).all():
        return values.reshape(len(lengths), dim).astype(np.float64)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow for very large or small values."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
