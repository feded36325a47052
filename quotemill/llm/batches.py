"""Small conversions of the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def split_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what is made from them."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """One list per row of a matrix."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
