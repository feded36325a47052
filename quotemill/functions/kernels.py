"""The few steps that run as NumPy over Arrow batches, because no built-in function expresses them.

A *series* is one asset's daily changes as two arrays: ``positions`` in the snapshot calendar and ``changes``.
This module travels with the tasks, so executors need NumPy and PyArrow but not this package.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS_PER_BATCH = 1024


def _flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists end to end, and the length of each list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_dense_matrix(
    positions: pa.Array, changes: pa.Array, days: int, missing: float
) -> np.ndarray:
    """Series as a matrix with one row per asset and one column per date."""
    columns, lengths = _flatten(positions)
    matrix = np.full((len(lengths), days), missing)
    matrix[np.repeat(np.arange(len(lengths)), lengths), columns] = _flatten(changes)[0]
    return matrix


def centre_rows(matrix: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each row's known values less their mean, and zero elsewhere. A constant row becomes exactly zero."""
    lowest = np.where(known, matrix, np.inf).min(axis=1, keepdims=True)
    shifted = np.where(known, matrix - lowest, 0.0)
    mean = shifted.sum(axis=1, keepdims=True) / np.maximum(
        known.sum(axis=1, keepdims=True), 1
    )
    return np.where(known, shifted - mean, 0.0)


def exponential_moving_average(values: Column, weight: float) -> Column:
    """An array of doubles smoothed from its first value on, moving ``weight`` of the way to each new value."""

    @arrow_udf("array<double>")
    def smooth(lists: pa.Array) -> pa.Array:
        flat, lengths = _flatten(lists)
        averages = flat.copy()
        starts = np.cumsum(lengths) - lengths
        for step in range(1, lengths.max(initial=0)):
            at = starts[lengths > step] + step
            averages[at] = averages[at - 1] + weight * (flat[at] - averages[at - 1])
        return to_list_array(averages, lengths)

    return smooth(values)


def make_partial_gram_mapper(
    days: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over series: a task's part of XᵀX as ``position`` and ``products``; gaps count as zero."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((days, days))
        for batch in batches:
            matrix = to_dense_matrix(
                batch["positions"], batch["changes"], days, missing=0.0
            )
            gram += matrix.T @ matrix
        products = to_list_array(gram.ravel(), np.full(days, days))
        yield pa.record_batch(
            {"position": np.arange(days, dtype=np.int32), "products": products}
        )

    return accumulate


def pearson(
    left: np.ndarray, right: np.ndarray, wanted: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of each left row with each right row; NaN where a side is constant."""
    left_known = ~np.isnan(left)
    right_known = ~np.isnan(right)
    x = centre_rows(left, left_known)
    y = centre_rows(right, right_known).T
    in_x = left_known.astype(float)
    in_y = right_known.astype(float).T
    with np.errstate(divide="ignore", invalid="ignore"):
        common = in_x @ in_y
        sum_x = x @ in_y
        sum_y = in_x @ y
        square_x = (x * x) @ in_y
        square_y = in_x @ (y * y)
        spread_x = square_x - sum_x**2 / common
        spread_y = square_y - sum_y**2 / common
        correlation = (x @ y - sum_x * sum_y / common) / np.sqrt(spread_x * spread_y)

        # Where a side is nearly constant on the common days the sums cancel, so those pairs are centred anew.
        unsteady = (
            wanted
            & (common >= min_days)
            & ((spread_x < 1e-4 * square_x) | (spread_y < 1e-4 * square_y))
        )
        for row in np.flatnonzero(unsteady.any(axis=1)):
            both = left_known[row] & right_known[unsteady[row]]
            a, b = centre_rows(left[row], both), centre_rows(right[unsteady[row]], both)
            correlation[row, unsteady[row]] = (a * b).sum(axis=1) / np.sqrt(
                (a * a).sum(axis=1) * (b * b).sum(axis=1)
            )
    return common.astype(np.int64), np.clip(correlation, -1.0, 1.0)


def paired_correlations(one: Column, other: Column, days: int) -> Column:
    """The ``day_count`` that two series, given as structs, have in common, and their ``correlation`` over those days;
    it is null if either is constant there."""

    def correlate(ones: pa.Array, others: pa.Array) -> pa.Array:
        x, y = (
            to_dense_matrix(*side.flatten(), days, missing=np.nan)
            for side in (ones, others)
        )
        both = ~np.isnan(x + y)
        a, b = centre_rows(x, both), centre_rows(y, both)
        with np.errstate(divide="ignore", invalid="ignore"):
            correlation = np.clip(
                (a * b).sum(axis=1)
                / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)),
                -1.0,
                1.0,
            )
        measures = [pa.array(both.sum(axis=1)), pa.array(correlation, from_pandas=True)]
        return pa.StructArray.from_arrays(measures, ["day_count", "correlation"])

    @arrow_udf("day_count long, correlation double")
    def in_steps(ones: pa.Array, others: pa.Array) -> pa.Array:
        steps = [
            slice(start, start + _PAIRS_PER_BATCH)
            for start in range(0, max(len(ones), 1), _PAIRS_PER_BATCH)
        ]
        return pa.concat_arrays([correlate(ones[step], others[step]) for step in steps])

    # Marked so that a later filter on the result does not get a second evaluation of its own.
    return in_steps.asNondeterministic()(one, other)
