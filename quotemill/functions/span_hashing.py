"""Locality-sensitive hashing of daily series with gaps and outliers (random hyperplanes: Charikar, 2002).

Assets list and delist, so the calendar is split into overlapping spans that are hashed independently. An asset is
indexed (``resides``) in one bucket per span and band. It probes (``asks``) the shortest spans in which it has enough
observations. Missing values count as zero and reduce a pair's similarity, so sparser assets probe more bands and match
on fewer bits of the bucket key. This depends only on the asset's own coverage, so no other asset affects whether a
pair is found.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from quotemill.functions.kernels import (
    to_list_array,
    centre_rows,
    to_dense_matrix,
    pearson,
)
from quotemill.operators.tiles import get_tile_pairs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SKETCH_SCHEMA = "asset_id string, span long, signature binary, keys array<long>, asked_bands long, ignored_bits long"

_ASSETS_PER_BUCKET = 64
_MISS_RATE_PER_SPAN = 0.05
_SERIES_PER_BATCH = 1024
_MISSING_SENTINEL = -128
_MIN_COMMON_DAYS = 5


def _winsorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Centre each row on its median and clip it to twice the 80th percentile of its absolute deviations."""

    def row_quantile(values: np.ndarray, q: float) -> np.ndarray:
        index = q * ((~np.isnan(values)).sum(axis=1, keepdims=True) - 1)
        return np.take_along_axis(np.sort(values, axis=1), index.astype(int), axis=1)

    deviations = matrix - row_quantile(matrix, 0.5)
    limit = 2 * row_quantile(np.abs(deviations), 0.8)
    return np.clip(deviations, -limit, limit)


def _iter_hash_inputs(matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows to hash and their centred values: all varying rows clipped, so that a spike on a day that the partner
    lacks does not decide, and spiky rows also as they are, as a common spike may be what correlates a pair.
    """
    observed = ~np.isnan(matrix)
    unclipped = centre_rows(matrix, observed)
    clipped = centre_rows(_winsorize_rows(matrix), observed)
    norm_products = np.linalg.norm(unclipped, axis=1) * np.linalg.norm(clipped, axis=1)
    has_outliers = unclipped.any(axis=1) & (
        (unclipped * clipped).sum(axis=1) <= 0.9 * norm_products
    )
    for vectors, row_mask in (
        (clipped, clipped.any(axis=1)),
        (unclipped, has_outliers),
    ):
        if row_mask.any():
            yield np.flatnonzero(row_mask), vectors[row_mask]


@dataclass(frozen=True)
class SpanLSH:
    """LSH search over ``assets`` series and ``days`` dates for pairs whose correlation reaches ``threshold`` on at
    least ``min_days`` overlapping days."""

    assets: int
    days: int
    min_days: int
    threshold: float
    seed: int

    @property
    def bits(self) -> int:
        """Number of bits per bucket key. It grows with the asset count, and more bands are used to maintain recall."""
        return math.ceil(math.log2(max(2.0, self.assets / _ASSETS_PER_BUCKET)))

    @property
    def bands(self) -> int:
        return 3 * self._bands_needed(1.0, self.bits)

    @property
    def _enough(self) -> int:
        return max(_MIN_COMMON_DAYS, self.min_days // 3)

    def spans(self) -> list[range]:
        """Return half-overlapping spans of doubling lengths, a strided span for slow trends, then the full calendar.

        Any ``min_days`` consecutive dates contain one of the shortest spans.
        """
        spans, step = [], self._enough
        while 2 * step < self.days:
            starts = {
                min(start, self.days - 2 * step)
                for start in range(0, self.days - step, step)
            }
            spans += [range(start, start + 2 * step) for start in sorted(starts)]
            step *= 2
        return [
            *spans,
            range(0, self.days, max(1, math.ceil(self.days / (2 * self._enough)))),
            range(self.days),
        ]

    def _bands_needed(self, coverage: float, bits: int) -> int:
        """Return the number of bands needed to find a pair at the threshold with equal coverage but disjoint gaps."""
        collision_prob = (
            1 - math.acos(0.98 * self.threshold * coverage) / math.pi
        ) ** bits
        return (
            math.ceil(math.log(_MISS_RATE_PER_SPAN) / math.log1p(-collision_prob))
            if bits
            else 1
        )

    def _asking(self, coverage: float) -> tuple[int, int]:
        """Return the number of bands to probe and key bits to ignore that require the fewest bucket lookups."""
        plans = [
            (self._bands_needed(coverage, self.bits - ignored), ignored)
            for ignored in range(self.bits + 1)
        ]
        return min(
            (plan for plan in plans if plan[0] <= self.bands),
            key=lambda plan: plan[0] << plan[1],
        )

    def _sketch(self, series: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        matrix = to_dense_matrix(
            series["positions"], series["changes"], self.days, missing=np.nan
        )
        spans = self.spans()
        observed = ~np.isnan(matrix)
        has_probed = np.zeros(len(matrix), dtype=bool)
        is_listed = (
            np.maximum.accumulate(observed, axis=1)
            & np.maximum.accumulate(observed[:, ::-1], axis=1)[:, ::-1]
        )
        for span_id, span in enumerate(spans):
            day_counts = observed[:, span].sum(axis=1)
            is_shortest_span = (len(span) <= 2 * self._enough) | (
                day_counts < 2 * self._enough
            )
            is_probe = (
                (day_counts >= self._enough)
                & is_shortest_span
                & (is_listed[:, span].mean(axis=1) >= 0.75)
            )
            is_probe |= ~has_probed & (span_id == len(spans) - 1)
            planes = np.random.default_rng([self.seed, span_id]).standard_normal(
                (len(span), self.bands * self.bits)
            )
            for rows, vectors in _iter_hash_inputs(matrix[:, span]):
                has_probed[rows] |= is_probe[rows]
                counts, inverse = np.unique(day_counts[rows], return_inverse=True)
                plans = (
                    np.array([self._asking(count / len(span)) for count in counts])[
                        inverse
                    ]
                    * is_probe[rows, None]
                )
                keys = (vectors @ planes > 0).reshape(
                    len(rows), self.bands, self.bits
                ) @ (1 << np.arange(self.bits))
                quantized = np.rint(
                    127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
                )
                signatures = np.where(
                    observed[rows][:, span], quantized, _MISSING_SENTINEL
                ).astype(np.int8)
                yield pa.record_batch(
                    {
                        "asset_id": series["asset_id"].take(rows),
                        "span": np.full(len(rows), span_id),
                        "signature": [signature.tobytes() for signature in signatures],
                        "keys": to_list_array(
                            keys.ravel(), np.full(len(rows), self.bands)
                        ),
                        "asked_bands": plans[:, 0],
                        "ignored_bits": plans[:, 1],
                    }
                )

    def sketches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert batches of series to ``SKETCH_SCHEMA`` batches, for use with ``mapInArrow``.

        A signature holds one span's values, quantized to one byte each.
        """
        for batch in batches:
            for start in range(0, len(batch), _SERIES_PER_BATCH):
                yield from self._sketch(batch.slice(start, _SERIES_PER_BATCH))

    def screen(self, tile: pa.RecordBatch) -> pa.RecordBatch | None:
        """Return candidate pairs of a probing and an indexed asset whose signatures correlate enough to verify.

        A span only samples a pair's days, so the threshold is lowered by 2.5 standard errors in Fisher z-space.
        """
        left, right, pair_mask = get_tile_pairs(tile)
        is_probe, is_indexed = (
            tile[name].to_numpy(zero_copy_only=False) for name in ("asks", "resides")
        )
        pair_mask &= (is_probe[left, None] & is_indexed[right]) | (
            is_indexed[left, None] & is_probe[right]
        )
        if not pair_mask.any():
            return None
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.int8
        ).reshape(len(tile), -1)
        matrix = np.where(signatures == _MISSING_SENTINEL, np.nan, signatures)
        overlap, correlation = pearson(
            matrix[left], matrix[right], pair_mask, _MIN_COMMON_DAYS
        )
        cutoff = np.tanh(
            math.atanh(min(self.threshold, 0.99))
            - 2.5 / np.sqrt(np.maximum(overlap, 15) - 3)
        )
        rows, cols = np.nonzero(
            pair_mask
            & (overlap >= min(_MIN_COMMON_DAYS, self.min_days))
            & (correlation >= cutoff)
        )
        asset_ids = tile["asset_id"]
        return pa.record_batch(
            {"one": asset_ids.take(left[rows]), "other": asset_ids.take(right[cols])}
        )
