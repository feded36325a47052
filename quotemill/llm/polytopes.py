"""Multiprobe cross-polytope LSH for unit vectors (Andoni et al., "Practical and Optimal LSH for Angular
Distance", 2015).

Each hash function rotates a vector and returns the nearest signed axis. The random rotation is approximated by three
rounds of random sign flips and a fast Hadamard transform. The next-nearest axes determine the additional buckets to
probe. Sign bits from further rotations form a compact signature whose Hamming distance scales with the angle between
two vectors.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from quotemill.llm.vectors import unit_rows

_BITS_PER_HASH = 7
_MIN_BITS = 3
_VECTORS_PER_BUCKET = 128
_TRIAL_PAIRS = 2000
_SIGNATURE_BITS = 256


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column in O(n log n). Column length must be a power of two."""
    size = len(columns)
    result = columns / math.sqrt(len(columns))
    for level in range(size.bit_length() - 1):
        halves = result.reshape(size >> (level + 1), 2, -1)
        first, second = halves[:, 0], halves[:, 1]
        result = np.stack([first + second, first - second], axis=1)
    return result.reshape(columns.shape)


def _apply_random_rotation(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    for signs in rng.choice(np.float32([-1, 1]), (3, len(columns), 1)):
        columns = hadamard_transform(columns * signs)
    return columns


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the ``left`` and ``right`` signatures."""
    distances = np.zeros((len(left), len(right)), dtype=np.uint16)
    for left_words, right_words in zip(
        left.view(np.uint64).T, right.view(np.uint64).T, strict=True
    ):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the Hamming distance that a pair at cosine ``threshold`` exceeds with probability at most ``miss_rate``."""
    # Allow some tolerance even for parallel vectors, because rounding may flip the sign of a component near zero.
    p_flip = math.acos(min(threshold, 0.99)) / math.pi
    bits = _SIGNATURE_BITS
    pmf = [
        math.comb(bits, k) * p_flip**k * (1 - p_flip) ** (bits - k)
        for k in range(bits + 1)
    ]
    return next(k for k in range(bits + 1) if sum(pmf[k + 1 :]) <= miss_rate)


@dataclass(frozen=True)
class PolytopeHashing:
    """Cross-polytope LSH for ``width``-dimensional vectors, using ``tables`` independent tables of ``bits``-bit keys."""

    width: int
    bits: int
    tables: int
    seed: int

    @staticmethod
    def sized_for(
        width: int, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> "PolytopeHashing":
        """Choose the key size for ``num_vectors`` and enough tables to meet ``miss_rate`` for pairs at ``threshold``.
        The per-table collision probability depends only on a pair's angle, so it is estimated from random pairs.
        """
        bits = max(
            _MIN_BITS, math.ceil(math.log2(max(num_vectors, 1) / _VECTORS_PER_BUCKET))
        )
        hasher = PolytopeHashing(max(width, 2), bits, 1, seed)
        base, ortho = map(
            unit_rows,
            np.random.default_rng(seed).standard_normal(
                (2, _TRIAL_PAIRS, hasher.width)
            ),
        )
        ortho = unit_rows(ortho - base * (base * ortho).sum(axis=1, keepdims=True))
        a, b = (
            hasher.keys(side)[:, 0]
            for side in (base, threshold * base + math.sqrt(1 - threshold**2) * ortho)
        )
        recall = np.mean((a == b[:, :1]).any(axis=1) | (b == a[:, :1]).any(axis=1))
        # Subtract two standard errors, and cap the estimate so one bad rotation cannot miss all pairs in a direction.
        p_collision = np.clip(
            recall - 2 * math.sqrt(recall * (1 - recall) / _TRIAL_PAIRS),
            1 / _TRIAL_PAIRS,
            0.95,
        )
        return replace(
            hasher, tables=math.ceil(math.log(miss_rate) / math.log1p(-p_collision))
        )

    @property
    def probes(self) -> int:
        return 1 + 2 * math.ceil(self.bits / _BITS_PER_HASH)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys with shape (vectors, tables, probes).

        The first probe is the vector's primary bucket, and keys increase with the table index. Summation order never
        depends on the batch, so a vector's keys are the same wherever they are computed.
        """
        padded = self._padded(unit_vectors)
        return np.stack(
            [self._table_keys(padded, table) for table in range(self.tables)], axis=1
        )

    def signatures(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's signature as a row of 64-bit words, using rotations independent of the hash tables."""
        padded = self._padded(unit_vectors)
        rng = np.random.default_rng([self.seed, self.tables])
        rotated = np.vstack(
            [
                _apply_random_rotation(padded, rng)
                for _ in range(0, _SIGNATURE_BITS, len(padded))
            ]
        )
        return np.ascontiguousarray(
            np.packbits(rotated[:_SIGNATURE_BITS].T > 0, axis=1)
        ).view(np.int64)

    def _padded(self, unit_vectors: np.ndarray) -> np.ndarray:
        padded_width = 1 << max((self.width - 1).bit_length(), _BITS_PER_HASH - 1)
        padded = np.zeros((padded_width, len(unit_vectors)), dtype=np.float32)
        padded[: self.width] = unit_vectors.T
        return padded

    def _table_keys(self, padded: np.ndarray, table: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table])
        num_vectors = padded.shape[1]
        keys = np.full((num_vectors, 1), table, dtype=np.int64)
        costs = np.zeros((num_vectors, 1))
        for bit_offset in range(0, self.bits, _BITS_PER_HASH):
            bits = min(_BITS_PER_HASH, self.bits - bit_offset)
            projections = _apply_random_rotation(padded, rng)[: 1 << (bits - 1)].T
            scores = np.hstack([projections, -projections])
            vertices = np.argsort(-scores, axis=1, kind="stable")[:, : self.probes]
            top_scores = np.take_along_axis(scores, vertices, axis=1)
            costs = (
                costs[:, :, None] + (top_scores[:, :1] - top_scores)[:, None] ** 2
            ).reshape(num_vectors, -1)
            keys = ((keys[:, :, None] << bits) | vertices[:, None]).reshape(
                num_vectors, -1
            )
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best_probes, axis=1)
            costs = np.take_along_axis(costs, best_probes, axis=1)
        return keys
