"""Word shingle sets, min-max hash signatures, and exact intersection sizes.

Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) keeps both the minimum and the maximum of a set
under each permutation. Each matches between two sets with probability equal to their Jaccard similarity, so a signature
needs half as many permutations as MinHash. The two are slightly anti-correlated, which lowers the variance.
"""

import math
from dataclasses import dataclass

import numpy as np
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 2048


def _extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the next element of its sequence."""
    mixed = hashes * _ODD_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(29))) + next_values


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a UTF-8 text's ``size``-word shingles.

    If there are fewer than ``size`` words, they form a single shingle. Words are split on ASCII whitespace, and only
    A to Z are lowercased.
    """
    words = (text or b"").lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    num_shingles = max(1, len(words) - size + 1)
    shingles = word_hashes[:num_shingles]
    for start in range(1, min(size, len(words))):
        shingles = _extend_hashes(shingles, word_hashes[start : start + num_shingles])
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


@dataclass(frozen=True)
class MinMaxHashing:
    """Min-max LSH using 32-bit permutations ``x * multiplier + increment``, with signatures split into ``bands``."""

    multipliers: np.ndarray
    increments: np.ndarray
    bands: int

    @staticmethod
    def sized_for(threshold: float, miss_rate: float, seed: int) -> "MinMaxHashing":
        """Size bands for a collision probability of about 1/3 at ``threshold``, and use enough to meet ``miss_rate``."""
        similarity = min(threshold, 0.95)
        band_size = max(1, round(math.log(1 / 3) / math.log(similarity)))
        bands = 2 * math.ceil(
            math.log(miss_rate) / math.log1p(-(similarity**band_size)) / 2
        )
        coefficients = np.random.default_rng(seed).integers(
            0, 1 << 32, (2, bands * band_size // 2, 1), dtype=np.uint32
        )
        return MinMaxHashing(coefficients[0] | np.uint32(1), coefficients[1], bands)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return a non-empty set's signature: all minima, then all maxima, so that no band uses a permutation twice."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        minima = []
        maxima = []
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            permuted = self.multipliers * values[start : start + _SHINGLES_PER_STEP]
            permuted += self.increments
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.minimum.reduce(minima), np.maximum.reduce(maxima)])

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key for each signature and band."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for values in np.moveaxis(
            signatures.reshape(len(signatures), self.bands, -1), 2, 0
        ):
            keys = _extend_hashes(keys, values)
        return keys.view(np.int64)


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return exact pairwise intersection sizes of the sets indexed by ``left`` and ``right`` (not valid for self-pairs).

    Computed as a product of incidence matrices, in batches, over only the shingles that occur in more than one set.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    is_duplicate = np.concatenate(
        [[False], sorted_shingles[1:] == sorted_shingles[:-1], [False]]
    )
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    sizes = np.zeros((len(left), len(right)), dtype=np.int64)
    for first_column in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_STEP):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + _SHINGLES_PER_STEP]
        )
        incidence = np.zeros(
            (len(sets), columns[stop - 1] - first_column + 1), dtype=np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] - first_column] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes
