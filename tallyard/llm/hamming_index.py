"""Binary hash codes from learned rotations, and a multi-index hashing structure for one shard.

Each code is split into `m` substrings, with one hash table per substring. By the pigeonhole
principle, a code at Hamming distance less than `m * (r + 1)` from the query has at least one
substring within distance `r`. Probing every table up to distance `r` therefore finds all such codes.
"""

import math

import numpy as np

from tallyard.llm.arrays import lengths_to_offsets, concat_ranges

SUBSTRINGS, SUBSTRING_BITS = 12, 11
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS
_KEYS = np.arange(1 << SUBSTRING_BITS)
_FLIPS_BY_DISTANCE = [
    _KEYS[np.bitwise_count(_KEYS) == distance] for distance in range(SUBSTRING_BITS + 1)
]
_TABLE_OFFSETS = np.arange(SUBSTRINGS) << SUBSTRING_BITS
_ROTATION_STEPS = 30


def learn_projection(sample: np.ndarray, seed: int = 0) -> np.ndarray:
    """Learn a projection matrix with one column per code bit using iterative quantisation (ITQ).

    Each rotation is randomly initialised, then optimised to minimise the quantisation error on the
    normalised sample. Vectors with more dimensions than code bits are reduced to their top
    principal components.
    """
    unit_vectors = l2_normalize(sample)
    components = np.linalg.eigh(unit_vectors.T @ unit_vectors).eigenvectors[:, ::-1][
        :, :CODE_BITS
    ]
    projected = unit_vectors @ components
    num_components = components.shape[1]
    rng, rotations = np.random.default_rng(seed), []
    for _ in range(math.ceil(CODE_BITS / num_components)):
        rotation = np.linalg.qr(rng.normal(size=(num_components, num_components))).Q
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vt
        rotations.append(components @ rotation)
    return np.hstack(rotations)[:, :CODE_BITS]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm. Vectors must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def encode(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Encode each vector as a binary code, stored as a row of integer substrings."""
    bits = (vectors @ projection > 0).reshape(len(vectors), SUBSTRINGS, SUBSTRING_BITS)
    return (bits @ (1 << np.arange(SUBSTRING_BITS))).astype(np.int16)


def hamming_distances(codes: np.ndarray, query_code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each row of `codes` to `query_code`."""
    return sum(np.bitwise_count(codes.view(np.uint64) ^ query_code.view(np.uint64)).T)


def hamming_distance_stats(cosine: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """Return the Hamming distance's mean and standard deviation for a given cosine, assuming independent bits."""
    flip_probability = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return CODE_BITS * flip_probability, np.sqrt(
        CODE_BITS * flip_probability * (1 - flip_probability) + 1
    )


class MultiIndex:
    """An index of binary codes with one hash table per substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        keys = (codes + _TABLE_OFFSETS).ravel()
        self._members = (np.argsort(keys, kind="stable") // SUBSTRINGS).astype(np.int32)
        self._sizes = np.bincount(keys, minlength=SUBSTRINGS << SUBSTRING_BITS)
        self._starts = lengths_to_offsets(self._sizes)

    def ball_around(self, query_code: np.ndarray) -> "HammingBall":
        """Start an incremental radius search around `query_code`."""
        return HammingBall(self, self._codes, query_code)

    def probe(self, query_code: np.ndarray, distance: int) -> np.ndarray:
        """Return the indices of rows with a substring exactly `distance` bits from the query's, once per match."""
        keys = (
            (query_code + _TABLE_OFFSETS)[:, None] ^ _FLIPS_BY_DISTANCE[distance]
        ).ravel()
        return self._members[concat_ranges(self._starts[keys], self._sizes[keys])]


class HammingBall:
    """An incremental radius search for one query. Each bucket is probed at most once as the radius grows."""

    def __init__(
        self, index: MultiIndex, codes: np.ndarray, query_code: np.ndarray
    ) -> None:
        self._index = index
        self._codes = codes
        self._code = query_code
        self._is_met = np.zeros(len(codes), bool)
        self._next_distance = 0

    def within(self, radius: int) -> np.ndarray:
        """Return the indices of all rows at Hamming distance at most `radius` from the query."""
        while self._next_distance <= min(radius // SUBSTRINGS, SUBSTRING_BITS):
            self._is_met[self._index.probe(self._code, self._next_distance)] = True
            self._next_distance += 1
        candidates = np.flatnonzero(self._is_met)
        return candidates[
            hamming_distances(self._codes.take(candidates, axis=0), self._code)
            <= radius
        ]
