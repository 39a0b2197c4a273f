"""Binary quantization of unit vectors for unbiased cosine similarity estimation.

As in RaBitQ (Gao and Long, 2024), a code holds the signs of a randomly rotated vector, and its
correction factor is the inner product of those signs with the rotated vector. Inverting the
rotation and dividing by the factor yields the original vector plus an orthogonal error with a
uniformly random direction.

Each vector has two codes under independent rotations, one for each side of a pair. Their errors
are independent, so the codes alone give an unbiased estimate without shuffling the full vectors.
"""

import math
from functools import lru_cache

import numpy as np

# Lower-dimensional vectors are projected up to this size, which reduces estimation variance.
MIN_CODE_BITS = 256
WORD_BITS = 64
SIDES = ("left", "right")

# Tolerance for float32 rounding error.
_ROUNDING_TOLERANCE = 1e-4


def quantize(unit_vectors: np.ndarray, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes of unit vectors, as rows of 64-bit words, and their correction factors."""
    rotated = unit_vectors.astype(np.float32) @ _random_rotation_matrix(
        unit_vectors.shape[1], side
    )
    codes = np.packbits(rotated > 0, axis=1, bitorder="little").view("<i8")
    return codes, np.abs(rotated).sum(axis=1)


def reconstruct(
    codes: np.ndarray, factors: np.ndarray, dimensions: int, side: str
) -> np.ndarray:
    """Return unbiased estimates of the original unit vectors from their codes."""
    bits = np.unpackbits(codes.view(np.uint8), axis=1, bitorder="little")
    signs = 2 * bits.astype(np.float32) - 1
    return signs @ _random_rotation_matrix(dimensions, side).T / factors[:, None]


def may_reach_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float, deviations: float
) -> np.ndarray:
    """Flag reconstructed vector pairs whose upper confidence bound on cosine meets ``threshold``.

    The error is orthogonal to its unit vector, so its squared norm is that of the estimate minus 1.
    The variance is computed for a pair exactly at ``threshold``; it is lower for closer pairs.
    """
    squared_errors = [
        np.maximum(np.einsum("ij,ij->i", side, side) - 1, 0) for side in (left, right)
    ]
    scaled_variance = (1 - threshold**2) * np.add.outer(
        *squared_errors
    ) + np.multiply.outer(*squared_errors)
    std_dev = np.sqrt(scaled_variance / max(left.shape[1] - 1, 1))
    return left @ right.T + deviations * std_dev >= threshold - _ROUNDING_TOLERANCE


def build_band_masks(band_bits: int, threshold: float, miss_rate: float) -> np.ndarray:
    """Build enough LSH masks of ``band_bits`` bits for a pair at cosine ``threshold`` to collide.

    Each sign bit differs with probability angle / pi. The probability that such a pair collides in
    no band is at most ``miss_rate``, and it drops quickly for closer pairs.
    """
    flip_prob = math.acos(threshold) / math.pi
    distances = np.arange(MIN_CODE_BITS + 1)
    binomial_coeffs = np.array(
        [math.comb(MIN_CODE_BITS, distance) for distance in distances], float
    )
    distance_probs = (
        binomial_coeffs
        * flip_prob**distances
        * (1 - flip_prob) ** (MIN_CODE_BITS - distances)
    )
    band_miss_probs = 1 - (1 - distances / MIN_CODE_BITS) ** band_bits
    num_bands = 1
    while distance_probs @ band_miss_probs**num_bands > miss_rate:
        num_bands += 1
    bit_positions = np.random.default_rng(band_bits).integers(
        MIN_CODE_BITS, size=(num_bands, band_bits)
    )
    masks = np.zeros((num_bands, MIN_CODE_BITS), bool)
    np.put_along_axis(masks, bit_positions, True, axis=1)
    return np.packbits(masks, axis=1, bitorder="little").view("<i8")


@lru_cache(maxsize=8)
def _random_rotation_matrix(dimensions: int, side: str) -> np.ndarray:
    """Return uniformly random orthonormal rows, seeded so that every task gets the same matrix."""
    num_bits = max(MIN_CODE_BITS, math.ceil(dimensions / WORD_BITS) * WORD_BITS)
    rng = np.random.default_rng([dimensions, SIDES.index(side)])
    q, r = np.linalg.qr(rng.standard_normal((num_bits, dimensions)))
    return (q * np.sign(r.diagonal())).T.astype(np.float32)
