"""Binary quantization of unit vectors for unbiased inner product estimation.

Each vector is randomly rotated and reduced to its sign bits. Dividing the code by a stored
correction factor (the inner product of the code and its vector) gives an unbiased estimate of the
vector. The factor also determines the estimation error (Gao and Long, "RaBitQ", 2024).

Each vector is encoded under two independent rotations. One vector's first code and another's second
code have independent errors, so their product is also unbiased and needs neither original vector.
"""

import math
from typing import NamedTuple

import numpy as np

from rollmatch.in_task import register_pickle_by_value

register_pickle_by_value(__name__)

# Short vectors are zero-padded because the error shrinks with the square root of the code length.
MIN_CODE_BITS = 128


class Codes(NamedTuple):
    """Packed sign ``bits`` and correction ``factors``, indexed by vector and rotation."""

    bits: np.ndarray
    factors: np.ndarray

    def take(self, indices: np.ndarray) -> "Codes":
        return Codes(self.bits[indices], self.factors[indices])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length in float64, prescaling by a power of two to avoid overflow."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Quantizer:
    """Quantizer for vectors of a fixed dimension. Each task derives both rotations from the seed."""

    def __init__(self, dimension: int, seed: int) -> None:
        self.n_bits = max(MIN_CODE_BITS, 64 * math.ceil(dimension / 64))
        self._dimension = dimension
        samples = np.random.default_rng([seed, dimension]).normal(
            size=(2, self.n_bits, self.n_bits)
        )
        q, r = np.linalg.qr(samples)
        signs = np.sign(np.diagonal(r, axis1=1, axis2=2))
        self._rotations = (q * signs[:, None, :]).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> Codes:
        rotated = (unit_vectors @ self._rotations[:, : self._dimension]).swapaxes(0, 1)
        factors = np.abs(rotated).sum(2) / math.sqrt(self.n_bits)
        return Codes(np.packbits(rotated > 0, axis=2), factors.astype(np.float32))

    def _decode(self, codes: Codes, rotation_idx: int) -> np.ndarray:
        signs = (
            np.unpackbits(codes.bits[:, rotation_idx], axis=1).astype(np.float32) * 2
            - 1
        )
        scale = codes.factors[:, rotation_idx, None] * math.sqrt(self.n_bits)
        return (signs / scale) @ self._rotations[rotation_idx].T

    def estimates(self, left: Codes, right: Codes) -> np.ndarray:
        """Estimate the pairwise cosine similarities between the left and right vectors."""
        return self._decode(left, 0) @ self._decode(right, 1).T

    def standard_errors(self, left: Codes, right: Codes, cosine: float) -> np.ndarray:
        """Return the estimates' standard errors at a true ``cosine``; they shrink at higher ones."""
        left_var = left.factors[:, 0, None] ** -2 - 1
        right_var = right.factors[:, 1] ** -2 - 1
        variances = (left_var + right_var) * (1 - cosine**2) + left_var * right_var
        return np.sqrt(variances.clip(0) / (self.n_bits - 1))
