"""Binary quantization of unit vectors for unbiased inner product estimates with error bounds.

Uses the estimator from Gao and Long, "RaBitQ" (SIGMOD 2024). Each vector is randomly rotated and stored
as its sign bits plus a correction factor: its inner product with the normalized sign vector. The inner
product of that sign vector with another rotated vector, divided by the factor, estimates cosine similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from keytally.llm.support.arrays import split_bytes, concat_bytes

CODE_FIELDS = "signs binary, factor float, sketch binary, step float"
# Low-dimensional vectors use extra rotations to reach this many sign bits, so bucket keys rarely share bits.
_MIN_SIGN_BITS = 512
_SKETCH_LEVELS = 126


@dataclass(frozen=True)
class Codes:
    """Quantized codes for a batch of vectors, one per row."""

    # Sign bits (0 or 1). Estimates use only the first rotation; bucket keys use all rotations.
    signs: np.ndarray
    factor: np.ndarray
    # The rotated vector quantized to one byte per component, with stochastic rounding to avoid bias.
    sketch: np.ndarray
    step: np.ndarray

    @classmethod
    def from_arrow(cls, codes: pa.StructArray) -> Codes:
        def read_matrix(name: str) -> np.ndarray:
            return concat_bytes(codes.field(name))[0].reshape(len(codes), -1)

        signs = np.unpackbits(read_matrix("signs"), axis=1)
        sketch = read_matrix("sketch").view(np.int8)
        return cls(
            signs,
            codes.field("factor").to_numpy(),
            sketch,
            codes.field("step").to_numpy(),
        )

    def to_arrow(self) -> dict[str, pa.Array]:
        """Convert the codes to Arrow arrays matching the ``CODE_FIELDS`` schema."""

        def to_binary_array(matrix: np.ndarray) -> pa.Array:
            return split_bytes(
                matrix.tobytes(), np.arange(len(matrix) + 1) * matrix.shape[1]
            )

        signs = to_binary_array(np.packbits(self.signs, axis=1))
        sketch = to_binary_array(self.sketch)
        return {
            "signs": signs,
            "factor": pa.array(self.factor),
            "sketch": sketch,
            "step": pa.array(self.step),
        }

    def estimate(self, other: Codes) -> np.ndarray:
        """Estimate pairwise cosine similarity between these vectors (rows) and those in ``other`` (columns)."""
        padded_dim = self.sketch.shape[1]
        scaled_signs = (self.signs[:, :padded_dim] * np.float32(2) - 1) / (
            math.sqrt(padded_dim) * self.factor[:, None]
        )
        return scaled_signs @ (other.sketch * other.step[:, None]).T

    def may_reach(self, other: Codes, cosine: float, deviations: float) -> np.ndarray:
        """Return a mask of pairs whose estimate is at least ``cosine`` minus ``deviations`` standard errors."""
        sign_variance = (
            (1 - cosine**2)
            * np.maximum(1 - self.factor**2, 0)
            / (self.sketch.shape[1] - 1)
        )
        rounding_variance = other.step.max() ** 2 / 4
        margin = deviations * np.sqrt(sign_variance + rounding_variance) / self.factor
        return self.estimate(other) >= (cosine - margin)[:, None]


@dataclass(frozen=True)
class Quantizer:
    """Encodes vectors with up to ``dimensions`` components as binary codes."""

    rotations: np.ndarray
    dither: np.ndarray

    @classmethod
    def random(cls, dimensions: int, seed: int) -> Quantizer:
        rng = np.random.default_rng(seed)
        padded_dim = 64 * math.ceil(dimensions / 64)
        rotations = []
        for _ in range(math.ceil(_MIN_SIGN_BITS / padded_dim)):
            q, r = np.linalg.qr(rng.standard_normal((padded_dim, padded_dim)))
            rotations.append(q * np.sign(np.diag(r)))
        return cls(
            np.hstack(rotations)[:dimensions].astype(np.float32),
            rng.random(padded_dim, np.float32),
        )

    @property
    def sign_count(self) -> int:
        return self.rotations.shape[1]

    def encode(self, unit_vectors: np.ndarray) -> Codes:
        """Encode a matrix of unit vectors, one per row."""
        rotated = (
            unit_vectors.astype(np.float32) @ self.rotations[: unit_vectors.shape[1]]
        )
        first_rotation = rotated[:, : len(self.dither)]
        factor = np.abs(first_rotation).sum(axis=1) / math.sqrt(len(self.dither))
        step = np.abs(first_rotation).max(axis=1) / _SKETCH_LEVELS
        sketch = np.floor(first_rotation / step[:, None] + self.dither).astype(np.int8)
        return Codes((rotated > 0).astype(np.uint8), factor, sketch, step)


def sample_key_positions(
    sign_count: int, key_bits: int, cosine: float, miss_rate: float, seed: int
) -> np.ndarray:
    """Sample the sign bit positions that form each LSH table's bucket key, one table per row.

    Uses the fewest tables such that two vectors with similarity ``cosine`` share no key with
    probability at most ``miss_rate``.
    """
    flip_prob = min(max(math.acos(cosine) / math.pi, 1e-9), 0.5)
    hamming_distances = np.arange(sign_count + 1)
    log_binom_coeffs = np.concatenate(
        [
            [0],
            np.cumsum(
                np.log((sign_count - hamming_distances[:-1]) / hamming_distances[1:])
            ),
        ]
    )
    distance_probs = np.exp(
        log_binom_coeffs
        + hamming_distances * math.log(flip_prob)
        + (sign_count - hamming_distances) * math.log1p(-flip_prob)
    )
    bit_indices = np.arange(key_bits)
    collision_probs = np.prod(
        np.maximum(sign_count - hamming_distances[:, None] - bit_indices, 0)
        / (sign_count - bit_indices),
        axis=1,
    )
    table_count = 1
    while distance_probs @ (1 - collision_probs) ** table_count > miss_rate:
        table_count += 1
    rng = np.random.default_rng([seed, key_bits])
    return np.array(
        [rng.choice(sign_count, key_bits, replace=False) for _ in range(table_count)]
    )


def bucket_keys(signs: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute the bucket key for each vector (rows) in each LSH table (columns)."""
    keys = np.zeros((len(signs), len(positions)), np.int64)
    for bit_positions in positions.T:
        keys = keys * 2 + signs[:, bit_positions]
    return keys
