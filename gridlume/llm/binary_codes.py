"""Encode vectors as binary codes using iterative quantisation (ITQ; Gong and Lazebnik, 2011)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Centring balances the bits but widens angles between vectors near the centre. This cap limits the widening to 2x.
_MAX_CENTRE_NORM = 0.5


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding each row to ``dimension``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two (exact in floating point) to avoid overflow or underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector's direction as a binary code of ``n_tables`` substrings, one key per Hamming table."""

    centre: np.ndarray
    rotation: np.ndarray
    n_tables: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        threshold: float,
        miss_probability: float,
        key_bits: int,
        n_iterations: int,
        seed: int,
    ) -> "Quantiser":
        """Fit by alternately taking signs and solving for the rotation that best maps the centred sample onto them.

        The code length is chosen so that two vectors with cosine similarity ``threshold`` collide in at least one
        substring with probability of about ``1 - miss_probability``. If this needs more bits than there are
        dimensions, the rotation embeds the vectors in the higher-dimensional space, preserving all angles.
        """
        unit_vectors = _normalise_rows(sample)
        mean = unit_vectors.mean(axis=0)
        centre = mean * _MAX_CENTRE_NORM / max(np.linalg.norm(mean), _MAX_CENTRE_NORM)
        centred = unit_vectors - centre
        half_chord = (
            math.sqrt((1 - threshold) / 2) / np.linalg.norm(centred, axis=1).min()
        )
        if half_chord >= 0.5:
            raise ValueError(
                f"a cosine of {threshold} is too low to search these vectors by Hamming tables"
            )
        collision_probability = (1 - 2 * math.asin(half_chord) / math.pi) ** key_bits
        n_tables = math.ceil(
            math.log(miss_probability) / math.log1p(-collision_probability)
        )

        rotation = _nearest_rotation(
            np.random.default_rng(seed).standard_normal(
                (len(mean), n_tables * key_bits)
            )
        )
        for _ in range(n_iterations):
            rotation = _nearest_rotation(centred.T @ np.sign(centred @ rotation))
        return cls(centre, rotation, n_tables)

    @property
    def key_bytes(self) -> int:
        """Length in bytes of one code substring."""
        return math.ceil(self.rotation.shape[1] / self.n_tables / 8)

    def project(self, matrix: np.ndarray) -> np.ndarray:
        """Normalise, centre and rotate the vectors. The signs of the result are the code bits."""
        return (_normalise_rows(matrix) - self.centre) @ self.rotation

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of ``n_tables * key_bytes`` bytes."""
        bits = (self.project(matrix) > 0).reshape(len(matrix), self.n_tables, -1)
        return np.packbits(bits, axis=2).reshape(len(matrix), -1)
