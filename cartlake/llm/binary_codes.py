"""Balanced binary codes for vectors, using iterative quantisation (Gong and Lazebnik, 2011)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cartlake.llm.batches import parent_indices, local_indices

ROTATION_STEPS = 30

# Centring balances the bits but widens small angles, so the norm of the centre is capped.
MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as binary codes with ``bits`` bits for each of ``tables`` hash tables.

    ``radius`` is the maximum Hamming distance between the codes of similar vectors, set to five
    standard deviations above the mean.
    """

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    bits: int
    radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, bits: int, min_cosine: float, recall: float
    ) -> "Quantiser":
        """Fit on unit vectors, with enough tables to reach ``recall`` for pairs at ``min_cosine``.

        A bit differs between two vectors with probability angle / pi. Each rotation yields one bit
        per dimension; longer codes use several rotations, each learnt from a different seed.
        """
        centre = sample.mean(axis=0)
        centre *= MAX_CENTRE_NORM / max(np.linalg.norm(centre), MAX_CENTRE_NORM)
        centred = sample - centre
        half_chord = math.sqrt((1 - min_cosine) / 2)
        min_norm = np.linalg.norm(centred, axis=1).min()
        angle = 2 * math.atan2(
            half_chord, min_norm - 1 + math.sqrt((1 + min_cosine) / 2)
        )
        flip_prob = min(angle / math.pi, 0.5)
        tables = math.ceil(
            math.log1p(-recall) / math.log1p(-min((1 - flip_prob) ** bits, recall))
        )
        code_bits = tables * bits
        radius = math.ceil(
            code_bits * flip_prob
            + 5 * math.sqrt(code_bits * flip_prob * (1 - flip_prob))
        )
        seeds = range(math.ceil(code_bits / len(centre)))
        projection = np.hstack([learn_rotation(centred, seed) for seed in seeds])
        return cls(centre, projection[:, :code_bits], tables, bits, radius)

    def codes(self, vectors: pa.ListArray) -> np.ndarray:
        """Encode each vector as a row of bits."""
        return (
            normalize_vectors(vectors, len(self.centre)) - self.centre
        ) @ self.projection > 0

    def substrings(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket key in each hash table."""
        return codes.reshape(-1, self.tables, self.bits) @ (1 << np.arange(self.bits))


def learn_rotation(
    centred: np.ndarray, seed: int, steps: int = ROTATION_STEPS
) -> np.ndarray:
    """Learn a rotation that minimises the error of quantising the vectors to their signs.

    Alternates between assigning vectors to their nearest hypercube vertices and solving the
    orthogonal Procrustes problem for those vertices.
    """
    dimension = centred.shape[1]
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimension, dimension))
    )
    for _ in range(steps):
        # Regularise with the previous rotation to constrain directions the vectors do not span.
        u, _, vt = np.linalg.svd(
            centred.T @ np.sign(centred @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def normalize_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Return L2-normalised float64 rows, zero-padded or wrapped and summed to ``dimension``."""
    lengths = vectors.value_lengths().to_numpy()
    flat_indices = (
        parent_indices(lengths) * dimension + local_indices(lengths) % dimension
    )
    matrix = np.bincount(
        flat_indices, vectors.flatten().to_numpy(), len(vectors) * dimension
    )
    matrix = matrix.reshape(-1, dimension)
    # Scaling by a power of two is lossless and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)
