"""Compute keys on shifted Hilbert curves over low-dimensional projections of vectors."""

from dataclasses import dataclass

import numpy as np

# Dimensions per curve and bits per dimension, giving a 60-bit key.
_DIMENSIONS = 10
_BITS = 6

# Grid width, in standard deviations of the highest-variance axis.
_SPAN = 8.0


@dataclass(frozen=True)
class Curves:
    """Projections and shifts that map vectors into the unit cube of each Hilbert curve.

    Hilbert curves preserve locality by distance, not by inner product. An extra coordinate
    therefore maps all vectors onto a sphere, where maximizing the inner product is equivalent to
    minimizing the distance (Neyshabur and Srebro, 2015).
    """

    radius: float
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, num_curves: int, seed: int
    ) -> "Curves":
        """Draw random projection axes biased towards the sample's highest-variance directions."""
        rng = np.random.default_rng(seed)
        unit_vectors = _project_to_unit_sphere(sample, radius)
        centred = unit_vectors - unit_vectors.mean(axis=0)
        shape = (num_curves, len(sample), min(_DIMENSIONS, unit_vectors.shape[1]))
        axes = np.linalg.qr(centred.T @ rng.normal(size=shape)).Q
        max_std = (centred @ axes).std(axis=1).max(axis=1).clip(min=1e-9)
        projections = axes / (_SPAN * max_std[:, None, None])
        jitter = rng.uniform(-0.5, 0.5, (num_curves, shape[2])) / _SPAN
        return cls(
            radius, projections, 0.5 + jitter - unit_vectors.mean(axis=0) @ projections
        )

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return one row of keys per curve. Queries are normalized, so only direction matters."""
        radius = np.where(is_query, np.linalg.norm(vectors, axis=1), self.radius)[
            :, None
        ]
        coords = (
            _project_to_unit_sphere(vectors, radius) @ self.projections
            + self.shifts[:, None]
        )
        cells = (coords * 2**_BITS).clip(0, 2**_BITS - 1).astype(np.uint8)
        return np.stack([hilbert_index(curve_cells, _BITS) for curve_cells in cells])


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each grid cell (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    # The interleaved bits form the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (axis >> level ^ index) & 1
    return index


def _project_to_unit_sphere(
    vectors: np.ndarray, radius: float | np.ndarray
) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt((1 - np.sum(scaled**2, axis=1)).clip(min=0))]
    )
