"""Compute sort keys for unit vectors using shifted Hilbert curves over random projections."""

from dataclasses import dataclass

import numpy as np

# Each key uses AXES * BITS = 60 bits.
AXES = 15
BITS = 4

# Maximum shift of a curve's grid along an axis, as a fraction of the data range.
_MAX_SHIFT = 1 / 3


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell. The first dimension of `cells` indexes the axes.

    This is a vectorised version of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    cells = cells.copy()
    for bit in range(bits - 1, 0, -1):
        low_bits_mask = (1 << bit) - 1
        for axis in range(len(cells)):
            invert_mask = (cells[axis] >> bit & 1) * low_bits_mask
            swap_mask = (cells[0] ^ cells[axis]) & (low_bits_mask ^ invert_mask)
            cells[0] ^= invert_mask | swap_mask
            cells[axis] ^= swap_mask
    keys = np.zeros(cells.shape[1:], np.int64)
    for bit in range(bits - 1, -1, -1):
        for coordinate in cells:
            keys <<= 1
            keys |= coordinate >> bit & 1
    # The interleaved bits form a Gray code; decode it to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each with its own projection and grid shift. Array shapes end in (axis, curve)."""

    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> "Curves":
        """Generate random projections and shifts, and fit each axis's mean and scale on a sample of unit vectors."""
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        orthonormal_bases = np.linalg.qr(
            rng.standard_normal((num_curves, dimensions, min(AXES, dimensions)))
        ).Q
        directions = orthonormal_bases.transpose(1, 2, 0)
        projected = np.tensordot(sample, directions, 1)
        shifts = rng.uniform(0, _MAX_SHIFT, directions.shape[1:])
        return cls(
            directions, projected.mean(axis=0), projected.std(axis=0) + 1e-9, shifts
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return Hilbert keys with one row per unit vector and one column per curve."""
        standardised = (
            np.tensordot(unit_vectors, self.directions, 1) - self.centres
        ) / self.spreads
        # Approximate the normal CDF so that points are distributed evenly across each axis's cells.
        quantiles = (1 + np.tanh(0.85 * standardised)) / 2
        cells = ((quantiles + self.shifts) / (1 + _MAX_SHIFT) * 2**BITS).astype(
            np.uint8
        )
        return hilbert_keys(cells.transpose(1, 0, 2), BITS)
