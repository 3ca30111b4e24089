"""Hilbert curve keys for random projections of unit vectors."""

from __future__ import annotations

import numpy as np

_KEY_BITS = 60
_MAX_AXIS_BITS = 20
_MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute each cell's Hilbert index with Skilling's transpose algorithm (AIP Conf. Proc. 707).

    Each row of ``cells`` holds coordinates below ``2 ** bits``, using at most 63 bits in total.
    """
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axes[0] ^= swap_mask | low_mask * is_bit_set
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it with a running XOR.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


class ShiftedCurves:
    """A set of Hilbert curves, each with its own random projection and shift.

    Nearby vectors separated by a coarse cell boundary on one curve are likely to stay close on
    another. ``sample`` is only used to centre and scale the axes so that cells fill evenly.
    """

    def __init__(
        self, sample: np.ndarray, n_curves: int, n_axes: int, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        n_axes = min(n_axes, dimensions, _KEY_BITS)
        self._bits = min(_KEY_BITS // n_axes, _MAX_AXIS_BITS)
        self._bases = np.linalg.qr(rng.normal(size=(n_curves, dimensions, n_axes))).Q
        self._shifts = rng.uniform(0, _MAX_SHIFT, (n_curves, 1, n_axes))
        projected = sample @ self._bases
        self._centres = projected.mean(axis=1, keepdims=True)
        self._spreads = np.maximum(projected.std(axis=1, keepdims=True), 1e-6)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, with one row per curve and one column per vector."""
        scaled = 0.5 + 0.5 * np.tanh(
            0.8 * (unit_vectors @ self._bases - self._centres) / self._spreads
        )
        cells = ((scaled + self._shifts) / (1 + _MAX_SHIFT) * (1 << self._bits)).astype(
            np.int64
        )
        return hilbert_keys(np.concatenate(cells), self._bits).reshape(len(cells), -1)
