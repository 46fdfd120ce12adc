"""Cells of the lattice E8, for hashing vectors."""

from __future__ import annotations

import numpy as np


def _nearest_even(x: np.ndarray, flip: int) -> np.ndarray:
    """Nearest integer points with an even sum; ``flip`` 1 gives the next candidate instead of the nearest."""
    rounded = np.rint(x)
    error = x - rounded
    order = np.argsort(-np.abs(error), axis=1)
    odd = (rounded.sum(axis=1) % 2).astype(bool)
    rows = np.arange(len(x))
    side = np.where(error >= 0, 1.0, -1.0)

    def step(points: np.ndarray, which: np.ndarray, place: int) -> None:
        at = order[which, place]
        points[which, at] += side[which, at]

    if flip == 0:
        step(rounded, rows[odd], 0)
    else:
        step(rounded, rows[odd], 1)
        step(rounded, rows[~odd], 0)
        step(rounded, rows[~odd], 1)
    return rounded


def nearest_cells(x: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` (1 to 4) nearest found points of E8 for each row of eight numbers, doubled to be whole.

    E8 is the integer points with an even sum, and the same points moved by one half. The
    nearest point is the nearer of the two kinds' nearest; the next ones are its neighbours.
    """
    found = np.stack(
        [_nearest_even(x, 0), _nearest_even(x - 0.5, 0) + 0.5, _nearest_even(x, 1), _nearest_even(x - 0.5, 1) + 0.5],
        axis=1,
    )
    order = np.argsort(((found - x[:, None]) ** 2).sum(axis=2), axis=1, kind="stable")[:, :n]
    return (2 * np.take_along_axis(found, order[:, :, None], axis=1)).astype(np.int64)
