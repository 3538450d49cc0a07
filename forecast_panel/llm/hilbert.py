"""Order of points along a Hilbert curve, which keeps neighbours in space together."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid cell on the curve; ``cells`` has one row a point, each number of ``bits`` bits.

    Level by level, from the largest cubes to the smallest, every half that a point lies in says how the
    curve is turned inside it.  Turned numbers in reflected binary code, their bits interleaved, count the cells.
    """
    axes = [column.astype(np.uint64) for column in cells.T]
    for level in reversed(range(1, bits)):
        below = np.uint64((1 << level) - 1)
        for i, axis in enumerate(axes):
            upper = (axis >> np.uint64(level)) & np.uint64(1) == 1
            swap = np.where(upper, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.uint64)
    for level in range(1, bits):
        odd = (axes[-1] >> np.uint64(level)) & np.uint64(1) == 1
        turn ^= np.where(odd, np.uint64((1 << level) - 1), np.uint64(0))
    key = np.zeros(len(cells), np.uint64)
    for level in reversed(range(bits)):
        for axis in axes:
            key = (key << np.uint64(1)) | (((axis ^ turn) >> np.uint64(level)) & np.uint64(1))
    return key
