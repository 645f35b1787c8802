"""Four-byte windows of texts, the common unit of the byte-level language models."""

from __future__ import annotations

import numpy as np

from shoplake.llm.textblocks import LOWER, TextBlock

ORDER = 4


def byte_grams(block: TextBlock) -> np.ndarray:
    """For every byte of a block, the byte (lowest bits) with the three before it.

    ASCII letters are lower-cased.  Before the start of a text stand spaces.
    """
    data = LOWER[block.data]
    starts = block.offsets[:-1]
    starts = starts[starts < len(data)]
    codes = data.astype(np.uint32)
    before = data
    for shift in range(8, 8 * ORDER, 8):
        moved = np.empty_like(before)
        moved[1:] = before[:-1]
        moved[starts] = 0x20
        codes |= moved.astype(np.uint32) << np.uint32(shift)
        before = moved
    return codes


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (by row of a block) between successive offsets; 0 for empty rows."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]))
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(values, offsets[filled], axis=0, dtype=np.float64)
    return out


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether each is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted


def shorter(keys: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of grams that agree in their last ``order`` bytes."""
    cut = keys & np.uint32((1 << (8 * order)) - 1)
    out, inverse = np.unique(cut, return_inverse=True)
    return out, np.bincount(inverse, weights=counts, minlength=len(out))
