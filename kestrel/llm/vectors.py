"""Embedding columns as NumPy rows."""

from __future__ import annotations

import numpy as np
import pandas as pd


def usable(column: pd.Series, dimension: int | None = None) -> np.ndarray:
    """Which embeddings can be compared: present, finite, not all zero, of the dimension."""

    def good(value) -> bool:
        if value is None or not len(value) or dimension not in (None, len(value)):
            return False
        numbers = np.asarray(value, dtype=np.float64)  # a null component becomes NaN
        return bool(np.isfinite(numbers).all() and numbers.any())

    return np.fromiter(map(good, column), dtype=bool, count=len(column))


def packed(column: pd.Series) -> list[bytes]:
    """Each embedding as the bytes of its doubles."""
    return [np.asarray(v, dtype="<f8").tobytes() for v in column]


def unpacked(column: pd.Series) -> np.ndarray:
    """Rows of equally long packed embeddings."""
    return np.frombuffer(b"".join(column), dtype="<f8").reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by their largest part first, so nothing overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
