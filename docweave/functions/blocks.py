"""Small blocks of a batch, for Python steps whose results take more memory than their input."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

# Characters or bytes of input that a step works on at once.
BLOCK_SIZE = 2 * 1024 * 1024


def small_blocks[T: (pd.DataFrame, pd.Series)](rows: T, values: Sequence) -> Iterator[T]:
    """Consecutive rows whose texts or bytes in ``values`` have about ``BLOCK_SIZE`` together."""
    sizes = np.array([len(v) if isinstance(v, (str, bytes, bytearray)) else 0 for v in values], dtype=np.int64)
    block = np.cumsum(sizes) // BLOCK_SIZE
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(rows)]
    for start, end in zip(cuts, cuts[1:]):
        yield rows.iloc[start:end]
