"""Hashes of any stretch of bytes of a text, all at once."""

from __future__ import annotations

import numpy as np

from docweave.llm.shingles import BYTE_VALUES, mix, powers


def byte_set(*values: int) -> np.ndarray:
    """A table that tells which byte values belong to a set."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


def word_spans(data: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every run of bytes that are not ``gaps``."""
    edges = np.flatnonzero(np.diff(~gaps[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def blocks(data: np.ndarray, gaps: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Cut ``data`` into blocks of about ``size`` bytes, never inside a word."""
    cuts, at = [], 0
    while at < len(data):
        end = min(len(data), at + size)
        while end < len(data) and not gaps[data[end]]:
            tail = np.flatnonzero(gaps[data[end:end + size]])
            end = end + int(tail[0]) if len(tail) else min(len(data), end + size)
        cuts.append((at, end))
        at = end
    return cuts


class SpanHashes:
    """64-bit hashes of stretches of one block: equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(1 << max(21, int(len(data)).bit_length()))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
