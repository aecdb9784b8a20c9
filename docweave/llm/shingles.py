"""Word-shingle sets of texts as sorted 64-bit hashes, and their sketches."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: White space: \x20 and \x09-\x0D.
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
#: Text is hashed in blocks of about so many bytes, cut between words.
BLOCK_BYTES = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)
ODD2 = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(32))) * ODD2
    x = (x ^ (x >> np.uint64(29))) * ODD
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * ODD)


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    base = int(ODD)
    up, down = np.full(n, ODD), np.full(n, np.uint64(pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def block_hashes(data: np.ndarray) -> np.ndarray:
    """One hash for each word of a block of bytes."""
    inside = ~SPACES[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.zeros(0, np.uint64)
    size = max(BLOCK_BYTES * 2, 1 << int(len(data)).bit_length())
    up, down = powers(size)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64)])
    starts, ends = edges[::2], edges[1::2]
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text`` in order, A-Z taken as a-z."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    parts, at = [], 0
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data) and not SPACES[data[end]]:
            end += 1
        parts.append(block_hashes(data[at:end]))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``width`` words; a shorter text is one run."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = mix(runs + words[k:k + len(runs)])
    return np.unique(runs)


def fast_sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """Similarity sketch of a non-empty set: two sets agree in a bin with
    probability equal to their Jaccard similarity.

    In round i each item falls into a random bin with a value that starts with
    i, and a bin keeps its least value. From round ``bins`` on, round i fills
    bin i - ``bins`` with certainty, so none stays empty. Rounds stop once all
    bins are full; later ones could not change a bin.
    """
    out = np.full(bins, np.iinfo(np.uint64).max)
    first, step = 0, int(1.3 * bins * np.log(bins) / len(items)) + 1
    while first < 2 * bins and out.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(first, min(2 * bins, first + step), dtype=np.uint64)[:, None]
        drawn = mix(items[None, :] + mix((rounds + np.uint64(1)) * ODD))
        bin_of = ((drawn >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        bin_of = np.where(rounds < bins, bin_of, rounds - np.uint64(bins) if first + step > bins else 0)
        values = (rounds << np.uint64(32)) | (drawn & np.uint64(0xFFFFFFFF))
        np.minimum.at(out, bin_of.ravel().astype(np.int64), values.ravel())
        first, step = first + step, max(1, step // 2)
    return out


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` bins."""
    bands = sketch.reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64) * ODD
    for k in range(rows):
        keys = mix(keys + bands[:, k])
    return keys
