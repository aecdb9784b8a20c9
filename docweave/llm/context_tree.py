"""Context-tree weighting over bytes.

Each byte is eight binary decisions. A node stands for a context of up to
``depth`` earlier bytes and the bits already known of the next one, and counts
which bit followed. Krichevsky-Trofimov estimates of all depths are mixed, each
weighted by how well it describes the training text. A context that never
occurred in training says nothing: the mixture then ends at the deepest known one.

Contexts with the same last bytes are a tree of their own below the node of these
bytes. Such parts are fitted apart from each other: first from the deepest nodes
up, then, once the few nodes above them are known, from the top down.
"""

from __future__ import annotations

import numpy as np

#: Ends every text, and stands before its first byte.
END = 10


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x > 0."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    z = x + 6
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z ** 3) - shift


def normal_bytes(text: str | None) -> bytes:
    """Words in lower case (A-Z only), one space between them, and the end."""
    return b" ".join((text or "").encode().lower().split()) + bytes([END])


def contexts(data: bytes, depth: int) -> np.ndarray:
    """One code per byte: its ``depth`` predecessors, oldest first, then itself."""
    padded = np.frombuffer(bytes([END]) * depth + data, np.uint8)
    codes = np.zeros(len(data), np.uint64)
    for k in range(depth + 1):
        codes = (codes << np.uint64(8)) | padded[k:k + len(data)]
    return codes


def bit_nodes(codes: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Node of the given decision of each byte, and which way it goes."""
    last = codes & np.uint64(255)
    prefix = np.uint64(1 << bit) | (last >> np.uint64(8 - bit))
    return (codes & ~np.uint64(255)) | prefix, (last >> np.uint64(7 - bit)) & np.uint64(1)


def count_nodes(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deepest nodes of sorted distinct codes, and how often a 0 and a 1 followed."""
    found = []
    for bit in range(8):
        # sorted codes bring the uses of a node together, so each bit's counts are sums of runs
        keys, ways = bit_nodes(codes, bit)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
        both = [np.add.reduceat(counts * (ways == w), starts).astype(float) if len(starts) else np.zeros(0) for w in (0, 1)]
        found.append((keys[starts], *both))
    return tuple(map(np.concatenate, zip(*found)))


class Levels:
    """Nodes of neighbouring depths, fitted from the deepest up.

    ``below`` is the log probability of the training text under all that lies
    deeper than the given nodes, or None if nothing does. Nodes that are equal at
    the first of the ``depths`` are added up.
    """

    def __init__(self, keys: np.ndarray, zero: np.ndarray, one: np.ndarray, below: np.ndarray | None, depths: range):
        self.levels = []
        for depth in depths:
            nodes, place = np.unique(keys & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)
            zero, one = (np.bincount(place, n, len(nodes)) for n in (zero, one))
            own = log_gamma(zero + 0.5) + log_gamma(one + 0.5) - log_gamma(zero + one + 1) - np.log(np.pi)
            if below is None:
                mixed, share = own, np.ones(len(nodes))
            else:
                mixed = np.logaddexp(own, np.bincount(place, below, len(nodes))) - np.log(2)
                share = np.exp(own - np.log(2) - mixed)
            self.levels.append((nodes, place, (one + 0.5) / (zero + one + 1), share))
            keys, below = nodes, mixed
        self.top = keys, zero, one, below

    def spread(self, sure: np.ndarray, rest: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
        """Go down from the top nodes, for which the depths above have settled
        ``sure`` of the probability of a 1 and left the weight ``rest``.

        Returns each depth's nodes with the mixture if contexts were known to this
        depth only, and what is settled and left below the deepest nodes.
        """
        out = []
        for at in reversed(range(len(self.levels))):
            nodes, _, estimate, share = self.levels[at]
            if out:
                place = self.levels[at + 1][1]
                sure, rest = sure[place], rest[place]
            out.append((nodes, (sure + rest * estimate).astype(np.float32)))
            sure, rest = sure + rest * share * estimate, rest * (1 - share)
        return out, sure, rest


def log10_probabilities(codes: np.ndarray, levels: list) -> np.ndarray:
    """Of each code's last byte after its context; ``levels`` start with depth 0."""
    out = np.zeros(len(codes))
    for bit in range(8):
        keys, way = bit_nodes(codes, bit)
        one = np.full(len(codes), 0.5)
        for depth, (nodes, mixed) in enumerate(levels):
            if len(nodes):
                key = keys & np.uint64((1 << 8 * (depth + 1)) - 1)
                at = np.minimum(np.searchsorted(nodes, key), len(nodes) - 1)
                one = np.where(nodes[at] == key, mixed[at], one)
        out += np.log10(np.where(way == 1, one, 1 - one))
    return out
