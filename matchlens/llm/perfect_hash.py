"""A minimal perfect hash over 128-bit keys, built level by level with numpy.

Each level is a bit array. A key that alone hits its bit is placed there; the
others go on to the next level. The number of set bits before a key's bit is
its index, so n keys get the indexes 0 to n - 1 in about three bits a key.
"""

from __future__ import annotations

import numpy as np

ROOM = 2  # bits for each key that reaches a level


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """keys: (n, 2) uint64. Their bits in a level."""
    x = keys[:, 0] + keys[:, 1] * np.uint64(2 * level + 1)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) % np.uint64(size)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """Levels (arrays of bits as bytes) for distinct keys of shape (n, 2)."""
    levels = []
    while len(keys):
        at = _positions(keys, len(levels), size := -(-ROOM * len(keys) // 8) * 8)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(np.packbits(alone))
        keys = keys[~alone[at.astype(np.int64)]]
    return levels


def lookup(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Index of each key; for keys that were not built in, -1 or any index."""
    out, left, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for n, bits in enumerate(levels):
        at = _positions(keys[left], n, len(bits) * 8).astype(np.int64)
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
        byte, shift = bits[at >> 3], (at & 7).astype(np.uint8)
        hit = (byte << shift & np.uint8(128)) != 0
        inside = np.bitwise_count(byte & ~(np.uint8(255) >> shift))
        out[left[hit]] = before + ranks[at[hit] >> 3] + inside[hit]
        left, before = left[~hit], before + int(ranks[-1])
    return out
