"""Static binary fuse filters over 64-bit keys, built and probed with numpy."""

from __future__ import annotations

import math

import numpy as np


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Scatter the keys over 64 bits (the finalizer of MurmurHash3)."""
    x = keys.astype(np.uint64) + np.uint64(int(seed) * 0x9E3779B97F4A7C15 % (1 << 64))
    for _ in range(2):
        x ^= x >> np.uint64(33)
        x *= np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


def _slots(mixed: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots for each key, in three consecutive segments of the table."""
    first = (((mixed >> np.uint64(32)) * np.uint64(int(segment) * int(segments))) >> np.uint64(32)).astype(np.int64)
    low = mixed.astype(np.int64)
    return np.stack([first, (first + segment) ^ ((low >> 18) & (segment - 1)), (first + 2 * segment) ^ (low & (segment - 1))])


def _marks(mixed: np.ndarray) -> np.ndarray:
    return (mixed ^ (mixed >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """Filter of a set of keys: ``seed, segment, segments, table``, about 1.2 bytes a key.

    Keys that hold a slot alone are peeled off round by round.  If some
    remain, the next seed is tried.  The table is then filled in the
    opposite order, so that each key's three slots combine to its mark.
    """
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    segment = 1 << max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    segments = max(1, math.ceil(max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 3))) * n / segment))
    size = (segments + 2) * segment
    for seed in range(1000):
        mixed = _mixed(keys, seed)
        slots = _slots(mixed, segment, segments)
        count = np.bincount(slots.ravel(), minlength=size)
        held = np.zeros(size, dtype=np.int64)
        for row in slots:
            np.bitwise_xor.at(held, row, np.arange(n))
        rounds, left = [], n
        while len(alone := np.flatnonzero(count == 1)):
            peeled, at = np.unique(held[alone], return_index=True)
            rounds.append((peeled, alone[at]))
            left -= len(peeled)
            for row in slots[:, peeled]:
                np.subtract.at(count, row, 1)
                np.bitwise_xor.at(held, row, peeled)
        if not left:
            table, marks = np.zeros(size, dtype=np.uint8), _marks(mixed)
            for peeled, own in reversed(rounds):
                a, b, c = table[slots[:, peeled]]
                table[own] ^= marks[peeled] ^ a ^ b ^ c
            return seed, segment, segments, table.tobytes()
    raise RuntimeError("no seed separates the keys")


def may_contain(keys: np.ndarray, seed: int, segment: int, segments: int, table: bytes) -> np.ndarray:
    """True for every key of the set, and for about 1 in 256 others."""
    mixed = _mixed(keys, seed)
    a, b, c = np.frombuffer(table, dtype=np.uint8)[_slots(mixed, segment, segments)]
    return _marks(mixed) == a ^ b ^ c
