"""CRC-32 checksums of joined strings from the checksums of their parts."""

from __future__ import annotations

import functools
import zlib

import numpy as np

LONGEST = 64


@functools.cache
def _zero_bytes() -> np.ndarray:
    """What 0 to ``LONGEST`` zero bytes make of each byte of a checksum."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(0xEDB88320), one >> 1)
    steps = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(LONGEST):
        steps.append(one[steps[-1] & 255] ^ steps[-1] >> 8)
    return np.stack(steps).ravel()


def joined(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """Checksums of ``left + right`` strings; ``right_bytes`` is the length of the right ones."""
    table, out, rest = _zero_bytes(), left.astype(np.uint32), np.asarray(right_bytes, np.int64)
    while True:
        row = np.minimum(rest, LONGEST) * 1024
        moved = table[row + (out & 255)]
        for byte in (1, 2, 3):
            moved ^= table[row + (256 * byte) + (out >> 8 * byte & 255)]
        out, rest = moved, np.maximum(rest - LONGEST, 0)
        if not rest.any():
            return out ^ right


def of_distinct(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Checksum and length in bytes of each key, in insertion order."""
    crc = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    return crc, np.fromiter(map(len, words), np.int64, len(words))
