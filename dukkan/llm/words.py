"""Words of a text and their 64-bit hashes, for code that runs inside tasks.

A word is a run of characters other than space and the ASCII controls 9 to 13.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words remembered by one task before it starts afresh.
REMEMBERED_WORDS = 100_000

_EMPTY = np.empty(0, np.uint64)


class WordHashes(dict):
    """Hashes of UTF-8 words, remembered because words repeat."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` consecutive words; empty for shorter texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return _EMPTY
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[i:i + n]
    return mixed(out)
