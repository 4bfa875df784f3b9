"""Words, word hashes and shingles of UTF-8 text, for use inside Python workers."""

from __future__ import annotations

import numpy as np

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
"""Translation table that lower-cases A-Z."""

WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)
"""Lower-cases A-Z and blanks every other ASCII character that is neither letter nor digit."""

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased; none for null."""
    return text.translate(WORD_BYTES).split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordIndex(dict):
    """Numbers distinct words in order of first sight and keeps a 64-bit hash of each."""

    def __init__(self):
        super().__init__()
        self._fresh: list[bytes] = []
        self._hashes = np.zeros(0, np.uint64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self._fresh.append(word)
        return number

    def codes(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.int32, len(tokens))

    def take_new(self) -> list[bytes]:
        """Words first seen since the last call."""
        new, self._fresh = self._fresh, []
        return new

    def hashes(self) -> np.ndarray:
        """The hash of every word, by number."""
        if self._fresh:
            import xxhash

            words = self.take_new()
            new = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            self._hashes = np.concatenate([self._hashes, new])
        return self._hashes


def shingles(tokens: list[bytes], index: WordIndex, size: int = 5) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` words, repeats included; fewer words make one shingle."""
    if not tokens:
        return np.zeros(0, np.uint64)
    codes = index.codes(tokens)
    h = index.hashes()[codes]
    width = min(size, len(h))
    out = h[: len(h) - width + 1].copy()
    for j in range(1, width):
        out = out * GOLDEN + h[j : len(h) - width + 1 + j]
    return mix(out)
