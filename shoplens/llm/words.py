"""Splitting text into words at the speed of byte operations.

Texts are handled as UTF-8 bytes: one table lookup per byte lower-cases A-Z and turns
separators into spaces, then ``bytes.split`` cuts the words.
"""

from __future__ import annotations

import numpy as np
import xxhash

UPPER = bytes(range(ord("A"), ord("Z") + 1))
# Lower-cases A-Z only. bytes.split() then cuts at space, tab, LF, VT, FF and CR.
LOWER = bytes.maketrans(UPPER, UPPER.lower())
# Also turns every ASCII byte that is not a letter or digit into a space.
ALPHANUMERIC = bytes(
    LOWER[b] if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256))


def split_words(text: str | None, table: bytes = LOWER) -> list[bytes]:
    """The words of ``text`` (none for null) after mapping its bytes through ``table``."""
    return text.encode("utf-8", "surrogatepass").translate(table).split() if text else []


class WordHashes(dict):
    """64-bit hash per word, remembered for up to ``limit`` words and then started anew."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))
