"""Words, word hashes and shingles of whole texts, computed in NumPy over batches.

Words are runs of anything but ASCII white space, which is what ``bytes.split`` yields on
UTF-8; ``bytes.lower`` lower-cases A-Z and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered for up to ``most`` distinct words."""

    def __init__(self, most: int = 400_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def lower_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` words; a shorter text is one window, an empty one none."""
    count = len(hashes)
    if not count:
        return hashes
    size = min(size, count)
    total = hashes[: count - size + 1].copy()
    for k in range(1, size):
        total = total * GOLDEN + hashes[k : count - size + 1 + k]
    return mix(total + np.uint64(size))


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterable[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that texts made from them are handed on before more are made."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def pieces(items: list, most_chars: int = 4_000_000) -> Iterable[list]:
    """Split a batch of (key, text, ...) rows so that each part holds a bounded amount of text."""
    part, chars = [], 0
    for item in items:
        part.append(item)
        chars += len(item[1] or "")
        if chars >= most_chars:
            yield part
            part, chars = [], 0
    if part:
        yield part
