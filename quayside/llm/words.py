"""Words of many texts at once, as 64-bit hashes, and hashes of consecutive words.

A word is a run of anything but the space and the control characters 9 to 13. Nothing is folded:
words are equal only if all their bytes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_CHUNK = 1 << 20
_MASK = (1 << 64) - 1
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(20240611).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _range_hashes(values: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice, base: int) -> np.ndarray:
    """A polynomial hash of each range of ``values``, from differences of one running sum."""
    powers = np.full(len(values) + 1, base, np.uint64)
    inverse = np.full(len(values) + 1, pow(base, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * np.cumprod(powers)[:-1], out=sums[1:])
    return (sums[stops] - sums[starts]) * np.cumprod(inverse)[starts]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, in order, and how many words there are up to the end of each."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(~_SEPARATOR[data], prepend=False))
    starts, stops = edges[::2], edges[1::2]
    hashes = mix(_range_hashes(_BYTE[data], starts, stops, _BYTE_BASE) + (stops - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))


def window_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of the ``length`` words from each word on, as far as there are so many."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    values = mix(words + np.uint64(seed)) if seed else words
    base = (_WORD_BASE + 8 * seed) & _MASK
    return mix(_range_hashes(values, slice(None, len(words) - length + 1), slice(length, None), base))


def hashed_texts(texts: list[str | None]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Groups of consecutive texts of about a megabyte: UTF-8 bytes and what ``word_hashes`` returns.

    A null text counts as the empty one. A text is never cut, so a group may be as large as the longest.
    """
    waiting, size = [], 0
    for text in texts:
        waiting.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(waiting[-1])
        if size >= _CHUNK:
            yield waiting, *word_hashes(waiting)
            waiting, size = [], 0
    if waiting:
        yield waiting, *word_hashes(waiting)
