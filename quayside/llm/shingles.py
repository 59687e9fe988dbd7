"""Hashed word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
"""Words per shingle."""

_CHUNK = 1 << 18
_draw = np.random.default_rng(20240229)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = _draw.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]
_PLACE = _draw.integers(1 << 63, size=WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data`` and the number of words before each of the text ``ends``."""
    inside = ~_SEPARATOR[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    hashes = np.add.reduceat(_mix(_LETTER[data[inside]] + place.astype(np.uint64)) * powers[place], first)
    return _mix(hashes + lengths.astype(np.uint64)), np.searchsorted(starts, ends)


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    # A separator between texts keeps their words apart.
    ends = np.cumsum([len(text) + 1 for text in texts])
    words, stops = _word_hashes(np.frombuffer(b" ".join(texts) + b" ", np.uint8), ends)
    count = len(words) - WORDS + 1
    runs = sum((words[at : at + count] * _PLACE[at] for at in range(WORDS)), np.uint64(0)) if count > 0 else words
    runs = _mix(runs) if count > 0 else words
    start = 0
    for stop in stops.tolist():
        if stop - start >= WORDS:
            yield np.unique(runs[start : stop - WORDS + 1])
        elif stop > start:
            short = words[start:stop]
            yield _mix(np.array([(short * _PLACE[: len(short)]).sum() + np.uint64(len(short))], np.uint64))
        else:
            yield np.empty(0, np.uint64)
        start = stop


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Words are runs of anything but space and the control characters 9 to 13, with A-Z in lower
    case. A text of fewer than five words is one shingle; null and blank texts have none.
    """
    waiting, size = [], 0
    for text in texts:
        waiting.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(waiting[-1])
        if size >= _CHUNK:
            yield from _sets(waiting)
            waiting, size = [], 0
    if waiting:
        yield from _sets(waiting)
