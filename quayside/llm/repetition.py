"""Stretches of a text that repeat themselves, such as a sentence said five times in a row.

A run is a stretch of words with a smallest period: words that many places apart are equal. Runs are
found by an online dynamic program over diagonals. A diagonal is a lag, the distance between two
places. Each word, together with the words after it, looks up its earlier occurrences; each of them
lengthens the match on its lag by one word. A lag that a word doesn't lengthen has ended, and its run
is reported at once if it is long enough.

Two things keep the program near linear without losing a run:

* A run of period q repeats at least q words. Lags are therefore taken in ranges that double, and an
  occurrence counts only if as many words as the shortest lag of the range are equal there.
* Two places inside one run of a smaller period need no look, because that run already explains them.
  A word repeated a million times is one run of period 1 and costs no more than other text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import hashed_texts, mix, window_hashes

LEAST_WORDS = 12
"""Fewest words of a run, which must also hold its period twice."""
_FIRST_LAGS, _FIRST_LENGTH = range(1, 8), 6
_RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _diagonals(words: np.ndarray, lags: range, length: int, found: dict[tuple[int, int], int]) -> bool:
    """Add the runs with a period in ``lags`` to ``found``; False if no ``length`` words occur twice."""
    windows = window_hashes(words, length)
    distinct, first, group = np.unique(windows, return_index=True, return_inverse=True)
    if len(distinct) == len(windows):
        return False
    # Only occurrences before this place matter: the window's own, or the start of a run around it.
    before = np.arange(len(windows))
    for start, stop in found:
        inside = before[start : max(start, stop - length + 1)]
        np.minimum(inside, start, out=inside)
    before = np.minimum(before, np.arange(len(windows)) - lags.start + 1)
    places = np.argsort(group, kind="stable").tolist()
    ends = np.concatenate([[0], np.cumsum(np.bincount(group))]).tolist()

    active: dict[int, int] = {}
    previous = -1

    def end(diagonals: dict[int, int]) -> None:
        for lag, matched in diagonals.items():
            if matched + lag >= max(LEAST_WORDS, 2 * lag):
                span = (previous + length - matched - lag, previous + length)
                found[span] = min(lag, found.get(span, lag))

    for place in np.flatnonzero(first[group] < before).tolist():
        if place != previous + 1:
            end(active)
            active = {}
        same = group[place]
        low, high = ends[same], ends[same + 1]
        low = bisect_left(places, place - lags.stop + 1, low, high)
        earlier = places[low : bisect_left(places, before[place], low, high)]
        matches = {place - other: active.pop(place - other, length - 1) + 1 for other in earlier}
        end(active)
        active, previous = matches, place
    end(active)
    return True


def word_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a text's hashed words, by start, then period."""
    found: dict[tuple[int, int], int] = {}
    lags, length = _FIRST_LAGS, _FIRST_LENGTH
    while 2 * lags.start <= len(words) and _diagonals(words, lags, length, found):
        lags, length = range(lags.stop, 2 * lags.stop), lags.stop
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def _may_repeat(words: np.ndarray, stops: np.ndarray) -> set[int]:
    """Numbers of the texts in which some words, as many as any run repeats, occur twice."""
    text = np.repeat(np.arange(len(stops)), np.diff(stops, prepend=0))
    windows = window_hashes(words, _FIRST_LENGTH)
    text, last = text[: len(windows)], text[_FIRST_LENGTH - 1 :]
    keys = mix(windows + text.astype(np.uint64))[text == last]
    order = np.argsort(keys)
    again = keys[order[1:]] == keys[order[:-1]]
    return set(text[text == last][order[1:][again]].tolist())


def _collapse(texts: list[str | None]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    for group, words, stops in hashed_texts(texts):
        repeating, start = _may_repeat(words, stops), 0
        for number, (text, stop) in enumerate(zip(group, stops.tolist(), strict=True)):
            runs = word_runs(words[start:stop]) if number in repeating else []
            kept = text.split()
            if runs:
                keep = np.ones(len(kept), bool)
                for first, length, period in runs:
                    keep[first + period : first + length] = False
                kept = [kept[place] for place in np.flatnonzero(keep).tolist()]
            yield runs, b" ".join(kept).decode("utf-8", "surrogatepass")
            start = stop


def collapse_repetition(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document, one row per input row.

    ``runs`` lists every run by start (a word number from 0), then period. ``collapsed`` holds the
    words joined by single spaces, without those that a run only repeats: of each run the first
    period stays. Whole texts are read row by row, without a shuffle. Null, empty and blank texts have
    no runs and an empty ``collapsed``. Repeated rows and null ids stay; other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for found, text in _collapse(batch["text"].to_pylist()):
                runs.append(found)
                texts.append(text)
            table = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
            fields = pa.StructArray.from_arrays([pa.array(column) for column in table.T], ["start", "length", "period"])
            offsets = np.concatenate([[0], np.cumsum([len(found) for found in runs])]).astype(np.int32)
            columns = [batch["doc_id"], pa.ListArray.from_arrays(offsets, fields), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        collapse, f"doc_id {kind}, runs {_RUNS_TYPE}, collapsed string"
    )


def repetition_report(documents: DataFrame) -> DataFrame:
    """Count and digest the runs of every document, with its longest run and a digest of what is left."""
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    # The longest run; of equally long ones the first, then the one of smaller period.
    ranked = F.transform("runs", lambda run: F.struct((-run["length"]).alias("order"), run["start"].alias("start"), run["period"].alias("period")))
    rows = collapse_repetition(documents).select("*", F.array_min(ranked).alias("top"))
    length, period = -F.col("top.order"), F.col("top.period")
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
