"""Removal of passages that occur more than once, in one document or in many.

A window of WINDOW consecutive words is repeated if the same words also start anywhere else. All words
of repeated windows go, the first occurrence included.

Hashing every window of every text would shuffle one row per word. Instead, only short windows, the
anchors, are hashed, and only at places whose number modulo PERIOD is in COVER. COVER is a difference
cover: every distance modulo PERIOD is the difference of two of its members. Two equal passages,
whatever their places, therefore have an anchor at the same distance from their starts.

Anchors that occur once can't be part of a repeated window. Those that occur again are extended to
both sides, as far as a window around them reaches. If that stretch occurs again too, all its windows
are repeated. Its windows are then compared with those of other stretches in one text only, the
first that holds the stretch. The rest of the windows around an anchor are compared one by one.

Words are compared by 64-bit hashes. Of a trillion different windows, about one in twenty million
would be taken for a repeated one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import broadcast_if_small, text_key
from quayside.llm.words import hashed_texts, window_hashes
from quayside.session import materialize, short_lived

WINDOW = 35
"""Words of a passage that must not occur twice."""
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
"""Places of anchors modulo PERIOD; their differences are all numbers modulo PERIOD."""
ANCHOR = WINDOW - PERIOD + 1
"""Words of an anchor: so few that one fits into a window at each of PERIOD consecutive places."""
REACH = PERIOD - 1
"""How many words before an anchor a window around it may start."""
_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_ROWS = 512


def _places(stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a group of texts, the number of its text and its place in it."""
    counts = np.diff(stops, prepend=0)
    text = np.repeat(np.arange(len(stops)), counts)
    return text, np.arange(len(text)) - np.repeat(stops - counts, counts)


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All anchors of the texts and the stretches around them, null where a text ends too soon."""
    for batch in batches:
        keys, done = batch["text_key"].to_numpy(), 0
        for group, words, stops in hashed_texts(batch["text"].to_pylist()):
            text, place = _places(stops)
            count = np.diff(stops, prepend=0)[text]
            at = np.flatnonzero(_IN_COVER[place % PERIOD] & (place + ANCHOR <= count) & (count >= WINDOW))
            short = (place[at] < REACH) | (place[at] + WINDOW > count[at])
            stretches = window_hashes(words, WINDOW + REACH)
            around = stretches[np.where(short, 0, at - REACH)] if len(stretches) else np.zeros(len(at), np.uint64)
            columns = [pa.array(keys[done + text[at]]), pa.array(place[at].astype(np.int32)), _signed(window_hashes(words, ANCHOR)[at])]
            columns.append(pa.array(around.view(np.int64), mask=short))
            yield pa.RecordBatch.from_arrays(columns, ["text_key", "place", "anchor", "stretch"])
            done += len(group)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows around the ``places`` of anchors, except those inside the stretches around ``answered``."""
    for batch in batches:
        keys, done = batch["text_key"].to_numpy(), 0
        for group, words, stops in hashed_texts(batch["text"].to_pylist()):
            around = {name: np.zeros(len(words) + 1, np.int64) for name in ("places", "answered")}
            begin = 0
            for row, stop in enumerate(stops.tolist(), done):
                for name, edges in around.items():
                    places = begin + batch[name][row].values.to_numpy()
                    np.add.at(edges, np.maximum(places - REACH, begin), 1)
                    np.add.at(edges, places + 1, -1)
                begin = stop
            text, place = _places(stops)
            wanted, answered = (np.cumsum(edges)[:-1] > 0 for edges in around.values())
            at = np.flatnonzero(wanted & ~answered & (place + WINDOW <= np.diff(stops, prepend=0)[text]))
            columns = [pa.array(keys[done + text[at]]), pa.array(place[at].astype(np.int32)), _signed(window_hashes(words, WINDOW)[at])]
            yield pa.RecordBatch.from_arrays(columns, ["text_key", "place", "window"])
            done += len(group)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``text_key`` and ``spans`` of the words in repeated windows, for texts (text_key, text) that hold any.

    Spans have a ``start`` and a ``stop`` and may overlap. The texts should differ: equal ones count as repeated.
    """
    with short_lived(texts.sparkSession) as store:
        anchors = store(texts.mapInArrow(_anchors, "text_key long, place int, anchor long, stretch long"), "anchors")
        again = anchors.groupBy("anchor").agg(F.count("*").alias("seen")).where("seen > 1").select("anchor")
        shared = anchors.join(broadcast_if_small(store(again, "repeated-anchors")), "anchor", "left_semi").drop("anchor")
        shared = materialize(shared, "shared-anchors")
    stretches = shared.where("stretch IS NOT NULL").groupBy("stretch").agg(F.min("text_key").alias("first"), F.count("*").alias("seen"))
    stretches = materialize(stretches.where("seen > 1").select("stretch", "first"), "repeated-stretches")
    shared = shared.join(broadcast_if_small(stretches), "stretch", "left")
    whole = shared.where("first IS NOT NULL").select("text_key", (F.col("place") - REACH).alias("start"), (F.col("place") + WINDOW).alias("stop"))

    answered = F.collect_list(F.when(F.col("first") != F.col("text_key"), F.col("place")))
    listed = shared.groupBy("text_key").agg(F.collect_list("place").alias("places"), answered.alias("answered"))
    windows = texts.join(listed, "text_key").select("text_key", "text", "places", "answered")
    windows = materialize(windows.mapInArrow(_windows, "text_key long, place int, window long"), "windows")
    found = windows.groupBy("window").agg(F.count("*").alias("seen")).where("seen > 1").select("window")
    single = windows.join(broadcast_if_small(materialize(found, "repeated-windows")), "window", "left_semi")
    single = single.select("text_key", F.col("place").alias("start"), (F.col("place") + WINDOW).alias("stop"))
    return whole.union(single).groupBy("text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def _merged(spans: np.ndarray) -> list[tuple[int, int]]:
    """The same words in spans that neither overlap nor touch, in order."""
    spans = spans[np.argsort(spans[:, 0])]
    reached = np.maximum.accumulate(spans[:, 1])
    cuts = np.flatnonzero(spans[1:, 0] > reached[:-1])
    firsts, lasts = np.concatenate([[0], cuts + 1]), np.concatenate([cuts, [len(spans) - 1]])
    return list(zip(spans[firsts, 0].tolist(), reached[lasts].tolist(), strict=True))


def _cut(text: bytes, spans: np.ndarray) -> tuple[int, list[tuple[int, int]], bytes]:
    """Number of words, removed spans and the words that stay."""
    words = text.split()
    merged = _merged(spans) if len(spans) else []
    kept, done = [], 0
    for start, stop in merged:
        kept += words[done:start]
        done = stop
    return len(words), merged, b" ".join(kept + words[done:])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``removed`` and ``kept`` of every document, one row per input row.

    ``removed`` lists the spans of word numbers (stop exclusive) that lie in repeated windows, and
    ``kept`` holds the other words, joined by single spaces. Words are compared unchanged. Null, empty
    and blank texts have no words. Of equal texts one takes part in the search; as copies of each other
    they lose all their words if they fill a window. Repeated rows are copies too. Ids may be null or
    repeated; other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.col("text").cast("string"), text_key().alias("text_key"))
    copies = rows.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = materialize(copies.select("text_key", "first", F.lit(True).alias("copied")), "copied-texts")
    rows = rows.join(broadcast_if_small(copies), "text_key", "left").withColumn("copied", F.coalesce("copied", F.lit(False)))
    spans = repeated_spans(rows.where("NOT copied OR doc_id <=> first").select("text_key", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, _ROWS):
                part = batch.slice(begin, _ROWS)
                results = []
                for text, copied, found in zip(part["text"].to_pylist(), part["copied"].to_pylist(), part["spans"], strict=True):
                    encoded = (text or "").encode("utf-8", "surrogatepass")
                    count = len(encoded.split()) if copied else 0
                    listed = [[0, count]] if count >= WINDOW else []
                    if found.is_valid:
                        listed = np.stack([found.values.field(name).to_numpy() for name in ("start", "stop")], axis=1)
                    results.append(_cut(encoded, np.array(listed, np.int64)))
                counts, removed, kept = zip(*results, strict=True)
                table = np.array([span for merged in removed for span in merged], np.int64).reshape(-1, 2)
                offsets = np.concatenate([[0], np.cumsum([len(merged) for merged in removed])]).astype(np.int32)
                fields = pa.StructArray.from_arrays([pa.array(column) for column in table.T], ["start", "stop"])
                columns = [part["doc_id"], pa.array(counts, pa.int64()), pa.ListArray.from_arrays(offsets, fields)]
                columns.append(pa.array([text.decode("utf-8", "surrogatepass") for text in kept], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "removed", "kept"])

    # Copies need no list of spans, so no large group of equal texts meets in the join.
    single = rows.where("NOT copied").join(spans, "text_key", "left").select("doc_id", "text", "copied", "spans")
    copied = rows.where("copied").select("doc_id", "text", "copied", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    schema = f"doc_id {kind}, n_words long, removed array<struct<start: bigint, stop: bigint>>, kept string"
    return single.union(copied).mapInArrow(cut, schema)


def passage_report(documents: DataFrame) -> DataFrame:
    """Count the words removed from every document and digest those that stay."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return without_repeated_passages(documents).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )
