"""Text quality scores from a linear classifier over weighted n-gram indicators.

Naive Bayes support vectors: every document is the set of its word and symbol n-grams. Each
n-gram counts as much as the log ratio of its frequencies in the two classes, and a linear
hinge-loss model on these values is fitted by dual coordinate descent. A logistic curve fitted on
the margins of documents left out of the fit turns margins into scores between 0 and 1.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import held_out, training_rows, whole_text

TRAINING_ROWS = 8_000
"""Most labelled documents that the classifier is fitted on, so that the fit fits one machine."""
SLOTS = 1 << 18
"""Number of n-gram slots; n-grams are hashed to them."""

_TOKEN = re.compile(r"\w+|[^\w\s]+")


class _TokenNumbers(dict):
    """Remembers the number of each token; forgets everything when it grows too large."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        number = self[token] = zlib.crc32(token.encode("utf-8", "replace"))
        return number


_numbers = _TokenNumbers()


def ngram_slots(text: str) -> np.ndarray:
    """The distinct slots of a text's single tokens and pairs of neighbours, in rising order."""
    tokens = _TOKEN.findall(text)
    single = np.fromiter(map(_numbers.__getitem__, tokens), np.uint64, len(tokens))
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    seen = np.zeros(SLOTS, bool)
    seen[single % np.uint64(SLOTS)] = True
    seen[(pairs >> np.uint64(40)) % np.uint64(SLOTS)] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class QualityModel:
    """Slot weights, with the class ratios multiplied in, and the curve from margin to score."""

    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, slots: np.ndarray) -> float:
        """Mean-length-free margin of a document; 0 for one without n-grams."""
        return float(self.weights[slots].sum() / np.sqrt(len(slots))) if len(slots) else 0.0

    def score(self, text: str | None) -> float:
        """Likelihood of class 1, between 0 and 1; empty and null texts get a score too."""
        return _logistic(self.slope * self.margin(ngram_slots(text or "")) + self.offset)


def _logistic(value: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def class_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log ratio of each slot's smoothed share among class 1 and class 0 documents."""
    shares = []
    for wanted in (1, 0):
        chosen = [row for row, label in zip(rows, labels, strict=True) if label == wanted]
        counts = np.bincount(np.concatenate([*chosen, np.empty(0, np.int32)]), minlength=SLOTS) + 1.0
        shares.append(counts / (len(chosen) + 2.0))
    return np.log(shares[0] / shares[1])


def fit_hinge(
    rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 12
) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent."""
    signs = np.where(labels == 1, 1.0, -1.0)
    values = [ratios[row] / np.sqrt(max(1, len(row))) for row in rows]
    squares = np.array([value @ value for value in values])
    duals, weights = np.zeros(len(rows)), np.zeros(SLOTS)
    order = np.random.default_rng(7)
    for _ in range(rounds):
        largest = 0.0
        for i in order.permutation(np.flatnonzero(squares > 0)):
            gradient = signs[i] * (weights[rows[i]] @ values[i]) - 1
            dual = min(max(duals[i] - gradient / squares[i], 0.0), cost)
            if dual != duals[i]:
                weights[rows[i]] += (dual - duals[i]) * signs[i] * values[i]
                largest = max(largest, abs(dual - duals[i]))
                duals[i] = dual
        if largest < 1e-3:
            break
    return weights * ratios


def fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels, by Newton's method."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    curve = np.zeros(2)
    for _ in range(50):
        likely = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        hessian = (inputs * (likely * (1 - likely))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (target - likely) - 1e-3 * curve)
        curve += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(curve[0]), float(curve[1])


def fit_quality(rows: list[np.ndarray], labels: Iterable[int]) -> QualityModel:
    """A model from the n-gram slots and labels of the training documents.

    Every fourth document is left out of a first fit to learn the score curve; the weights then
    come from a fit on all. With fewer than two classes every document gets the share of class 1.
    """
    labels = np.asarray(list(labels), dtype=int)
    if len(set(labels.tolist())) < 2 or len(rows) < 8:
        likely = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(SLOTS), 0.0, float(np.log(likely / (1 - likely))))
    aside = np.arange(len(rows)) % 4 == 0
    ours = [row for row, out in zip(rows, aside, strict=True) if not out]
    first = QualityModel(fit_hinge(ours, labels[~aside], class_ratios(ours, labels[~aside])), 1.0, 0.0)
    margins = np.array([first.margin(row) for row, out in zip(rows, aside, strict=True) if out])
    slope, offset = fit_curve(margins, labels[aside])
    return QualityModel(fit_hinge(rows, labels, class_ratios(rows, labels)), max(slope, 0.0), offset)


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most about ``max_rows`` labelled documents outside the held-out quarter."""

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "slots": batch["text"].map(ngram_slots)})

    rows = training_rows(documents, labels, label, max_rows)
    sample = rows.mapInPandas(slots, "doc_id long, label int, slots array<int>").toPandas().sort_values(["doc_id", "label"])
    return fit_quality([np.asarray(row, np.int32) for row in sample["slots"]], sample["label"])


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document, one row per input row.

    Whole texts are scored. Only the text enters the score; null and empty texts get the score of
    a document without n-grams, and columns of other names are ignored. Ids may be null or repeated; a null
    id counts as not held out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": batch["text"].map(shared.value.score).astype(float)})

    # Ids travel as strings, because pandas turns whole numbers beside a null into floats.
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), whole_text().alias("text"))
    scored = texts.mapInPandas(score, "doc_id string, score double")
    return scored.select(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"), F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
