"""Toxicity scores from boosted trees over a few dense features of each text.

The features are the densities of two learned lexicons (whole words and word beginnings), how
close their words stand to second-person pronouns, and rates of capitals, punctuation and
obfuscated spelling. An isotonic curve, fitted on documents that the trees did not see, turns the
trees' output into a score between 0 and 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import held_out, text_key, training_rows, whole_text, without_listed
from quayside.session import limit_batches, materialize

TRAINING_ROWS = 12_000
"""Most labelled documents that lexicons, trees and curve are fitted on."""
LEXICON_WORDS = 400
"""Most entries of each lexicon."""
STEM = 5
"""Letters of a word beginning."""

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer sie ihnen "
    "tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros tus su sus".split()
)
"""Pronouns that address the reader, in English, German, French and Spanish."""

_WORD = re.compile(r"\w+")
_MARKS = re.compile(r"[^\w\s]")
_OBFUSCATED = re.compile(r"[^\W\d_][\d@$*#!]+[^\W\d_]|([^\W\d_])\1\1")
_NEAR = 5

FEATURES = ("words", "stems", "hits", "near", "capitals", "marks", "obfuscated", "length")


@dataclass(frozen=True)
class Lexicons:
    """Words and word beginnings that are far more frequent in toxic texts."""

    words: frozenset[str]
    stems: frozenset[str]


def features(text: str, lexicons: Lexicons) -> list[float]:
    """The dense features of one text, in the order of FEATURES; all 0 for an empty one."""
    if not text:
        return [0.0] * len(FEATURES)
    words = _WORD.findall(text.lower())
    kinds = set(words)
    listed = kinds & lexicons.words
    started = {word for word in kinds if word[:STEM] in lexicons.stems}
    hits = near = 0
    if listed or started:
        at = [i for i, word in enumerate(words) if word in listed or word in started]
        hits = len(at)
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - _NEAR) : i + _NEAR + 1]) for i in at)
    count, size = max(1, len(words)), len(text)
    return [
        min(1.0, len(listed) / count * 20),
        min(1.0, len(started) / count * 20),
        float(min(20, hits)),
        near / count,
        sum(map(str.isupper, text)) / size if not text.islower() else 0.0,
        len(_MARKS.findall(text)) / size,
        sum(1 for _ in _OBFUSCATED.finditer(text)) / count,
        float(np.log1p(count)),
    ]


def learn_lexicon(rows: DataFrame, term: Column, min_share: float = 0.002, lift: float = 8.0) -> frozenset[str]:
    """Terms whose share among toxic documents is at least ``lift`` times that among the others.

    ``rows`` holds the training texts, ``term`` gives the array of a text's terms.
    """
    kinds = rows.groupBy().agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    if not kinds["toxic"] or kinds["toxic"] == kinds["all"]:
        return frozenset()
    toxic, clean = kinds["toxic"], kinds["all"] - kinds["toxic"]
    counts = (
        rows.select("label", F.explode(F.array_distinct(term)).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("hits"), F.count("*").alias("seen"))
        .where(F.col("hits") >= max(4.0, min_share * toxic))
    )
    ratio = (F.col("hits") / toxic) / ((F.col("seen") - F.col("hits") + 1) / clean)
    best = counts.where(ratio >= lift).orderBy(F.desc("hits"), "term").limit(LEXICON_WORDS)
    return frozenset(row["term"] for row in best.select("term").collect())


def feature_table(rows: DataFrame, lexicons: Lexicons, *kept: str) -> DataFrame:
    """``features`` (array of double) of each text beside the ``kept`` columns."""
    limit_batches(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(lexicons)

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [features(text, shared.value) for text in batch["text"]]
            yield batch[list(kept)].assign(features=values)

    types = dict(rows.dtypes)
    schema = ", ".join([*(f"{name} {types[name]}" for name in kept), "features array<double>"])
    return rows.select(*kept, "text").mapInPandas(compute, schema)


@dataclass
class ToxicityModel:
    """Lexicons, boosted trees and the points of the isotonic curve; no trees if one class lacked."""

    lexicons: Lexicons
    trees: GBTClassificationModel | None
    inputs: list[float]
    outputs: list[float]

    def score(self, vectors: DataFrame) -> DataFrame:
        """``vectors`` with a column ``score`` from its ``features`` arrays."""
        if self.trees is None:
            return vectors.withColumn("score", F.lit(self.outputs[0]))
        margin = vector_to_array("probability")[1]
        scored = self.trees.transform(vectors.withColumn("vector", array_to_vector("features")))
        return scored.withColumn("score", _interpolate(margin, self.inputs, self.outputs))


def _interpolate(value: Column, inputs: list[float], outputs: list[float]) -> Column:
    """The piecewise linear curve through the given points, flat beyond its ends."""
    curve = F.lit(outputs[-1])
    for left, right, low, high in reversed(list(zip(inputs, inputs[1:], outputs, outputs[1:], strict=False))):
        slope = (high - low) / (right - left) if right > left else 0.0
        curve = F.when(value < right, F.lit(low) + (value - left) * slope).otherwise(curve)
    return F.when(value <= inputs[0], F.lit(outputs[0])).otherwise(curve)


def train_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most about ``max_rows`` labelled documents outside the held-out quarter."""
    rows = materialize(training_rows(documents, labels, label, max_rows), "toxicity-training")
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}_]+)"), 1)
    stems = F.transform(F.filter(words, lambda w: F.length(w) >= STEM), lambda w: F.substring(w, 1, STEM))
    lexicons = Lexicons(learn_lexicon(rows, words), learn_lexicon(rows, stems))
    vectors = materialize(feature_table(rows, lexicons, "doc_id", "label"), "toxicity-features")
    total, toxic = vectors.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if total < 8 or toxic in (0, total):
        return ToxicityModel(lexicons, None, [0.0], [(toxic + 1) / (total + 2)])
    vectors = vectors.withColumn("vector", array_to_vector("features"))
    aside = F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(3)) == 0
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(
        vectors.where(~aside).coalesce(1)
    )
    seen = trees.transform(vectors.where(aside)).select(
        F.col("label").cast("double").alias("label"), vector_to_array("probability")[1].alias("margin")
    )
    if seen.isEmpty():
        return ToxicityModel(lexicons, trees, [0.0, 1.0], [0.0, 1.0])
    curve = IsotonicRegression(featuresCol="margin", labelCol="label").fit(seen.coalesce(1))
    return ToxicityModel(lexicons, trees, [float(x) for x in curve.boundaries], [float(y) for y in curve.predictions])


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document, one row per input row.

    Whole texts are scored, and nothing but the text enters the score. Null and empty texts get
    the score of a text whose features are all 0. Ids may be null or repeated; a null id counts as not
    held out.
    """
    # Ids travel as strings, because pandas turns whole numbers beside a null into floats.
    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), whole_text().alias("text"))
    return model.score(feature_table(rows, model.lexicons, "doc_id")).select(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"),
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    # Ids travel as strings, because pandas turns whole numbers beside a null into floats.
    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), text_key().alias("text_key"), whole_text().alias("text"))
    toxic = model.score(feature_table(rows, model.lexicons, "doc_id", "text_key")).where(F.col("score") >= threshold)
    return without_listed(documents, toxic.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType)))
