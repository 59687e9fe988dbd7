"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import materialize

BROADCAST_ROWS = 2_000_000
"""Most rows of ids that are broadcast; longer lists are joined by a shuffle."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str | Column = "text") -> Column:
    """The text itself; a null text counts as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def broadcast_if_small(ids: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``ids`` with a broadcast hint if it has at most ``most`` rows, else unchanged.

    ``ids`` must be cheap to count (a stored table) and hold a few numbers per row.
    """
    small = ids.limit(most + 1).count() <= most
    return F.broadcast(ids) if small else ids


def text_key() -> Column:
    """A 64-bit hash of the column ``text`` that tells texts apart."""
    return F.xxhash64(whole_text())


def _match(documents: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    """Join ``documents`` to a stored table of ``doc_id`` and ``text_key``; null ids equal each other."""
    listed = listed.select(F.col("doc_id").alias("listed_id"), F.col("text_key").alias("listed_key"))
    same = F.col("doc_id").eqNullSafe(F.col("listed_id")) & (text_key() == F.col("listed_key"))
    return documents.join(broadcast_if_small(listed), same, how)


def without_listed(documents: DataFrame, listed: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose id and text are not in ``listed`` (doc_id, text_key)."""
    return _match(documents, materialize(listed.select("doc_id", "text_key").distinct(), "dropped-rows"), "left_anti")


def without_repeats(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """The documents with only one row for each id and text in ``repeated`` (doc_id, text_key; a stored table).

    Of rows that differ in other columns, a hash chooses one. Only repeated rows are shuffled.
    """
    if repeated.isEmpty():
        return documents
    rows = _match(documents, repeated, "left_semi").select("doc_id", text_key().alias("text_key"), F.struct("*").alias("row"))
    one = rows.groupBy("doc_id", "text_key").agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    return _match(documents, repeated, "left_anti").union(materialize(one.select("row.*"), "repeated-rows"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept out of training: one in four, chosen by its id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def training_rows(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Columns ``text`` and ``label`` (0 or 1) of at most about ``max_rows`` labelled documents.

    Only labels outside the held-out quarter are used. Above ``max_rows`` usable labels, a
    uniform sample is taken by a hash of the id, so that the sample does not depend on how the
    tables are partitioned. The sampled ids are bounded and therefore broadcast to the texts.
    """
    usable = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id"))
    )
    share = min(1.0, max_rows / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return documents.select("doc_id", whole_text().alias("text")).join(F.broadcast(sample), "doc_id")
