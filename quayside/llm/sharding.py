"""Shards of documents that lie close together on a Hilbert curve through their metadata.

Each metadata column is cut into ranges of about equal frequency. A document's ranges are the
coordinates of a cell, cells are ordered along a Hilbert curve, and the ordered documents are cut
into runs of equal length. A shard then covers a narrow range of every column at once, so that
readers can skip shards by the minimum and maximum of any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import bind, broadcast_if_small, whole_text
from quayside.operators.numbering import number_rows
from quayside.session import materialize

BITS = 5
"""Bits per coordinate: every column is cut into up to 32 ranges."""
BROADCAST_STRINGS = 100_000
"""Most different strings of a column that are broadcast with their places."""


def with_string_ranks(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with the strings of ``column`` (none null) replaced by their places in string order."""
    values = materialize(number_rows(rows.select(column).distinct(), [F.col(column)], "rank"), "string-ranks")
    return rows.join(broadcast_if_small(values, BROADCAST_STRINGS), column).drop(column).withColumnRenamed("rank", column)


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell with the given coordinates of ``bits`` bits each.

    Undoes the curve's rotations and reflections from the highest bit down, Gray-codes the result
    and interleaves the bits.
    """
    last = len(coordinates) - 1

    def turn(axes: Column, step: Column) -> Column:
        low = step["bit"] - 1
        this, first = F.element_at(axes, step["axis"] + 1), axes[0]
        is_set = this.bitwiseAND(step["bit"]) != 0
        swap = F.when(is_set, F.lit(0)).otherwise(first.bitwiseXOR(this).bitwiseAND(low))
        flip = F.when(is_set, low).otherwise(swap)
        return F.transform(
            axes,
            lambda value, at: F.when(at == 0, value.bitwiseXOR(flip))
            .when(at == step["axis"], value.bitwiseXOR(swap))
            .otherwise(value),
        )

    def walk(bits_down: range) -> Column:
        return F.array(
            *(F.struct(F.lit(1 << bit).alias("bit"), F.lit(axis).alias("axis")) for bit in bits_down for axis in range(last + 1))
        )

    def interleave(gray: Column) -> Column:
        flips = F.aggregate(
            F.array(*(F.lit(1 << bit) for bit in range(bits))),
            F.lit(0),
            lambda all_, bit: F.when(gray[last].bitwiseAND(bit) != 0, all_.bitwiseXOR(bit - 1)).otherwise(all_),
        )
        return bind(flips, lambda flip: F.aggregate(
            walk(range(bits - 1, -1, -1)),
            F.lit(0).cast("long"),
            lambda all_, step: all_ * 2 + (gray[step["axis"]].bitwiseXOR(flip).bitwiseAND(step["bit"]) != 0).cast("long"),
        ))

    def to_gray(turned: Column) -> Column:
        # Each coordinate becomes the exclusive or of itself and all before it.
        return F.transform(
            turned,
            lambda _, at: F.aggregate(F.slice(turned, 1, at + 1), F.lit(0), lambda all_, value: all_.bitwiseXOR(value)),
        )

    turned = F.aggregate(walk(range(bits - 1, 0, -1)), F.array(*(c.cast("int") for c in coordinates)), turn)
    return bind(turned, lambda axes: bind(to_gray(axes), interleave))


def curve_order(rows: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """Hilbert position of each row after cutting the numeric ``dimensions`` at their quantiles."""
    shares = F.array(*(F.lit(i / (1 << bits)) for i in range(1, 1 << bits)))
    cuts = rows.agg(*(F.percentile_approx(name, shares, 1000).alias(name) for name in dimensions)).first()

    def coordinate(name: str) -> Column:
        ends = F.array(*(F.lit(end) for end in sorted(set(cuts[name] or [0]))))
        return F.size(F.filter(ends, lambda end: end < F.col(name)))

    return hilbert_index([coordinate(name) for name in dimensions], bits)


def hilbert_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Assign every document to one of ``shards`` runs along the curve through language, source and size.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``curve``,
    ``shard`` and ``slot``, the place in the shard from 0. Shard sizes differ by at most one row.
    Null texts count as empty, null metadata sorts first, and repeated rows each get a place.
    Equal texts with equal metadata are neighbours. Texts are read once and never shuffled.
    """
    rows = materialize(
        documents.select(
            "doc_id",
            (F.octet_length(whole_text()) + 8).cast("long").alias("size"),
            F.crc32(whole_text()).alias("text_crc32"),
            whole_text("lang").alias("lang"),
            whole_text("source").alias("source"),
        ),
        "shard-metadata",
    )
    rows = materialize(with_string_ranks(with_string_ranks(rows, "lang"), "source"), "ranked-metadata")
    ordered = rows.withColumn("curve", curve_order(rows, ["lang", "source", "size"])).drop("lang", "source")
    # The order ends with the id, so that a cell that holds many documents can be spread over tasks.
    order = [F.col(name) for name in ("curve", "size", "text_crc32", "doc_id")]
    numbered = number_rows(ordered, order, "number").withColumns({"position": F.col("number") - 1, "total": F.lit(rows.count())})
    # Row p of n goes to shard p * shards / n, rounded down; integer division stays exact.
    start = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return numbered.withColumn("shard", F.expr(f"(position * {shards}) div total").cast("int")).select(
        "doc_id", "size", "text_crc32", "curve", "shard", (F.col("position") - start).alias("slot")
    )
