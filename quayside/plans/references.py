"""Find which columns refer to which, in tables that declare no keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType

from quayside.functions.text import col, trim_spaces
from quayside.session import materialize

_WHOLE_NUMBERS = (ByteType, ShortType, IntegerType, LongType)


def _column_values(tables: Mapping[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """``place`` (the position in ``columns``), ``is_text`` and ``value`` of every usable value of all tables."""
    frames = []
    for table, rows in tables.items():
        values = []
        for name in (field for owner, field in columns if owner == table):
            is_text = isinstance(rows.schema[name].dataType, StringType)
            value = F.lower(trim_spaces(name)) if is_text else col(name).cast("string")
            values.append(F.struct(F.lit(columns.index((table, name))).alias("place"), F.lit(is_text).alias("is_text"), value.alias("value")))
        if values:
            frames.append(rows.select(F.inline(F.array(*values))))
    return reduce(DataFrame.unionByName, frames).where("value <> ''")


def reference_discovery(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For every two columns that share a value: how many distinct values of the child the parent holds.

    Text and whole-number columns are compared, each with its own kind; case and padding don't matter.
    ``repeated_parents`` counts the parent's values that stand in several rows: a key has none.

    Values are never paired. Each is reduced to the set of columns that hold it, and equal sets are
    counted, so only a short list of sets is left to compare columns on. Raises ``ValueError`` if no
    table has a column to compare.
    """
    columns = [
        (table, field.name) for table, rows in tables.items() for field in rows.schema
        if isinstance(field.dataType, (StringType, *_WHOLE_NUMBERS))
    ]
    if not columns:
        raise ValueError("No text or whole-number column to compare")
    held = _column_values(tables, columns).groupBy("is_text", "value", "place").agg((F.count("*") > 1).alias("repeated"))
    holders = held.groupBy("is_text", "value").agg(F.sort_array(F.collect_list(F.struct("place", "repeated"))).alias("holders"))
    sets = materialize(holders.groupBy("holders").agg(F.count("*").alias("values")), "column-sets")

    each = sets.select("values", F.inline("holders"))
    totals = each.groupBy("place").agg(
        F.sum("values").alias("distinct_values"), F.sum(F.when(F.col("repeated"), F.col("values")).otherwise(0)).alias("repeated_values")
    )
    pairs = (
        sets.select("values", "holders", F.explode("holders.place").alias("child"))
        .select("values", "child", F.explode("holders.place").alias("parent"))
        .where("child <> parent")
        .groupBy("child", "parent")
        .agg(F.sum("values").alias("found_values"))
    )
    # One row per column of the schema.
    children = F.broadcast(totals.select(F.col("place").alias("child"), F.col("distinct_values").alias("child_values")))
    parents = F.broadcast(totals.select(F.col("place").alias("parent"), F.col("repeated_values").alias("repeated_parents")))
    table_names, column_names = (F.array(*map(F.lit, names)) for names in zip(*columns, strict=True))
    return pairs.join(children, "child").join(parents, "parent").select(
        table_names[F.col("child")].alias("child_table"),
        column_names[F.col("child")].alias("child_column"),
        table_names[F.col("parent")].alias("parent_table"),
        column_names[F.col("parent")].alias("parent_column"),
        "child_values",
        "found_values",
        (F.col("found_values") / F.col("child_values")).alias("found_share"),
        "repeated_parents",
    )
