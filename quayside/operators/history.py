"""Per-entity sequence features that stay balanced when one entity holds a large share of rows.

For each row, within its entity and in a total order, this computes the 1-based position, the
previous row's time and the sum of a value over up to ``n_prior`` preceding rows. These are the
usual ``row_number``, ``lag`` and ``ROWS BETWEEN n PRECEDING AND 1 PRECEDING`` window functions,
but a plain window partitioned by the entity puts all of a hot entity's rows in one task.

Entities with more than ``rows_per_split`` rows are therefore cut by rank: their rows are
range-partitioned on entity and order into parts of about that many rows, whatever their times
are. The windows run per entity and part. A small summary of each part (its row count and its last
``n_prior`` rows) then carries the running count, the previous time and the trailing values into
the next parts. All other entities use the plain window. The result equals the plain window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import frequent_keys
from quayside.session import materialize

DEFAULT_ROWS_PER_SPLIT = 1_000_000
MOST_SPLIT_KEYS = 1_000_000
"""Most entities that are split; their keys are sent to all executors."""


def split_by_rank(df: DataFrame, key: str, order: Sequence[Column], parts: int) -> DataFrame:
    """``df`` with ``__part``: consecutive ranges of about equal size in the order of key and rank.

    The rows are stored, because ranges drawn a second time could have other boundaries.
    """
    ranged = df.repartitionByRange(parts, F.col(key), *order)
    return materialize(ranged.withColumn("__part", F.spark_partition_id()), "ranked_parts")


def _windowed(df: DataFrame, keys: Sequence[str], order: Sequence[Column], time_col: str, value_col: str | None, n_prior: int) -> DataFrame:
    """Add ``__rn``, ``__prev`` and, with ``value_col``, ``__lsum``: the plain window per ``keys``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    columns = [F.row_number().over(w).alias("__rn"), F.lag(time_col).over(w).alias("__prev")]
    if value_col is not None:
        columns.append(F.sum(value_col).over(w.rowsBetween(-n_prior, -1)).alias("__lsum"))
    return df.select("*", *columns)


def _carried(parts: DataFrame, key: str, order: Sequence[Column], time_col: str, value_col: str | None, n_prior: int) -> DataFrame:
    """For each key and part: ``__before``, the key's rows in earlier parts, and ``__tail``, the last of them."""
    group = Window.partitionBy(key, "__part")
    fields = [F.col("__rn").alias("rn"), F.col(time_col).alias("t")]
    if value_col is not None:
        fields.append(F.col(value_col).alias("v"))
    numbered = parts.select("*", F.row_number().over(group.orderBy(*order)).alias("__rn"), F.count("*").over(group).alias("__rows"))
    last = (
        numbered.where(F.col("__rn") > F.col("__rows") - n_prior)
        .groupBy(key, "__part")
        .agg(F.max("__rows").alias("__rows"), F.sort_array(F.collect_list(F.struct(*fields))).alias("__last"))
    )
    earlier = Window.partitionBy(key).orderBy("__part")
    tail = F.flatten(F.collect_list("__last").over(earlier.rowsBetween(-n_prior, -1)))
    return last.select(
        F.col(key).alias("__key"),
        F.col("__part").alias("__key_part"),
        F.coalesce(F.sum("__rows").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        F.slice(tail, F.greatest(F.size(tail) - n_prior + 1, F.lit(1)), n_prior).alias("__tail"),
    )


def sequence_history(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    time_col: str,
    value_col: str | None = None,
    n_prior: int = 3,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    prefix: str = "seq_",
) -> DataFrame:
    """Add ``<prefix>number``, ``<prefix>prev_time`` and, with ``value_col``, ``<prefix>prior_sum``.

    ``order`` must be a total order within the key. ``prior_sum`` is NULL on an entity's first row.
    Rows with a NULL key form one entity. The input is stored once in the shared folder first,
    because it is read for the counts and for the windows.
    """
    df = materialize(df, "sequence_input")
    limit = max(rows_per_split, df.count() // MOST_SPLIT_KEYS)
    counts = frequent_keys(df, key, limit).select(F.col(key).alias("__busy"), F.col("__n").alias("__rows"))
    busy = materialize(counts, "busy_keys")
    busy_rows = busy.agg(F.sum("__rows")).first()[0]

    def outputs(number: Column, previous: Column, total: Column | None) -> list[Column]:
        columns = [*df.columns, number.cast("int").alias(f"{prefix}number"), previous.alias(f"{prefix}prev_time")]
        return columns if total is None else [*columns, F.when(number > 1, total).alias(f"{prefix}prior_sum")]

    def plain(rows: DataFrame) -> DataFrame:
        total = None if value_col is None else F.coalesce("__lsum", F.lit(0).cast(_sum_type(df, value_col)))
        return _windowed(rows, [key], order, time_col, value_col, n_prior).select(*outputs(F.col("__rn"), F.col("__prev"), total))

    if not busy_rows:
        return plain(df)

    is_busy = F.col(key).eqNullSafe(F.col("__busy"))
    parts = split_by_rank(df.join(F.broadcast(busy), is_busy, "left_semi"), key, order, -(-busy_rows // rows_per_split))
    carried = _carried(parts, key, order, time_col, value_col, n_prior)
    same_part = F.col(key).eqNullSafe(F.col("__key")) & (F.col("__part") == F.col("__key_part"))
    joined = _windowed(parts, [key, "__part"], order, time_col, value_col, n_prior).join(carried, same_part)

    previous = F.when(F.col("__rn") > 1, F.col("__prev")).otherwise(F.try_element_at("__tail", F.lit(-1)).getField("t"))
    total = None
    if value_col is not None:
        sum_type = _sum_type(df, value_col)
        zero = F.lit(0).cast(sum_type)
        # The first rows of a part take what they lack from the end of the parts before.
        lacking = F.greatest(F.lit(n_prior + 1) - F.col("__rn"), F.lit(0))
        taken = F.slice("__tail", F.greatest(F.size("__tail") - lacking + 1, F.lit(1)), lacking)
        before = F.aggregate(taken, zero, lambda acc, row: (acc + F.coalesce(row.getField("v").cast(sum_type), zero)).cast(sum_type))
        total = (F.coalesce("__lsum", zero) + before).cast(sum_type)
    split = joined.select(*outputs(F.col("__before") + F.col("__rn"), previous, total))
    return plain(df.join(F.broadcast(busy), is_busy, "left_anti")).unionByName(split)


def _sum_type(df: DataFrame, column: str) -> str:
    return df.agg(F.sum(column).alias("total")).schema["total"].dataType.simpleString()
