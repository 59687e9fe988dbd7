"""Keep one best row per key.

The ranking is always made total: after the caller's preferences, every raw column breaks ties
ascending with NULLs last, so the same survivor is chosen whatever the row order, partition
count or a recomputation after a lost executor. ``row_number() = 1`` lets Catalyst insert a
partial ``WindowGroupLimit`` before the shuffle, so a key with a huge number of copies is
reduced map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.text import col

_RANK = "__rank"


def tie_break_order(df: DataFrame) -> list[Column]:
    """Every column of ``df`` in stored order, ascending, NULLs last (binary string order)."""
    return [col(c).asc_nulls_last() for c in df.columns]


def present_first(c: Column) -> Column:
    """Sort expression that puts non-null values before NULL."""
    return c.isNull().asc()


def rank_within_key(df: DataFrame, keys: Sequence[Column], prefer: Sequence[Column]) -> DataFrame:
    """Add ``__rank``: 1 for the best row of each key, 2 for the next, and so on."""
    order = list(prefer) + tie_break_order(df)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w))


def keep_best(df: DataFrame, keys: Sequence[Column], prefer: Sequence[Column]) -> DataFrame:
    """Rows ranked first within their key; the other rows are dropped."""
    return rank_within_key(df, keys, prefer).where(F.col(_RANK) == 1).drop(_RANK)
