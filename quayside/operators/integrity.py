"""Referential and key integrity counts.

Child rows are pre-aggregated per key before any shuffle, so a key holding a large share of the
child table (a hot seller, or the NULL key) travels as one partial count per map task instead of
as all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = "__key"
_N = "__n"


def orphan_rows(child_key: DataFrame, parent_key: DataFrame) -> DataFrame:
    """Count child rows whose key matches no parent key. Inputs hold one column named ``__key``.

    NULL child keys never match, so they count as orphans. Returns one row with ``orphans``.
    """
    per_key = child_key.groupBy(_KEY).agg(F.count(F.lit(1)).alias(_N))
    parents = parent_key.where(F.col(_KEY).isNotNull()).select(_KEY).distinct()
    unmatched = per_key.join(parents, _KEY, "left_anti")
    return unmatched.agg(F.coalesce(F.sum(_N), F.lit(0)).cast("long").alias("orphans"))


def orphan_count(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column) -> DataFrame:
    """One row, ``orphans``: child rows whose ``child_key`` equals no ``parent_key`` value."""
    return orphan_rows(child.select(child_key.alias(_KEY)), parent.select(parent_key.alias(_KEY)))


def repeated_keys(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """One row, ``repeated_keys``: key values held by more than one row, NULL equal to NULL."""
    named = [k.alias(f"__k{i}") for i, k in enumerate(keys)]
    groups = df.groupBy(*named).agg(F.count(F.lit(1)).alias(_N))
    return groups.agg(F.count_if(F.col(_N) > 1).cast("long").alias("repeated_keys"))
