"""What happened before each row of a timeline, balanced even if one key holds most of the rows.

A running total or a latest state is a window function per key. A plain window puts all rows of a key
into one task. Here the rows are range-partitioned on key and order instead, so that parts are of about
equal size and a busy key spans several. Windows run inside the parts, and what earlier parts of a key
hold is carried into the later ones. Every part continues at most one key from the part before it, so
the table of carried values never has more rows than there are parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.session import materialize

_EARLIER = (Window.unboundedPreceding, -1)


def _parts(df: DataFrame, key: str, order: Sequence[str], parts: int | None) -> DataFrame:
    """The rows with ``__part``, stored, because ranges drawn a second time could have other boundaries."""
    count = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(count, key, *order).withColumn("__part", F.spark_partition_id()), "timeline")


def _join_carried(rows: DataFrame, summaries: DataFrame, key: str, carried: Sequence[Column]) -> DataFrame:
    """Join ``carried``, columns over the earlier parts' ``summaries``, to the rows of all but a key's first part."""
    nth = F.row_number().over(_earlier_parts(key).rowsBetween(Window.unboundedPreceding, 0)).alias("__nth")
    continued = summaries.select(F.col(key).alias("__key"), F.col("__part").alias("__key_part"), nth, *carried).where("__nth > 1")
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.col("__part") == F.col("__key_part"))
    return rows.join(F.broadcast(continued), same, "left")


def _earlier_parts(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("__part").rowsBetween(*_EARLIER)


def running_totals(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], parts: int | None = None) -> DataFrame:
    """Add ``<value>_before`` for each of ``values``: its sum over the key's earlier rows, 0 on the first.

    ``order`` names columns that tell all rows of a key apart; nulls come first. A null key is a key.
    """
    rows = _parts(df, key, order, parts)
    inside = Window.partitionBy(key, "__part").orderBy(*order).rowsBetween(*_EARLIER)
    summaries = rows.groupBy(key, "__part").agg(*(F.sum(value).alias(value) for value in values))
    carried = [F.sum(value).over(_earlier_parts(key)).alias(f"__carried_{value}") for value in values]
    within = rows.select("*", *(F.sum(value).over(inside).alias(f"__within_{value}") for value in values))
    joined = _join_carried(within, summaries, key, carried)
    none = F.lit(0)
    totals = [(F.coalesce(f"__within_{v}", none) + F.coalesce(f"__carried_{v}", none)).alias(f"{v}_before") for v in values]
    return joined.select(*df.columns, *totals)


def latest_before(df: DataFrame, key: str, order: Sequence[str], state: str, parts: int | None = None) -> DataFrame:
    """Add ``<state>_before``: the last ``state`` that isn't null on the key's earlier rows, or null.

    With the states of one table and the questions of another in one timeline, this is an as-of join.
    ``order`` is as in ``running_totals``.
    """
    rows = _parts(df, key, order, parts)
    inside = Window.partitionBy(key, "__part").orderBy(*order).rowsBetween(*_EARLIER)
    position = F.when(F.col(state).isNotNull(), F.struct(*order))
    summaries = rows.groupBy(key, "__part").agg(F.max_by(state, position).alias(state))
    carried = F.last(state, ignorenulls=True).over(_earlier_parts(key)).alias("__carried")
    within = rows.withColumn("__within", F.last(state, ignorenulls=True).over(inside))
    joined = _join_carried(within, summaries, key, [carried])
    return joined.select(*df.columns, F.coalesce("__within", "__carried").alias(f"{state}_before"))
