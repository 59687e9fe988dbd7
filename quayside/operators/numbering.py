"""Global row numbers in a sort order, computed in parallel.

``row_number() OVER (ORDER BY ...)`` without a partition key runs in a single task. Here the
rows are range-partitioned on the order, numbered inside each partition, and shifted by the
row counts of all earlier partitions. Only one count per partition reaches the driver side of
the plan (a table bounded by the partition count), so the work spreads over all executors.

The ranged rows are stored once before they are counted. Range boundaries come from a sample, so
computing the ranges again for the numbering could draw them differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import materialize


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (which must be a total order)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id()),
        "numbered-ranges",
    )
    local_index = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "__pid")
        .withColumn(name, F.col("__offset") + local_index + 1)
        .drop("__pid", "__mid", "__offset")
    )
