"""Label and bucketing expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def late_flag(actual: Column, promised: Column) -> Column:
    """1 when ``actual`` is strictly later than ``promised`` (timestamps, not dates), else 0."""
    return F.when(actual > promised, F.lit(1)).otherwise(F.lit(0)).cast("int")


def bucket_category(c: Column, keep: Sequence[str]) -> Column:
    """Keep listed values; NULL becomes 'unknown' and every other value 'other'."""
    return (
        F.when(c.isin(list(keep)), c)
        .when(c.isNull(), F.lit("unknown"))
        .otherwise(F.lit("other"))
    )
