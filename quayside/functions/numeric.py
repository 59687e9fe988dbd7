"""Money repair and winsorizing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_at_zero(c: Column, data_type: str) -> Column:
    """NULL and negative amounts become zero, cast to ``data_type`` (ANSI casts fail on overflow)."""
    zero = F.lit(0).cast(data_type)
    return F.greatest(F.coalesce(c.cast(data_type), zero), zero).cast(data_type)


def cap_at(c: Column, cap: Column, data_type: str = "decimal(14,4)") -> Column:
    """Upper-cap ``c`` at ``cap`` in exact decimals. NULL stays NULL instead of becoming the cap."""
    value = c.cast(data_type)
    return F.when(value.isNull(), F.lit(None).cast(data_type)).otherwise(
        F.least(value, cap.cast(data_type))
    )
