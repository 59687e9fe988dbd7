"""What the shop should mend in its own database: every value that cleaning had to change."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.plans import cleaning

_RAW = "__raw"


def _repairs(raw: DataFrame, table: str) -> DataFrame:
    rule = cleaning.RULES[table]
    normalize = cleaning.normalize_product_text if table == "products" else cleaning.NORMALIZERS[table]
    kept = cleaning.kept_raw_rows(raw, table)
    # The raw row travels inside the cleaned one, so the two need no join.
    clean = normalize(kept.withColumn(_RAW, F.struct(*kept.columns)), _RAW)
    values = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{_RAW}.{name}").cast("string").alias("raw_value"),
            F.col(name).cast("string").alias("clean_value"),
        )
        for name in clean.columns
        if name != _RAW
    ]
    changed = F.filter(F.array(*values), lambda value: ~value["raw_value"].eqNullSafe(value["clean_value"]))
    number = F.col(rule.grouped[0]) if rule.grouped else F.lit(None)
    return clean.select(
        F.lit(table).alias("table_name"), F.col(rule.text_key).alias("row_id"), number.cast("int").alias("row_number"), F.inline(changed)
    )


def source_repair_list(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per value of a kept raw row that cleaning alters, as text before and after.

    ``row_id`` and ``row_number`` are the cleaned key. Categories are compared before translation, which
    mends nothing. Discarded rows are not listed. After these changes, cleaning would alter nothing.
    """
    return reduce(DataFrame.unionByName, [_repairs(tables[table], table) for table in cleaning.RULES])
