"""Column profiles of any table, in one scan per table.

Every statistic of every column of a table goes into a single ``agg``, which Spark evaluates
with partial aggregation in one pass; the wide result row is then unpivoted with ``inline``.
Very wide tables are split into batches of 64 columns so that plans stay small.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.text import col, is_ascii_blank
from quayside.operators.percentiles import MAX_TARGETS_PER_PASS, exact_medians, exact_percentile_values

# Integer, decimal and floating types count as numeric.
NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)

DEFAULT_BATCH = 64


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, NUMERIC_TYPES)


def _batches(fields: list[T.StructField], size: int) -> Iterable[list[T.StructField]]:
    for start in range(0, len(fields), size):
        yield fields[start : start + size]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def null_blank_counts(
    table_name: str, df: DataFrame, batch: int = DEFAULT_BATCH, with_table_row: bool = False
) -> DataFrame:
    """``table_name, column_name, data_type, is_nullable, null_count, blank_count, row_count``.

    One row per column; ``blank_count`` is NULL for non-string columns and ``row_count`` is the
    table's row count. With ``with_table_row`` an extra row with column name ``*`` carries the
    row count, so one scan serves column and table facts alike.
    """
    frames = []
    for b, fields in enumerate(_batches(df.schema.fields, batch)):
        aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
        structs: list[Column] = []
        for i, f in enumerate(fields):
            aggs.append(F.count_if(col(f.name).isNull()).alias(f"n{i}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count_if(is_ascii_blank(f.name)).alias(f"b{i}"))
                blank = F.col(f"b{i}")
            else:
                blank = F.lit(None).cast("long")
            structs.append(
                _profile_row(table_name, f.name, f.dataType.simpleString(), "YES" if f.nullable else "NO",
                             F.col(f"n{i}"), blank)
            )
        if with_table_row and b == 0:
            structs.append(_profile_row(table_name, "*", "bigint", "NO", F.lit(None), F.lit(None)))
        frames.append(df.agg(*aggs).select(F.inline(F.array(*structs))))
    return _union_all(frames)


def _profile_row(table: str, column: str, data_type: str, nullable: str, nulls: Column, blanks: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(data_type).alias("data_type"),
        F.lit(nullable).alias("is_nullable"),
        nulls.cast("long").alias("null_count"),
        blanks.cast("long").alias("blank_count"),
        F.col("rows").cast("long").alias("row_count"),
    )


def numeric_medians(tables: Mapping[str, DataFrame]) -> dict[tuple[str, str], float | None]:
    """Exact median of every numeric (table, column).

    A table of few columns is searched by value ranges, which takes a few passes but no shuffle. That takes
    more passes the more columns there are, and NaN has no place in a range. The columns of wide tables and
    those with floating-point numbers are therefore selected together, in as many passes as a single one.
    """
    numeric = {name: [f for f in df.schema.fields if is_numeric(f.dataType)] for name, df in tables.items()}

    def is_narrow(fields: list[T.StructField]) -> bool:
        return len(fields) <= MAX_TARGETS_PER_PASS and not any(isinstance(f.dataType, (T.FloatType, T.DoubleType)) for f in fields)

    narrow = [name for name, fields in numeric.items() if fields and is_narrow(fields)]
    with ThreadPoolExecutor(max_workers=8) as pool:
        searched = list(pool.map(lambda name: exact_percentile_values(tables[name], [f.name for f in numeric[name]], [0.5]), narrow))
    medians = {(name, c): None if v is None else float(v) for name, found in zip(narrow, searched, strict=True) for (c, _), v in found.items()}
    return medians | exact_medians(tables, [(name, f.name) for name, fields in numeric.items() if name not in narrow for f in fields])


def numeric_stats(
    table_name: str, df: DataFrame, medians: Mapping[tuple[str, str], float | None] | None = None, batch: int = DEFAULT_BATCH
) -> DataFrame | None:
    """Distribution of every numeric column; ``None`` if the table has none.

    Columns: ``table_name, column_name, data_type, row_count, null_count, min_value, max_value,
    avg_value, stddev_value, median_value``. ``row_count`` is the non-null count. Mean and standard
    deviation are taken over exact values (decimals stay decimals until the end). The median is
    given (see ``numeric_medians``), or ``percentile_approx`` with 0.1% rank
    accuracy without ``medians``. The
    mean is the exact sum divided by the count (Spark's decimal ``avg`` would round it to the
    input scale plus four).
    """
    numeric = [f for f in df.schema.fields if is_numeric(f.dataType)]
    if not numeric:
        return None
    frames = []
    for fields in _batches(numeric, batch):
        aggs: list[Column] = []
        rows: list[Column] = []
        for i, f in enumerate(fields):
            c = col(f.name)
            if medians is not None:
                median = F.lit(medians[table_name, f.name]).cast("double")
            else:
                median = F.percentile_approx(c, F.lit(0.5), F.lit(1000))
            aggs += [
                F.count(c).alias(f"c{i}"),
                F.count_if(c.isNull()).alias(f"n{i}"),
                F.min(c).cast("double").alias(f"lo{i}"),
                F.max(c).cast("double").alias(f"hi{i}"),
                F.try_divide(_exact_sum(c, f.dataType).cast("double"), F.count(c).cast("double")).alias(f"av{i}"),
                F.stddev_samp(c).cast("double").alias(f"sd{i}"),
                F.max(median).cast("double").alias(f"md{i}") if medians is not None else median.cast("double").alias(f"md{i}"),
            ]
            rows.append(
                F.struct(
                    F.lit(table_name).alias("table_name"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"c{i}").cast("long").alias("row_count"),
                    F.col(f"n{i}").cast("long").alias("null_count"),
                    F.col(f"lo{i}").alias("min_value"),
                    F.col(f"hi{i}").alias("max_value"),
                    F.col(f"av{i}").alias("avg_value"),
                    F.col(f"sd{i}").alias("stddev_value"),
                    F.col(f"md{i}").alias("median_value"),
                )
            )
        frames.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    return _union_all(frames)


def _exact_sum(c: Column, data_type: T.DataType) -> Column:
    """Sum without rounding or overflow: integers as decimal(38,0), decimals at their own scale."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.sum(c.cast("decimal(38,0)"))
    return F.sum(c)


def profile_tables(tables: Mapping[str, DataFrame], fn, **kwargs) -> DataFrame:
    """Apply a per-table profile and union the results in table order.

    Tables are prepared concurrently: profiles that run jobs while being built (exact medians)
    submit them from several threads, and Spark runs jobs of different threads side by side.
    """
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(tables)))) as pool:
        built = list(pool.map(lambda item: fn(item[0], item[1], **kwargs), tables.items()))
    frames = [f for f in built if f is not None]
    if not frames:
        raise ValueError("No table has a column to profile")
    return _union_all(frames)
