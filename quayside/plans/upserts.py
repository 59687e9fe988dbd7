"""Merging new loads of raw rows into stored cleaned tables.

The store keeps the best raw row per key (so later merges can compare raw values exactly as
cleaning does). A merge ranks the stored rows together with the new rows and keeps the best
per key; replaying a load therefore changes nothing, and the order of loads does not matter.

Keys are dealt into buckets by hash, each with a folder of its own. A load reads and rewrites only the
buckets that its keys fall into. A log names the current folder of every bucket. One record per load
switches all its buckets together, so readers see a load whole or not at all.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import cleaning
from quayside.sources import sinks
from quayside.sources.tables import is_missing_path

ROWS_PER_BUCKET = 5_000_000
LEAST_BUCKETS = 16
"""The first load sets the number of buckets of a store, for good."""
BUCKET = "__bucket"
_LOG_SCHEMA = "version string, buckets int, folders array<struct<bucket: int, path: string>>"


def current_buckets(spark: SparkSession, root: str) -> tuple[int | None, dict[int, str]]:
    """The number of buckets, None before the first load, and the current folder of each one in use."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).json(f"{root}/{sinks.LOG_FOLDER}")
        folders = log.select("version", "buckets", F.inline("folders"))
        rows = folders.groupBy("bucket").agg(F.max("buckets").alias("buckets"), F.max_by("path", "version").alias("path")).collect()
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        rows = []
    return (rows[0].buckets if rows else None), {row.bucket: row.path for row in rows}


def _bucket(keys: list[Column], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def merge_load(new_raw: DataFrame, root: str, table: str) -> DataFrame:
    """Merge ``new_raw`` rows into the store at ``root``; return the stored kept raw rows."""
    spark, rule = new_raw.sparkSession, cleaning.RULES[table]
    buckets, folders = current_buckets(spark, root)
    usable = new_raw.where(rule.has_key())
    if buckets is None:
        buckets = max(LEAST_BUCKETS, -(-usable.count() // ROWS_PER_BUCKET))
    touched = [row[0] for row in usable.select(_bucket(rule.key_columns(), buckets)).distinct().collect()]
    if touched:
        stored = [folders[bucket] for bucket in touched if bucket in folders]
        rows = usable.unionByName(spark.read.parquet(*stored)) if stored else usable
        keys = [F.col(f"__k{i}") for i in range(len(rule.key_columns()))]
        best = cleaning.best_rows(rows, table).withColumn(BUCKET, _bucket(keys, buckets)).select(BUCKET, *new_raw.columns)
        version, path = sinks.new_version_path(root)
        best.repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
        record = (version, buckets, [(bucket, f"{path}/{BUCKET}={bucket}") for bucket in touched])
        spark.createDataFrame([record], _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/{sinks.LOG_FOLDER}")
        folders |= dict(record[2])
    return spark.read.parquet(*folders.values()) if folders else new_raw.limit(0)


def cleaned(kept: DataFrame, table: str) -> DataFrame:
    return cleaning.NORMALIZERS[table](kept)
