"""Stateful streams that publish to an append-only change log, read back merged.

A streaming aggregation keeps its per-key state in Spark's state store (checkpointed, so a
restarted query resumes exactly where it stopped). In update mode each micro-batch emits only
the keys it changed; ``foreachBatch`` appends them to a change log tagged with the batch id.
Readers take the latest row per key. Replaying a batch after a failure appends identical rows
under the same batch id, so the merged result neither loses nor double-counts anything.

A log of changes grows for ever, and most of its rows are outdated. After some batches the latest rows are
therefore stored as a snapshot, and readers merge only the batches after it. The snapshot counts from the
moment it is published. If a run stops before, the one before it and a longer tail give the same rows.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources import sinks
from quayside.sources.tables import is_missing_path, table_path

BATCH = "__batch_id"
ATTEMPT = "__attempt"
BYTES_PER_BATCH = 64 << 30
"""Size of the files that one micro-batch reads."""
MOST_TAIL_BATCHES = 20
"""Most batches that readers merge before the log is condensed into a new snapshot."""


def source_tag(folder: str) -> str:
    """Short stable tag of a source folder, so each source keeps its own checkpoint."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def table_stream(spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Read a stored table as an append-only stream, files of up to ``bytes_per_batch`` (one at least) per micro-batch.

    The table may be one Parquet file or a folder of files; later files are picked up as they
    arrive. The schema is taken from the files present now.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    # A glob that matches exactly this entry, whether it is a single file or a folder.
    pattern = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)


def run_to_change_log(changes: DataFrame, root: str, output_mode: str = "update") -> None:
    """Run a streaming query until it has consumed all available input, appending its output."""
    log = f"{root}/changes"
    # Updates get a folder per batch, so that readers of the latest batches open no other files.
    folders = [BATCH] if output_mode == "update" else []

    def append(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BATCH, F.lit(batch_id).cast("long")).withColumn(ATTEMPT, F.lit(uuid.uuid4().hex))
        tagged.write.mode("append").partitionBy(*folders).parquet(log)

    query = (
        changes.writeStream.outputMode(output_mode)
        .foreachBatch(append)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _tail(spark: SparkSession, root: str, schema: str) -> tuple[DataFrame | None, DataFrame]:
    """The current snapshot, if any, and the logged rows of the batches after it."""
    schema = f"{schema}, {BATCH} long"
    place = sinks.current_version(spark, f"{root}/snapshots")
    snapshot = None if place is None else spark.read.schema(schema).parquet(place)
    try:
        log = spark.read.schema(schema).parquet(f"{root}/changes")
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        log = spark.createDataFrame([], schema)
    return snapshot, log if snapshot is None else log.where(F.col(BATCH) > snapshot.agg(F.max(BATCH)).first()[0])


def _merged(spark: SparkSession, root: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The latest row of every key (NULL keys form their own group) with its batch id."""
    snapshot, rows = _tail(spark, root, schema)
    rows = rows if snapshot is None else rows.unionByName(snapshot)
    payload = [c for c in rows.columns if c not in (*keys, BATCH)]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(BATCH, *payload)).alias("__last"))
    return latest.select(*keys, "__last.*")


def condense(spark: SparkSession, root: str, keys: Sequence[str], schema: str) -> None:
    """Store the latest row of every key as the new snapshot. The log itself stays."""
    merged = _merged(spark, root, keys, schema)
    if not merged.isEmpty():
        sinks.replace_table(merged, f"{root}/snapshots")


def latest_rows(spark: SparkSession, root: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The latest logged row of every key; ``schema`` is that of the logged rows.

    Condenses the log first if more than MOST_TAIL_BATCHES batches have come since the last snapshot. A log of
    a single batch, written once, holds every key once and is read as it is.
    """
    snapshot, tail = _tail(spark, root, f"{schema}, {ATTEMPT} string")
    writes = tail.groupBy(BATCH).agg(F.count_distinct(ATTEMPT).alias("attempts"))
    batches, attempts = writes.agg(F.count("*"), F.sum("attempts")).first()
    if snapshot is None and attempts == 1:
        return tail.drop(BATCH, ATTEMPT)
    if batches > MOST_TAIL_BATCHES:
        condense(spark, root, keys, schema)
    return _merged(spark, root, keys, schema).drop(BATCH)


def appended_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows of an append-only log; a batch that was written again after a stop counts once."""
    log = spark.read.parquet(f"{root}/changes")
    kept = log.groupBy(BATCH).agg(F.max(ATTEMPT).alias(ATTEMPT))
    return log.join(kept, [BATCH, ATTEMPT], "left_semi").drop(BATCH, ATTEMPT)
