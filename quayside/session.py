"""Where jobs keep what they write: a folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_APP_FOLDER = "quayside"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a local-mode
    session without the setting gets a fresh temporary folder, which is then also set as the
    session's checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="quayside-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def limit_batches(spark: SparkSession) -> None:
    """Let Spark send at most 8 MB at once to Python functions, unless the session has a limit of its own.

    Spark's own limit of 64 MB is held several times over by every running task: while the batch grows
    in the executor, in the Python worker, and in what a function derives from it.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "8m")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under this library's folder in the shared root."""
    return "/".join([shared_root(spark), _APP_FOLDER, *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A new folder for files of this run, removed when the Python process ends."""
    path = work_path(spark, "stage", f"{name}-{uuid.uuid4().hex}")
    if not _made:
        atexit.register(_remove_made)
    _made.append((spark, path))
    return path


_made: list[tuple[SparkSession, str]] = []


def _remove_made() -> None:
    """Remove the folders that ``run_path`` named, if their session still runs."""
    for spark, path in _made:
        if spark.sparkContext._jsc is not None:
            _remove(spark, path)


def stored_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as its calls take it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _remove(spark: SparkSession, path: str) -> None:
    files, target = stored_path(spark, path)
    files.delete(target, True)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``materialize`` whose copies are removed at the end of the ``with`` block.

    What the block returns must not read them any more: store it with ``materialize`` first.
    """
    mine: list[tuple[SparkSession, str]] = []

    def store(df: DataFrame, name: str) -> DataFrame:
        stored = materialize(df, name)
        mine.append(_made[-1])
        return stored

    try:
        yield store
    finally:
        for entry in mine:
            _made.remove(entry)
            _remove(*entry)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, store it as Parquet in the shared folder and return it read back.

    Used for intermediates that several branches of a plan read: the data is computed a single
    time, later reads prune columns, the optimizer sees real file sizes, and the lineage is cut,
    so a lost executor never forces recomputing the steps before it. The copy lasts as long as the
    Python process, because results may be read at any time until then.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
