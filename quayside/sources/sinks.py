"""Writing results: versioned tables, tables in the catalog, sorted CSV exports and small CSV reports.

Every table is written to a new folder under a target root and becomes current only when a record
naming it is appended to the root's version log. A reader always sees the last complete,
validated version: a run that stops half-way, or fails validation, leaves the previous version
current, and nothing already written is ever deleted or overwritten. Old versions stay on disk
until the owner of the storage expires them.

A table in Spark's catalog has a lasting name. Its location is switched to the new folder in one step.

Exports are for readers that know neither a log nor a catalog. Each has one fixed folder, which always
holds one complete export. The new export is written beside it, the earlier one is renamed away, and the
new one is renamed into its place. If a run stops between the two renames, the next call completes them.

CSV output follows the shop's dialect: comma separated, a field is double-quoted only when it
holds a comma, quote or line break (quotes doubled), NULL is an empty field, edge spaces are
kept, timestamps are ``yyyy-MM-dd HH:mm:ss`` and lines end with CRLF.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.text import col
from quayside.session import stored_path
from quayside.sources.tables import is_missing_path

LOG_FOLDER = "version_log"
CRLF = "\r\n"


class ValidationError(RuntimeError):
    """A new version failed validation and was not published."""


# Versioned folders


def new_version_path(root: str) -> tuple[str, str]:
    """A fresh, never-used folder under ``root``: (version id, path)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    version = f"{stamp}-{uuid.uuid4().hex[:12]}"
    return version, f"{root.rstrip('/')}/v-{version}"


def publish_version(spark: SparkSession, root: str, version: str, path: str, note: str = "") -> None:
    """Make ``path`` the current version of ``root`` by appending one record to the log."""
    record = spark.createDataFrame(
        [(version, path, note, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "version string, path string, note string, published_at timestamp_ntz",
    )
    record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{LOG_FOLDER}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the last published version of ``root``, or None if nothing was published."""
    log = f"{root.rstrip('/')}/{LOG_FOLDER}"
    try:
        entries = spark.read.schema(
            "version string, path string, note string, published_at timestamp_ntz"
        ).json(log)
        last = entries.orderBy(F.col("version").desc()).select("path").first()
    except AnalysisException as exc:
        if is_missing_path(exc):
            return None
        raise
    return None if last is None else last.path


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"No published version under {root}")
    return spark.read.parquet(path)


def replace_table(
    df: DataFrame,
    root: str,
    validate: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root``; publish it only if it validates.

    ``validate`` receives the written data read back and raises to refuse it. Returns the
    published table read back.
    """
    spark = df.sparkSession
    version, path = new_version_path(root)
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    if validate is not None:
        validate(stored)
    publish_version(spark, root, version, path)
    return stored


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`ValidationError` if any key value is held by more than one row."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(3).collect()
    if repeated:
        raise ValidationError(f"Repeated keys {list(keys)}: {[tuple(r)[:-1] for r in repeated]}")


def name_table(stored: DataFrame, path: str, name: str) -> DataFrame:
    """Make the Parquet folder ``path``, read as ``stored``, the catalog table ``name``; return that table.

    All sessions that share the catalog read it by this name. Only external tables of equal columns are
    switched, so that a table of someone else's is never lost.
    """
    spark = stored.sparkSession
    if not spark.catalog.tableExists(name):
        return spark.catalog.createTable(name, path=path, source="parquet")
    fields = [[(f.name, f.dataType) for f in df.schema.fields] for df in (spark.table(name), stored)]
    if spark.catalog.getTable(name).tableType != "EXTERNAL" or fields[0] != fields[1]:
        raise ValidationError(f"Table {name} exists, but is not an external table with these columns")
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    return spark.table(name)


# CSV in the shop's dialect


def csv_field(c: Column, data_type: T.DataType) -> Column:
    """One CSV field: formatted value, quoted only when needed, NULL as empty."""
    if isinstance(data_type, T.TimestampNTZType) or isinstance(data_type, T.TimestampType):
        text = F.substring(c.cast("string"), 1, 19)
    elif isinstance(data_type, T.StringType):
        text = c
    else:
        text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def csv_line(df: DataFrame) -> Column:
    """The whole row as one CSV line (without its line ending)."""
    fields = [csv_field(col(f.name), f.dataType) for f in df.schema.fields]
    return F.concat_ws(",", *fields)


def csv_header(df: DataFrame) -> str:
    names = []
    for name in df.columns:
        if any(ch in name for ch in ',"\r\n'):
            name = '"' + name.replace('"', '""') + '"'
        names.append(name)
    return ",".join(names)


def write_sorted_csv(df: DataFrame, path: str, sort_by: Sequence[str]) -> None:
    """Write ``df`` as CSV part files that, read in file-name order, give the header then rows
    in ascending ``sort_by`` order.

    The header is a row sorted before all data, so the range-partitioned sort places it at the
    top of the first part file; every executor writes its own sorted range in parallel.
    """
    spark = df.sparkSession
    header = spark.createDataFrame([(0, csv_header(df))], "__part int, __line string")
    for k in sort_by:
        header = header.withColumn(k, F.lit(None).cast(df.schema[k].dataType))
    body = df.select(F.lit(1).alias("__part"), csv_line(df).alias("__line"), *sort_by)
    lines = header.unionByName(body).orderBy("__part", *[F.col(k).asc_nulls_last() for k in sort_by])
    lines.select("__line").write.option("lineSep", CRLF).text(path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a small report as exactly one CSV file with its header, even when empty."""
    spark = df.sparkSession
    header = spark.createDataFrame([(0, csv_header(df))], "__part int, __line string")
    body = df.select(F.lit(1).alias("__part"), csv_line(df).alias("__line"))
    lines = header.unionByName(body).coalesce(1).sortWithinPartitions("__part")
    lines.select("__line").write.option("lineSep", CRLF).text(path)


CURRENT = "current"


def _rename(spark: SparkSession, old: str, new: str) -> None:
    files, source = stored_path(spark, old)
    if not files.rename(source, stored_path(spark, new)[1]):
        raise OSError(f"Cannot rename {old} to {new}")


def current_export(spark: SparkSession, root: str) -> str | None:
    """The folder that holds the export of ``root``, or None before the first one.

    Completes a replacement that was stopped after the earlier export had been renamed away.
    """
    files, current = stored_path(spark, f"{root}/{CURRENT}")
    if not files.exists(current):
        replaced = files.globStatus(stored_path(spark, f"{root}/replaced-by-*")[1]) or []
        if not replaced:
            return None
        version = max(status.getPath().getName() for status in replaced).removeprefix("replaced-by-")
        _rename(spark, f"{root}/incoming-{version}", f"{root}/{CURRENT}")
    return f"{root}/{CURRENT}"


def export_csv(df: DataFrame, root: str, sort_by: Sequence[str] | None = None) -> str:
    """Write a CSV export and put it in the place of the earlier one; return its fixed folder.

    Earlier exports stay beside it as ``replaced-by-<version>`` until the owner of the storage removes them.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    version = new_version_path(root)[0]
    incoming = f"{root}/incoming-{version}"
    if sort_by:
        write_sorted_csv(df, incoming, sort_by)
    else:
        write_report_csv(df, incoming)
    current = current_export(spark, root)
    if current is not None:
        _rename(spark, current, f"{root}/replaced-by-{version}")
    _rename(spark, incoming, f"{root}/{CURRENT}")
    return f"{root}/{CURRENT}"
