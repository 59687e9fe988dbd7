"""Publishing: stored feature table, CSV exports, cleaned tables and the full run.

New data is validated as written, before it takes the place or the name of earlier data (see
:mod:`quayside.sources.sinks`), so a failed or interrupted run never replaces good data.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.timeline import running_totals
from quayside.plans import audit, features
from quayside.plans.features import CleanTables
from quayside.session import materialize
from quayside.sources import sinks
from quayside.sources.tables import FEATURE_INPUTS, require

# Published cleaned tables and their keys.
CLEAN_TABLE_KEYS = {
    "clean_orders": ("order_id",),
    "clean_order_items": ("order_id", "order_item_id"),
    "clean_customers": ("customer_id",),
    "clean_products": ("product_id",),
    "clean_sellers": ("seller_id",),
    "clean_order_payments": ("order_id", "payment_sequential"),
}


def refresh_feature_store(raw: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Rebuild the stored feature table in full; publish only if ``order_id`` is unique."""
    fs = features.order_feature_store(raw)
    return sinks.replace_table(fs, root, validate=lambda stored: sinks.assert_unique(stored, ["order_id"]))


def export_feature_csv(fs: DataFrame, root: str) -> str:
    """Export the feature table as CSV sorted by ``order_id``; returns the export folder."""
    return sinks.export_csv(fs, root, sort_by=["order_id"])


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of a sorted export as they are stored: ``line_number, order_id, csv_line``.

    Lines are numbered by file name and place, not by their content, so an export in a wrong order shows
    as such. A line ending inside a quoted field doesn't end a line: a piece of text starts a line only if
    all pieces before it hold an even number of quotes. The first line is the header and has no number.
    Where every piece holds an even number, each is a line, and no text has to be shuffled to join pieces.
    """
    text = spark.read.option("lineSep", sinks.CRLF).text(path)
    pieces = text.select(
        F.lit(0).alias("export"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
        F.regexp_count("value", F.lit('"')).cast("long").alias("quotes"),
    )
    whole = pieces.where("quotes % 2 = 1").isEmpty()
    lines = (_number_in_place(pieces) if whole else _join_pieces(pieces)).where("line_number > 0")
    quoted_id = F.replace(F.regexp_extract("csv_line", '^"((?:[^"]|"")*)"', 1), F.lit('""'), F.lit('"'))
    order_id = F.when(F.startswith("csv_line", F.lit('"')), quoted_id).otherwise(F.substring_index("csv_line", ",", 1))
    return lines.select("line_number", order_id.alias("order_id"), "csv_line")


def _number_in_place(pieces: DataFrame) -> DataFrame:
    """Each piece as a line with its number, from 0, where it was read: only the sizes of file blocks are gathered."""
    sizes = pieces.groupBy("file", "block").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("file", "block", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    placed = pieces.join(F.broadcast(shifts), ["file", "block"])
    return placed.select((F.col("place") + F.col("shift")).alias("line_number"), F.col("value").alias("csv_line"))


def _join_pieces(pieces: DataFrame) -> DataFrame:
    """Numbered lines, from 0, each joined from the pieces that its quoted line endings cut it into."""
    order = ["file", "block", "place"]
    quoted = running_totals(pieces, "export", order, ["quotes"])
    starts = (F.col("quotes_before") % 2 == 0).cast("long").alias("starts")
    numbered = running_totals(quoted.select("export", *order, "value", starts), "export", order, ["starts"])
    number = (F.col("starts_before") + F.col("starts") - 1).alias("line_number")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, "value"))), lambda piece: piece["value"]), sinks.CRLF)
    return numbered.groupBy(number).agg(joined.alias("csv_line"))


def publish_clean_tables(raw: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Store the six cleaned tables and give them their names in Spark's catalog.

    Raw tables are only read. No name is switched before all tables are stored and found unique on their
    keys, so a failed build leaves all earlier ones. Returns ``table_name, row_count`` of the named tables.
    """
    clean = CleanTables(raw)
    frames = {
        "clean_orders": clean.orders,
        "clean_order_items": clean.items,
        "clean_customers": clean.customers,
        "clean_products": clean.products,
        "clean_sellers": clean.sellers,
        "clean_order_payments": clean.payments,
    }
    built = {}
    for name, df in frames.items():
        version, path = sinks.new_version_path(f"{root}/{name}")
        df.write.parquet(path)
        stored = df.sparkSession.read.parquet(path)
        sinks.assert_unique(stored, CLEAN_TABLE_KEYS[name])
        built[name] = (stored, version, path)
    counts = []
    for name, (stored, version, path) in built.items():
        named = sinks.name_table(stored, path, name)
        sinks.publish_version(stored.sparkSession, f"{root}/{name}", version, path)
        counts.append(named.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def read_report(spark: SparkSession, path: str) -> tuple[str, int]:
    """(header line, number of data rows) of a one-file CSV report."""
    header = spark.read.option("lineSep", sinks.CRLF).text(path).first()
    rows = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()
    return (header.value if header else ""), rows


def publish_report(report: DataFrame, name: str, root: str) -> DataFrame:
    """Write a small report as one CSV file, the current one of its name, and return its rows."""
    rows = materialize(report.coalesce(1), name)
    sinks.export_csv(rows, f"{root}/{name}")
    return rows


def export_reports(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write the audit and summary reports as one CSV file each; report what was written."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, report in (("quality_audit", audit.quality_audit(tables)), ("eda_summary", audit.eda_summary(tables))):
        path = sinks.export_csv(report, f"{root}/{name}")
        header, n = read_report(spark, path)
        rows.append((name, header, n))
    return spark.createDataFrame(rows, "report string, header string, data_lines bigint")


def run_all_phases(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Readiness, then audit and summary reports, then the feature table and its export.

    Each phase starts only after the previous one succeeded; an exception stops the run. The
    feature phase reads only raw tables, never the reports.
    """
    readiness = audit.source_readiness(tables).collect()
    report_rows = {r.report: r.data_lines for r in export_reports(tables, f"{root}/reports").collect()}
    require(tables, FEATURE_INPUTS)
    stored = refresh_feature_store(tables, f"{root}/feature_store")
    feature_rows = stored.count()
    export = export_feature_csv(stored, f"{root}/feature_csv")
    csv_rows = read_export_lines(spark, export).count()
    return spark.createDataFrame(
        [
            ("readiness", len(readiness)),
            ("quality_audit_csv", report_rows["quality_audit"]),
            ("eda_summary_csv", report_rows["eda_summary"]),
            ("feature_table", feature_rows),
            ("feature_csv", csv_rows),
        ],
        "artifact string, row_count bigint",
    )
