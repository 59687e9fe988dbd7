"""Round trips of the real exports, the full run, and wide-table profiling."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from quayside.operators.profiling import null_blank_counts, numeric_medians, numeric_stats
from quayside.plans import features, publishing
from quayside.sources import sinks
from quayside.sources.tables import FEATURE_INPUTS, read_tables


def test_feature_export_round_trip(spark, sf0001):
    raw = read_tables(spark, sf0001, FEATURE_INPUTS)
    fs = features.order_feature_store(raw)
    path = publishing.export_feature_csv(fs, tempfile.mkdtemp(prefix="quayside-export-"))
    data = b"".join(open(f, "rb").read() for f in sorted(glob.glob(os.path.join(path, "part-*"))))
    lines = data.split(b"\r\n")
    assert lines[0].decode() == ",".join(features.FEATURE_COLUMNS) and lines[-1] == b""
    ids = [line.split(b",")[0].decode() for line in lines[1:-1]]
    assert ids == sorted(r.order_id for r in fs.select("order_id").collect())
    numbered = publishing.read_export_lines(spark, path).orderBy("line_number").collect()
    assert [r.line_number for r in numbered] == list(range(1, len(ids) + 1))
    assert [r.order_id for r in numbered] == ids
    back = (
        spark.read.schema(fs.schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("lineSep", "\r\n")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    # Empty text and NULL share an empty field; everything else must come back exactly.
    def norm(df):
        return {tuple("" if v is None else v for v in r) for r in df.collect()}

    assert norm(back) == norm(fs)


def test_wide_table_profiles_in_batches(spark):
    # Made-up wide table: 150 columns split over three aggregate batches of 64.
    cols = [F.lit(i % 7).cast("int").alias(f"c{i}") for i in range(150)]
    df = spark.range(20).select(*cols, F.when(F.col("id") % 2 == 0, F.lit(" ")).alias("s"))
    nb = null_blank_counts("wide", df).collect()
    assert len(nb) == 151 and {r.column_name: r.blank_count for r in nb}["s"] == 10
    stats = numeric_stats("wide", df, numeric_medians({"wide": df})).collect()
    assert len(stats) == 150 and all(r.row_count == 20 for r in stats)
    assert {r.column_name: r.median_value for r in stats}["c3"] == 3.0


def test_versioned_store_lists_current(spark):
    root = tempfile.mkdtemp(prefix="quayside-store-")
    assert sinks.current_version(spark, root) is None
    a = sinks.replace_table(spark.createDataFrame([(1,)], "v int"), root)
    b = sinks.replace_table(spark.createDataFrame([(2,)], "v int"), root)
    assert [r.v for r in sinks.read_current(spark, root).collect()] == [2]
    assert a.count() == 1 and b.count() == 1
