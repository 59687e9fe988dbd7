"""Sinks: versioned replacement, CSV dialect and order, published views, upserts, readiness."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quayside.plans import cleaning, publishing, upserts
from quayside.sources import sinks
from quayside.sources.tables import  read_table, read_tables
from tests.oracle import bag


def _read_parts(path: str) -> bytes:
    return b"".join(open(f, "rb").read() for f in sorted(glob.glob(os.path.join(path, "part-*"))))


def test_sorted_export_dialect_and_order(spark):
    # Made-up rows exercising quoting, edge spaces, NULL and empty text.
    rows = [
        ("b", ' padded ', 1.5, None),
        ("a", 'has,comma', 2.0, "2018-01-02 03:04:05"),
        ("c", 'has "quote"', None, None),
        ("d", "line\nbreak", 0.0, None),
        ("e", "", 1.0, None),
    ]
    df = spark.createDataFrame(rows, "order_id string, text string, x double, ts string").select(
        "order_id", "text", F.col("x").cast("decimal(14,2)").alias("x"), F.col("ts").cast("timestamp_ntz").alias("ts")
    ).repartition(3)
    root = tempfile.mkdtemp(prefix="quayside-export-")
    path = sinks.export_csv(df, root, sort_by=["order_id"])
    data = _read_parts(path)
    assert data.startswith(b"order_id,text,x,ts\r\n")
    assert data.endswith(b"\r\n")
    body = data.split(b"\r\n")[1:-1]
    assert body == [
        b'a,"has,comma",2.00,2018-01-02 03:04:05',
        b"b, padded ,1.50,",
        b'c,"has ""quote""",,',
        b'd,"line\nbreak",0.00,',
        b"e,,1.00,",
    ]
    lines = publishing.read_export_lines(spark, path).orderBy("line_number").collect()
    assert [r.line_number for r in lines] == [1, 2, 3, 4, 5]
    assert [r.order_id for r in lines] == ["a", "b", "c", "d", "e"]
    assert [r.csv_line for r in lines] == [line.decode() for line in body]
    assert sinks.current_export(spark, root) == path


def test_empty_export_keeps_header(spark):
    df = spark.createDataFrame([], "order_id string, v int")
    path = sinks.export_csv(df, tempfile.mkdtemp(prefix="quayside-export-"), sort_by=["order_id"])
    assert _read_parts(path) == b"order_id,v\r\n"
    report = sinks.export_csv(df, tempfile.mkdtemp(prefix="quayside-export-"))
    assert _read_parts(report) == b"order_id,v\r\n"


def test_failed_validation_keeps_previous_version(spark):
    root = tempfile.mkdtemp(prefix="quayside-table-")
    good = spark.createDataFrame([("o1", 1), ("o2", 2)], "order_id string, v int")
    first = sinks.replace_table(good, root, validate=lambda s: sinks.assert_unique(s, ["order_id"]))
    bad = spark.createDataFrame([("o1", 1), ("o1", 3)], "order_id string, v int")
    with pytest.raises(sinks.ValidationError):
        sinks.replace_table(bad, root, validate=lambda s: sinks.assert_unique(s, ["order_id"]))
    assert bag(sinks.read_current(spark, root).collect()) == bag(first.collect())
    # A version folder written without being published (a stopped run) is never read.
    version, path = sinks.new_version_path(root)
    bad.write.parquet(path)
    assert bag(sinks.read_current(spark, root).collect()) == bag(good.collect())


def test_feature_store_refresh_is_repeatable(spark, sf0001):
    raw = read_tables(spark, sf0001, publishing.FEATURE_INPUTS)
    root = tempfile.mkdtemp(prefix="quayside-fs-")
    first = publishing.refresh_feature_store(raw, root)
    second = publishing.refresh_feature_store(raw, root)
    assert first.count() > 0
    assert bag(first.collect()) == bag(second.collect())
    assert bag(sinks.read_current(spark, root).collect()) == bag(second.collect())


def test_fixed_export_folder_holds_the_last_complete_export(spark, monkeypatch):
    # Made-up exports of one row each.
    def export(number):
        return sinks.export_csv(spark.createDataFrame([("a", number)], "order_id string, v int"), root, sort_by=["order_id"])

    root = tempfile.mkdtemp(prefix="quayside-export-")
    assert sinks.current_export(spark, root) is None
    assert export(1) == export(2) == f"{root}/current"
    assert _read_parts(f"{root}/current") == b"order_id,v\r\na,2\r\n"

    rename = sinks._rename

    def stop_before_the_second(spark, old, new):
        if "incoming" in old:
            raise KeyboardInterrupt
        rename(spark, old, new)

    monkeypatch.setattr(sinks, "_rename", stop_before_the_second)
    with pytest.raises(KeyboardInterrupt):
        export(3)
    monkeypatch.undo()
    assert not os.path.exists(f"{root}/current")
    assert sinks.current_export(spark, root) == f"{root}/current"
    assert _read_parts(f"{root}/current") == b"order_id,v\r\na,3\r\n"
    export(4)
    assert _read_parts(f"{root}/current") == b"order_id,v\r\na,4\r\n"


def test_swapped_lines_of_an_export_show(spark):
    folder = tempfile.mkdtemp(prefix="quayside-lines-")
    # A made-up export over two files with two lines in the wrong order and a line ending inside quotes.
    for part, text in enumerate([b'order_id,v\r\nb,1\r\na,2\r\n"c\r\n""d""",3\r\n', b"e,4\r\n"]):
        with open(f"{folder}/part-{part}.csv", "wb") as file:
            file.write(text)
    lines = [tuple(r) for r in publishing.read_export_lines(spark, folder).orderBy("line_number").collect()]
    assert lines == [(1, "b", "b,1"), (2, "a", "a,2"), (3, 'c\r\n"d"', '"c\r\n""d""",3'), (4, "e", "e,4")]


def test_lines_without_quoted_endings_are_numbered_in_place(spark, monkeypatch):
    # A made-up export over three files, one of them empty. No text needs a running total of quotes.
    monkeypatch.setattr(publishing, "running_totals", None)
    folder = tempfile.mkdtemp(prefix="quayside-lines-")
    for part, text in enumerate([b'order_id,v\r\nb,1\r\n"a,""",2\r\n', b"", b"c,3\r\nd,4\r\n"]):
        with open(f"{folder}/part-{part}.csv", "wb") as file:
            file.write(text)
    lines = [tuple(r) for r in publishing.read_export_lines(spark, folder).orderBy("line_number").collect()]
    assert lines == [(1, "b", "b,1"), (2, 'a,"', '"a,""",2'), (3, "c", "c,3"), (4, "d", "d,4")]


def test_failed_build_leaves_the_named_tables(spark, sf0001, monkeypatch):
    raw = read_tables(spark, sf0001, publishing.FEATURE_INPUTS)
    root = tempfile.mkdtemp(prefix="quayside-clean-")
    publishing.publish_clean_tables(raw, root)
    before = bag(spark.table("clean_orders").collect())
    fewer = raw | {"shop_orders": raw["shop_orders"].limit(5)}
    with monkeypatch.context() as patch:
        # Sellers are made to fail after the orders are stored.
        patch.setitem(publishing.CLEAN_TABLE_KEYS, "clean_sellers", ("seller_state",))
        with pytest.raises(sinks.ValidationError):
            publishing.publish_clean_tables(fewer, root)
    assert bag(spark.newSession().table("clean_orders").collect()) == before
    publishing.publish_clean_tables(fewer, root)
    assert spark.newSession().table("clean_orders").count() <= 5


def test_clean_tables_are_published_by_name(spark, sf0001):
    raw = read_tables(spark, sf0001, publishing.FEATURE_INPUTS)
    counts = {r.table_name: r.row_count for r in publishing.publish_clean_tables(raw, tempfile.mkdtemp(prefix="quayside-clean-")).collect()}
    assert set(counts) == set(publishing.CLEAN_TABLE_KEYS)
    for name, n in counts.items():
        assert spark.newSession().table(name).count() == n
    assert bag(spark.table("clean_orders").collect()) == bag(cleaning.clean_orders(raw["shop_orders"]).collect())


def test_upserts_equal_cleaning_and_replays_change_nothing(spark, odd):
    raw = read_table(spark, odd, "shop_orders")
    early = F.col("order_purchase_timestamp") < F.lit("2018-01-01").cast("timestamp_ntz")
    root = tempfile.mkdtemp(prefix="quayside-upsert-")
    upserts.merge_load(raw.where(early), root, "shop_orders")
    late = raw.where(~F.coalesce(early, F.lit(False)))
    kept = upserts.merge_load(late, root, "shop_orders")
    assert bag(upserts.cleaned(kept, "shop_orders").collect()) == bag(cleaning.clean_orders(raw).collect())
    again = upserts.merge_load(late, root, "shop_orders")
    assert bag(again.collect()) == bag(kept.collect())
    # Loading in the other order gives the same store.
    root2 = tempfile.mkdtemp(prefix="quayside-upsert-")
    upserts.merge_load(late, root2, "shop_orders")
    other = upserts.merge_load(raw.where(early), root2, "shop_orders")
    assert bag(other.collect()) == bag(kept.collect())


def test_a_load_rewrites_only_its_buckets(spark, sf0001):
    def files():
        return {file: os.stat(file).st_mtime_ns for folder in upserts.current_buckets(spark, root)[1].values() for file in glob.glob(f"{folder}/part-*")}

    raw = read_table(spark, sf0001, "shop_orders")
    root = tempfile.mkdtemp(prefix="quayside-upsert-")
    upserts.merge_load(raw, root, "shop_orders")
    before = files()
    # A made-up load: one order again, bought earlier than before.
    one = raw.where("order_status = 'delivered' AND order_purchase_timestamp > '2017-01-01'").limit(1)
    load = spark.createDataFrame(one.withColumn("order_purchase_timestamp", F.lit("2016-01-01").cast("timestamp_ntz")).collect(), raw.schema)
    kept = upserts.merge_load(load, root, "shop_orders")
    after = files()
    assert len(before) >= upserts.LEAST_BUCKETS and len(before.items() - after.items()) == len(after.items() - before.items()) == 1
    assert bag(upserts.cleaned(kept, "shop_orders").collect()) == bag(cleaning.clean_orders(raw.union(load)).collect())
    assert upserts.merge_load(raw.limit(0), root, "shop_orders").count() == kept.count()


def test_replayed_loads_change_nothing(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/order_payments.parquet")
    first = raw.where("payment_sequential = 1")
    root = tempfile.mkdtemp(prefix="quayside-upserts-")
    upserts.merge_load(first, root, "order_payments")
    both = upserts.merge_load(raw, root, "order_payments").count()
    assert upserts.merge_load(first, root, "order_payments").count() == both > first.select("order_id").distinct().count()


def test_export_numbers_every_line_once(spark):
    # Made-up ids: enough rows to outgrow the sample that ranges are drawn from, one that equals
    # the header's first field and one with a line ending.
    rows = spark.range(60_000).select(F.md5(F.col("id").cast("string")).alias("order_id"), F.col("id").alias("x"))
    odd = spark.createDataFrame([("order_id", -1), ("a\r\nb", -2)], "order_id string, x long")
    path = sinks.export_csv(rows.union(odd), tempfile.mkdtemp(prefix="quayside-export-"), sort_by=["order_id"])
    lines = publishing.read_export_lines(spark, path)
    stats = lines.agg(F.count("*"), F.countDistinct("line_number"), F.max("line_number")).first()
    assert tuple(stats) == (60_002,) * 3
    assert lines.where(F.col("order_id").isin("order_id", "a\r\nb")).count() == 2
