"""Streams must end equal to the batch jobs, whatever the batch sizes and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.plans import cleaning, features, insights
from quayside.sources.tables import read_table, read_tables
from quayside.streaming import cleaning as stream_cleaning
from quayside.streaming import changelog, counters, features as stream_features
from tests.oracle import bag

TABLES = (
    "shop_orders",
    "order_items",
    "customers",
    "products",
    "sellers",
    "order_payments",
    "product_category_translation",
)

ONE_FILE = 1
"""Bytes per batch that let every file be a batch of its own."""


def split_tables(source: str, parts: int, keep_parts: int | None = None, target: str | None = None) -> str:
    """Copy each table into a folder of ``parts`` files in stored row order (optionally only the first few)."""
    target = target or tempfile.mkdtemp(prefix="quayside-stream-src-")
    for name in TABLES:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        folder = os.path.join(target, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        step = max(1, -(-table.num_rows // parts))
        chunks = [table.slice(i, step) for i in range(0, table.num_rows, step)]
        for i, chunk in enumerate(chunks):
            if keep_parts is not None and i >= keep_parts:
                break
            path = os.path.join(folder, f"part-{i:05d}.parquet")
            if not os.path.exists(path):
                pq.write_table(chunk, path)
    return target


@pytest.fixture(scope="module")
def split_sf001(sf001):
    return split_tables(sf001, 4)


def test_order_dedup_stream_equals_batch_cleaning(spark, split_sf001, sf001):
    root = tempfile.mkdtemp(prefix="quayside-stream-")
    got = stream_cleaning.streaming_order_dedup(spark, split_sf001, root, ONE_FILE)
    assert spark.read.parquet(f"{root}/changes").select("__batch_id").distinct().count() == 4
    assert bag(got.collect()) == bag(cleaning.clean_orders(read_table(spark, sf001, "shop_orders")).collect())


def test_item_dedup_stream_resumes_after_stop(spark, sf001):
    src = split_tables(sf001, 5, keep_parts=2)
    root = tempfile.mkdtemp(prefix="quayside-stream-")
    first = stream_cleaning.streaming_item_dedup(spark, src, root, ONE_FILE).count()
    assert first > 0
    split_tables(sf001, 5, target=src)
    got = stream_cleaning.streaming_item_dedup(spark, src, root, ONE_FILE)
    assert bag(got.collect()) == bag(cleaning.clean_order_items(read_table(spark, sf001, "order_items")).collect())
    again = stream_cleaning.streaming_item_dedup(spark, src, root, ONE_FILE)
    assert bag(again.collect()) == bag(got.collect())


def test_status_and_daily_counters_equal_batch(spark, split_sf001, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    status = counters.streaming_status_counts(spark, split_sf001, tempfile.mkdtemp(prefix="quayside-stream-"), ONE_FILE)
    assert bag(status.collect()) == bag(insights.status_breakdown(orders).collect())
    daily = counters.streaming_daily_orders(spark, split_sf001, tempfile.mkdtemp(prefix="quayside-stream-"), ONE_FILE)
    expected = orders.where(F.col("order_purchase_timestamp").isNotNull()).groupBy(
        F.to_date("order_purchase_timestamp").alias("purchase_date")
    ).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(F.nullif(F.btrim("order_id", F.lit(" ")), F.lit(""))).alias("distinct_orders"),
        F.count_if(F.lower(F.btrim("order_status", F.lit(" "))) == "delivered").alias("delivered_rows"),
        F.count_if(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late_rows"),
    )
    assert bag(daily.collect()) == bag(expected.collect())


def test_feature_store_stream_equals_batch(spark, sf0001):
    src = split_tables(sf0001, 3)
    got = stream_features.streaming_feature_store(spark, src, tempfile.mkdtemp(prefix="quayside-stream-"), ONE_FILE)
    assert bag(got.collect()) == bag(features.order_feature_store(read_tables(spark, sf0001, TABLES)).collect())


def test_best_rows_aggregate_equals_window(spark, odd):
    for table in ("shop_orders", "order_items", "customers", "products", "sellers", "order_payments"):
        raw = read_table(spark, odd, table)
        n = len(cleaning.RULES[table].key_columns())
        by_agg = cleaning.best_rows(raw, table).drop(*[f"__k{i}" for i in range(n)])
        by_window = cleaning.kept_raw_rows(raw, table)
        assert bag(by_agg.collect()) == bag(by_window.collect()), table


def test_batch_written_twice_counts_once(spark):
    from quayside.streaming.changelog import ATTEMPT, BATCH, appended_rows

    root = tempfile.mkdtemp(prefix="quayside-replay-")
    for attempt, batch in (("a", 0), ("b", 0), ("c", 1)):
        rows = spark.range(3).withColumn(BATCH, F.lit(batch).cast("long")).withColumn(ATTEMPT, F.lit(attempt))
        rows.write.mode("append").parquet(f"{root}/changes")
    assert appended_rows(spark, root).count() == 6


def test_readers_merge_a_snapshot_and_the_batches_after_it(spark, monkeypatch):
    from quayside.sources import sinks
    from quayside.streaming import changelog

    root, schema = tempfile.mkdtemp(prefix="quayside-log-"), "k string, n long"

    def log(batch, rows):
        # Made-up changes; a batch may be written twice after a stop.
        tagged = spark.createDataFrame(rows, schema).withColumn(changelog.BATCH, F.lit(batch).cast("long"))
        tagged.write.mode("append").partitionBy(changelog.BATCH).parquet(f"{root}/changes")

    def latest():
        return {r.k: r.n for r in changelog.latest_rows(spark, root, ["k"], schema).collect()}

    assert latest() == {}
    log(0, [("a", 1), (None, 5)])
    log(1, [("a", 2), ("b", 1)])
    log(1, [("a", 2), ("b", 1)])
    assert latest() == {"a": 2, "b": 1, None: 5}

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "publish_version", stop)
        with pytest.raises(KeyboardInterrupt):
            changelog.condense(spark, root, ["k"], schema)
    assert latest() == {"a": 2, "b": 1, None: 5}

    changelog.condense(spark, root, ["k"], schema)
    log(2, [("b", 7)])
    assert latest() == {"a": 2, "b": 7, None: 5}
    assert [r.k for r in changelog._tail(spark, root, schema)[1].collect()] == ["b"]

    monkeypatch.setattr(changelog, "MOST_TAIL_BATCHES", 0)
    assert latest() == {"a": 2, "b": 7, None: 5} and changelog._tail(spark, root, schema)[1].isEmpty()


def test_log_of_one_batch_is_read_without_a_shuffle(spark):
    root = tempfile.mkdtemp(prefix="quayside-log-")
    rows = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    tagged = rows.withColumn(changelog.BATCH, F.lit(0).cast("long")).withColumn(changelog.ATTEMPT, F.lit("first"))
    tagged.write.partitionBy(changelog.BATCH).parquet(f"{root}/changes")
    latest = changelog.latest_rows(spark, root, ["k"], "k string, v int")
    assert bag(latest.collect()) == bag(rows.collect())
    assert "Aggregate" not in latest._jdf.queryExecution().toString()
