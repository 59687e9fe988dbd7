"""Running counters maintained by streaming aggregations.

Each counter is a streaming ``groupBy`` whose state lives in the state store; no watermark is
set, because a row may arrive arbitrarily late and must still land in its own group. Counts
are additive, so per-key partial sums combine map-side and a hot status value or date costs
one state entry, not one per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.labels import late_flag
from quayside.functions.text import is_malformed_state, normalize_text, trim_spaces
from quayside.streaming.changelog import BYTES_PER_BATCH, latest_rows, run_to_change_log, table_stream


def status_counts_stream(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("order_delivered_customer_date").isNull().cast("long")).alias("missing_delivery_date"),
    )


def streaming_status_counts(spark: SparkSession, folder: str, root: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Raw orders per stored status value and those without a delivery date, kept current."""
    stream = table_stream(spark, folder, "shop_orders", bytes_per_batch)
    run_to_change_log(status_counts_stream(stream), root)
    latest = latest_rows(spark, root, ["order_status"], "order_status string, orders long, missing_delivery_date long")
    return latest.select("order_status", F.col("orders").cast("long"), F.col("missing_delivery_date").cast("long"))


def daily_stream(orders: DataFrame) -> DataFrame:
    """Per purchase date and trimmed order id: raw, delivered and late rows."""
    late = late_flag(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(
            F.to_date("order_purchase_timestamp").alias("purchase_date"),
            normalize_text("order_id").alias("order_key"),
        )
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.sum((F.lower(trim_spaces("order_status")) == "delivered").cast("long")).alias("delivered_rows"),
            F.sum(late.cast("long")).alias("late_rows"),
        )
    )


def streaming_daily_orders(spark: SparkSession, folder: str, root: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Daily raw rows, distinct orders, delivered and late rows by purchase date, kept current.

    State is kept per (date, order id) so distinct orders stay exact; the daily totals are one
    more aggregation over the merged state.
    """
    stream = table_stream(spark, folder, "shop_orders", bytes_per_batch)
    run_to_change_log(daily_stream(stream), root)
    latest = latest_rows(
        spark,
        root,
        ["purchase_date", "order_key"],
        "purchase_date date, order_key string, raw_rows long, delivered_rows long, late_rows long",
    )
    return latest.groupBy("purchase_date").agg(
        F.sum("raw_rows").cast("long").alias("raw_rows"),
        F.count("order_key").cast("long").alias("distinct_orders"),
        F.coalesce(F.sum("delivered_rows"), F.lit(0)).cast("long").alias("delivered_rows"),
        F.coalesce(F.sum("late_rows"), F.lit(0)).cast("long").alias("late_rows"),
    )


def _measures(df: DataFrame, pairs) -> DataFrame:
    """Long rows ``metric, key, n`` from (metric, key column, count column) triples."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), k.cast("string").alias("key"), n.cast("long").alias("n")) for m, k, n in pairs])
        ).alias("m")
    ).select("m.*")


def defect_measures(spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """One stream of ``metric, key, n`` rows from the five raw tables, in any interleaving."""
    none = F.lit(None).cast("string")
    one = F.lit(1)
    cust = table_stream(spark, folder, "customers", bytes_per_batch)
    sell = table_stream(spark, folder, "sellers", bytes_per_batch)
    items = table_stream(spark, folder, "order_items", bytes_per_batch)
    orders = table_stream(spark, folder, "shop_orders", bytes_per_batch)
    prods = table_stream(spark, folder, "products", bytes_per_batch)
    parts = [
        _measures(cust, [("customer_state", none, is_malformed_state("customer_state"))]),
        _measures(sell, [("seller_state", none, is_malformed_state("seller_state")), ("seller_key", F.col("seller_id"), one)]),
        _measures(
            items,
            [
                ("price", none, F.col("price") < 0),
                ("freight_value", none, F.col("freight_value") < 0),
                ("item_order", F.col("order_id"), one),
                ("item_product", F.col("product_id"), one),
                ("item_seller", F.col("seller_id"), one),
            ],
        ),
        _measures(
            orders,
            [
                ("delivery_dates", none, F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))),
                ("order_key", F.col("order_id"), one),
            ],
        ),
        _measures(prods, [("product_key", F.col("product_id"), one)]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("metric", "key").agg(F.sum(F.coalesce("n", F.lit(0))).alias("n"))


def defects_from_measures(measures: DataFrame) -> DataFrame:
    """The eight defect counts from merged per-key measures; orphans are recomputed each time."""
    spark = measures.sparkSession
    simple = measures.where(F.col("key").isNull() & F.col("metric").isin(
        "customer_state", "seller_state", "price", "freight_value", "delivery_dates"
    )).groupBy("metric").agg(F.sum("n").alias("n"))
    frames = [simple]
    for child, parent, name in (
        ("item_order", "order_key", "orphan_order_id"),
        ("item_product", "product_key", "orphan_product_id"),
        ("item_seller", "seller_key", "orphan_seller_id"),
    ):
        kids = measures.where(F.col("metric") == child).select("key", "n")
        parents = measures.where((F.col("metric") == parent) & F.col("key").isNotNull()).select("key").distinct()
        orphans = kids.join(parents, "key", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
        frames.append(orphans.select(F.lit(name).alias("metric"), "n"))
    found = frames[0]
    for f in frames[1:]:
        found = found.unionByName(f)
    names = spark.createDataFrame(
        [
            ("customers", "customer_state", "customer_state"),
            ("sellers", "seller_state", "seller_state"),
            ("order_items", "price", "price"),
            ("order_items", "freight_value", "freight_value"),
            ("shop_orders", "delivery_dates", "delivery_dates"),
            ("order_items", "orphan_order_id", "orphan_order_id"),
            ("order_items", "orphan_product_id", "orphan_product_id"),
            ("order_items", "orphan_seller_id", "orphan_seller_id"),
        ],
        "table_name string, column_name string, metric string",
    )
    return names.join(F.broadcast(found), "metric", "left").select(
        "table_name", "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("count")
    )


def streaming_defect_counters(spark: SparkSession, folder: str, root: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """The eight raw defect counts, kept current as rows of five tables stream in."""
    run_to_change_log(defect_measures(spark, folder, bytes_per_batch), root)
    merged = latest_rows(spark, root, ["metric", "key"], "metric string, key string, n long")
    return defects_from_measures(merged)
