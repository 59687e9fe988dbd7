"""What was known about a seller when an order was placed: deliveries so far and how many were late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.labels import late_flag
from quayside.operators.timeline import running_totals
from quayside.plans.features import CleanTables, cohort_orders, known_items

PURCHASE, DELIVERY = 0, 1
"""Kinds of events. At equal times purchases come first: a delivery counts only from the next moment on."""

SELLER_TRACK_RECORD_SQL = """
WITH sales AS (
  SELECT DISTINCT seller_id, order_id, order_purchase_timestamp AS bought, order_delivered_customer_date AS delivered, is_late_delivery AS late
  FROM item_dimensions JOIN feature_store USING (order_id) JOIN clean_orders USING (order_id, order_purchase_timestamp)
)
SELECT a.order_id, a.seller_id, count(b.order_id)::BIGINT AS known_orders, coalesce(sum(b.late), 0)::BIGINT AS known_late_orders,
       coalesce(sum(b.late), 0)::DOUBLE / nullif(count(b.order_id), 0)::DOUBLE AS known_late_share
FROM sales a LEFT JOIN sales b ON b.seller_id = a.seller_id AND b.order_id <> a.order_id AND b.delivered < a.bought
GROUP BY a.order_id, a.seller_id
"""
"""The same by comparing each sale with all others of its seller, over the feature build's tables as views."""


def labelled_sales(clean: CleanTables) -> DataFrame:
    """Each labelled order once per seller of its known items, with its times and label."""
    orders = cohort_orders(clean.orders).join(clean.customers.select("customer_id"), "customer_id", "left_semi")
    sellers = known_items(clean.stored_items.select("order_id", "product_id", "seller_id"), clean.products, clean.sellers)
    return orders.join(sellers.select("order_id", "seller_id").distinct(), "order_id").select(
        "order_id",
        "seller_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        late_flag(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).cast("long").alias("late"),
    )


def seller_track_record(clean: CleanTables, parts: int | None = None) -> DataFrame:
    """Per labelled order and seller: ``known_orders``, ``known_late_orders`` and ``known_late_share``.

    Only the seller's other orders delivered strictly before this purchase count, because later outcomes
    were not known yet. Purchases and deliveries are put into one timeline per seller, and each purchase
    takes the running totals of the deliveries before it. The share is null without any known order.
    """
    sales = labelled_sales(clean)
    event = F.explode(
        F.array(
            F.struct(F.col("order_purchase_timestamp").alias("at"), F.lit(PURCHASE).alias("kind"), F.lit(0).cast("long").alias("known")),
            F.struct(F.col("order_delivered_customer_date").alias("at"), F.lit(DELIVERY).alias("kind"), F.lit(1).cast("long").alias("known")),
        )
    )
    own = (F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")).cast("long").alias("own")
    events = sales.select("order_id", "seller_id", "late", own, event.alias("event")).select(
        "order_id", "seller_id", "late", "own", "event.*", (F.col("event.known") * F.col("late")).alias("known_late")
    )
    totals = running_totals(events, "seller_id", ["at", "kind", "order_id"], ["known", "known_late"], parts)
    # An order stamped as delivered before its purchase is among those totals, but tells nothing about itself.
    known = F.col("known_before") - F.col("own")
    late = F.col("known_late_before") - F.col("own") * F.col("late")
    return totals.where(F.col("kind") == PURCHASE).select(
        "order_id",
        "seller_id",
        known.alias("known_orders"),
        late.alias("known_late_orders"),
        F.when(known > 0, late.cast("double") / known).alias("known_late_share"),
    )
