"""Training rows for a daily watch on open orders: what was known each evening, with the later outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.labels import late_flag
from quayside.plans.backlog import LAST_DAY
from quayside.plans.features import CleanTables, cohort_orders, known_items


def open_order_snapshots(clean: CleanTables, first_day: str = "2016-09-01", last_day: str = LAST_DAY) -> DataFrame:
    """One row per order of the feature table and day from ``first_day`` to ``last_day`` that ended with it under way.

    Nothing that happened after the day's end is used, except for the label. ``stage`` is the last step taken by
    then, and ``handover_overdue`` tells whether an item should have been with the carrier. Each order is
    joined once and only then repeated for its days.
    """
    items = clean.stored_items
    known = known_items(items.select("order_id", "product_id", "seller_id"), clean.products, clean.sellers)
    limits = items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("first_limit"))
    orders = (
        cohort_orders(clean.orders)
        .join(clean.customers.select("customer_id"), "customer_id", "left_semi")
        .join(known.select("order_id"), "order_id", "left_semi")
        .join(limits, "order_id")
    )
    bought, delivered = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date")
    start = F.greatest(bought, F.lit(first_day).cast("date"))
    stop = F.least(F.date_sub(delivered, 1), F.lit(last_day).cast("date"))
    days = orders.withColumn("day", F.explode(F.when(start <= stop, F.sequence(start, stop))))
    end = F.date_add("day", 1).cast("timestamp_ntz")
    shipped = F.coalesce(F.col("order_delivered_carrier_date") < end, F.lit(False))
    return days.select(
        "order_id",
        "day",
        F.when(shipped, "shipped").when(F.col("order_approved_at") < end, "approved").otherwise("created").alias("stage"),
        F.datediff("day", bought).alias("days_since_purchase"),
        F.datediff(F.to_date("order_estimated_delivery_date"), "day").alias("days_to_promise"),
        (~shipped & F.coalesce(F.col("first_limit") < end, F.lit(False))).alias("handover_overdue"),
        late_flag(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias("is_late_delivery"),
    )
