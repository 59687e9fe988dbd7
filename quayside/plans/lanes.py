"""How long shipping takes from one state to another, with orders still under way counted in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import calendar_day_diff
from quayside.operators.joins import salted_join
from quayside.plans.backlog import LAST_DAY, undelivered_orders
from quayside.plans.features import CleanTables

LANE = ("seller_state", "customer_state")


def order_durations(orders: DataFrame, as_of: str) -> DataFrame:
    """Days from purchase to delivery, or to ``as_of`` for orders that had not ``arrived`` by then.

    Cancelled orders, those called delivered without a date and those that end before they start are left out.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    delivered = F.col("order_delivered_customer_date")
    finished = orders.where((F.col("order_status") == "delivered") & delivered.isNotNull())
    arrived = F.coalesce(delivered < now, F.lit(False))
    return (
        finished.unionByName(undelivered_orders(orders))
        .where(F.col("order_purchase_timestamp") < now)
        .select(
            "order_id",
            "customer_id",
            arrived.cast("long").alias("arrived"),
            calendar_day_diff(F.col("order_purchase_timestamp"), F.when(arrived, delivered).otherwise(now)).alias("days"),
        )
        .where("days >= 0")
    )


def lane_lead_times(clean: CleanTables, as_of: str = f"{LAST_DAY} 00:00:00", share: float = 0.9) -> DataFrame:
    """Per seller state and customer state, the days within which ``share`` (above 0) of the orders arrive.

    Leaving out orders under way would favour the quick ones. They count as not arrived for as long as they have
    been watched: the share still on its way after d days is the product, over all days up to d, of the share of
    orders watched so long that did not arrive that day (the Kaplan-Meier estimate). ``lead_days`` is null where
    too few orders arrived to tell. An order with sellers in several states counts once for each of them.
    """
    sellers = salted_join(clean.stored_items.select("order_id", "seller_id"), clean.sellers.select("seller_id", "seller_state"), "seller_id")
    per_day = (
        order_durations(clean.orders, as_of)
        .join(clean.customers.select("customer_id", "customer_state"), "customer_id")
        .join(sellers.select("order_id", "seller_state").distinct(), "order_id")
        .groupBy(*LANE, "days")
        .agg(F.count("*").alias("orders"), F.sum("arrived").alias("arrived"))
    )
    # A lane has at most one row for each number of days here, however many orders it has.
    by_days = Window.partitionBy(*LANE).orderBy("days")
    watched = F.sum("orders").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    under_way = F.product(1 - F.col("arrived") / F.col("watched")).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        per_day.withColumn("watched", watched)
        .withColumn("under_way", under_way)
        .groupBy(*LANE)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("arrived").alias("arrived_orders"),
            F.min(F.when(1 - F.col("under_way") >= share - 1e-9, F.col("days"))).alias("lead_days"),
        )
    )
