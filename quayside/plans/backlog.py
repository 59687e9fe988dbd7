"""Orders that customers still wait for: how many there were each day, and which are overdue now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import calendar_day_diff
from quayside.plans.features import CleanTables, cohort_orders

OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")
LAST_DAY = "2018-10-17"


def undelivered_orders(orders: DataFrame) -> DataFrame:
    """Cleaned orders on their way: an open status and no delivery time."""
    return orders.where(F.col("order_status").isin(*OPEN_STATUSES) & F.col("order_delivered_customer_date").isNull())


def overdue_open_orders(clean: CleanTables, as_of: str = f"{LAST_DAY} 00:00:00") -> DataFrame:
    """Undelivered orders promised for before ``as_of``, with the customer's state and the sellers.

    ``days_overdue`` counts calendar days. Orders without a known customer have no state, and those
    without items or sellers an empty ``seller_ids``. An order without a carrier date was not handed over.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    overdue = undelivered_orders(clean.orders).where(F.col("order_estimated_delivery_date") < now)
    sellers = (
        clean.items.where(F.col("seller_id") != "").groupBy("order_id").agg(F.array_sort(F.collect_set("seller_id")).alias("sellers"))
    )
    return (
        overdue.join(clean.customers.select("customer_id", "customer_state"), "customer_id", "left")
        .join(sellers, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "order_estimated_delivery_date",
            "order_delivered_carrier_date",
            calendar_day_diff(F.col("order_estimated_delivery_date"), now).alias("days_overdue"),
            "customer_state",
            F.coalesce("sellers", F.array().cast("array<string>")).alias("seller_ids"),
        )
    )


def daily_delivery_backlog(orders: DataFrame, first_day: str = "2016-09-01", last_day: str = LAST_DAY) -> DataFrame:
    """Per day: cleaned orders awaiting delivery when it ended, and those of them past their promise.

    An order waits from its purchase day to the day before its delivery, and is overdue from the day its
    promise passed. Only these changes are counted per day, so an order adds at most four numbers however
    long it waits. Orders with an unknown purchase or promise, cancelled ones and those called delivered
    without a date are left out.
    """
    waiting = undelivered_orders(orders).where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    )
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    bought, promised = F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")
    end = F.coalesce(F.to_date("order_delivered_customer_date"), F.date_add(last, 1))

    def change(day: Column, opened: int, overdue: int) -> Column:
        # What changed before the first day counts from that day on.
        return F.struct(F.greatest(day, first).alias("day"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue"))

    def changes(start: Column, opened: int, overdue: int) -> Column:
        both = F.array(change(start, opened, overdue), change(end, -opened, -overdue))
        return F.when(start < end, both).otherwise(F.slice(both, 1, 0))

    late = F.to_date(F.greatest(bought, promised))
    all_changes = F.concat(changes(F.to_date(bought), 1, 0), changes(late, 0, 1))
    per_day = (
        cohort_orders(orders).unionByName(waiting).select(F.inline(all_changes)).where(F.col("day") <= last)
        .groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue"))
    )
    days = orders.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(per_day, "day", "left").select(
        "day",
        F.coalesce(F.sum("opened").over(so_far), F.lit(0)).cast("long").alias("open_orders"),
        F.coalesce(F.sum("overdue").over(so_far), F.lit(0)).cast("long").alias("overdue_orders"),
    )
