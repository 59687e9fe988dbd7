"""Reports over the cleaned tables and the feature table, for logistics and data owners.

Grouped counts that need "distinct orders per group" aggregate twice (per group and order, then
per group) instead of using ``count(DISTINCT)``: both levels combine map-side, so a seller or
customer holding a large share of rows never sends all of them to one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import calendar_day_diff, micros_since_epoch
from quayside.functions.text import normalize_text, trim_spaces
from quayside.operators.history import DEFAULT_ROWS_PER_SPLIT, sequence_history
from quayside.operators.integrity import repeated_keys
from quayside.plans import features
from quayside.plans.cleaning import kept_raw_rows, normalized_translation
from quayside.plans.features import CleanTables
from quayside.session import materialize

TOP_K = 10


def _share(num, den):
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den.cast("double"))


def status_breakdown(orders: DataFrame) -> DataFrame:
    """Raw orders per stored status value (no trimming or case folding), most frequent first."""
    return (
        orders.groupBy("order_status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("order_delivered_customer_date").isNull()).alias("missing_delivery_date"),
        )
        .orderBy(F.col("orders").desc(), F.col("order_status").asc_nulls_last())
    )


def _visit_rows(orders: DataFrame, customers: DataFrame) -> DataFrame:
    joined = orders.join(customers, "customer_id", "inner").where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    )
    return joined


def _visit_order(rows: DataFrame) -> list[Column]:
    """A total order of one person's visits: purchase time, order id, then everything else."""
    first = ["order_purchase_timestamp", "order_id"]
    return [F.col(c).asc_nulls_last() for c in first + [c for c in rows.columns if c not in first]]


def visit_sequence_full(
    orders: DataFrame, customers: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT
) -> DataFrame:
    """Visit number and days since the previous delivered order, per raw stable customer id.

    Raw rows join on exactly equal ``customer_id``, so repeated customer records multiply orders,
    and all rows without a stable id form one group. That group and other hot ids are split by
    rank (see :mod:`quayside.operators.history`), so no single task holds them whole.
    """
    rows = _visit_rows(orders, customers)
    seq = sequence_history(
        rows,
        key="customer_unique_id",
        order=_visit_order(rows),
        time_col="order_purchase_timestamp",
        rows_per_split=rows_per_split,
    )
    return seq.select(
        "order_id",
        "customer_unique_id",
        F.col("seq_number").alias("visit_number"),
        calendar_day_diff(F.col("seq_prev_time"), F.col("order_purchase_timestamp")).alias("days_since_prior"),
        "order_purchase_timestamp",
    )


def visit_sequence_top20(orders: DataFrame, customers: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` visit rows by stable id, purchase time, order id and visit number.

    The first rows in this order hold every person's visits from the first one on, so only these
    ``k`` rows have to be numbered.
    """
    rows = _visit_rows(orders, customers)
    person = F.col("customer_unique_id").asc_nulls_last()
    first = rows.orderBy(person, *_visit_order(rows)).limit(k)
    visits = Window.partitionBy("customer_unique_id").orderBy(*_visit_order(rows))
    purchased = F.col("order_purchase_timestamp")
    numbered = first.select(
        "*",
        F.row_number().over(visits).alias("visit_number"),
        calendar_day_diff(F.lag(purchased).over(visits), purchased).alias("days_since_prior"),
    )
    return numbered.orderBy(person, "visit_number").select("order_id", "visit_number", "days_since_prior")


def orders_without_customer(clean: CleanTables) -> DataFrame:
    """Cleaned orders whose customer id matches no cleaned customer (the feature build drops them)."""
    return clean.orders.join(clean.customers.select("customer_id"), "customer_id", "left_anti").select(
        "order_id", "customer_id", "order_status"
    )


def hidden_delivered_orders(raw_orders: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Orders some raw copy shows as delivered while the kept cleaned row is not delivered."""
    groups = (
        raw_orders.select(trim_spaces("order_id").alias("order_id"), "order_status")
        .where(F.col("order_id") != "")
        .groupBy("order_id")
        .agg(
            F.count_if(F.lower(trim_spaces("order_status")) == "delivered").alias("delivered_copies"),
            F.count(F.lit(1)).alias("raw_rows"),
        )
        .where(F.col("delivered_copies") > 0)
    )
    kept = clean_orders.where(F.coalesce(F.col("order_status") != "delivered", F.lit(True))).select(
        "order_id",
        F.col("order_status").alias("kept_status"),
        F.col("order_purchase_timestamp").alias("kept_purchase"),
    )
    return groups.join(kept, "order_id", "inner").select(
        "order_id", "kept_status", "kept_purchase", F.col("delivered_copies").cast("long"), F.col("raw_rows").cast("long")
    )


def cohort_funnel(clean: CleanTables) -> DataFrame:
    """Orders remaining after each cleaning, cohort and join step of the feature build."""
    items = clean.items.select("order_id", "product_id", "seller_id")
    known = features.known_items(materialize(items, "item_keys"), clean.products, clean.sellers)
    with_items = known.select("order_id").distinct().withColumn("__items", F.lit(True))
    custs = clean.customers.select("customer_id").withColumn("__cust", F.lit(True))
    o = clean.orders
    delivered = F.coalesce(F.col("order_status") == "delivered", F.lit(False))
    dated = (
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    flagged = (
        o.join(custs, "customer_id", "left")
        .join(with_items, "order_id", "left")
        .select(
            delivered.alias("d"),
            (delivered & dated).alias("k"),
            (delivered & dated & F.coalesce("__cust", F.lit(False))).alias("c"),
            (delivered & dated & F.coalesce("__cust", F.lit(False)) & F.coalesce("__items", F.lit(False))).alias("i"),
        )
    )
    counts = flagged.agg(
        F.count(F.lit(1)).alias("s2"),
        F.count_if("d").alias("s3"),
        F.count_if("k").alias("s4"),
        F.count_if("c").alias("s5"),
        F.count_if("i").alias("s6"),
    )
    raw = clean.raw["shop_orders"].agg(F.count(F.lit(1)).alias("s1"))
    both = raw.select("s1", *[F.lit(None).cast("long").alias(f"s{i}") for i in range(2, 7)]).unionByName(
        counts.select(F.lit(None).cast("long").alias("s1"), *[f"s{i}" for i in range(2, 7)])
    ).agg(*[F.max(f"s{i}").alias(f"s{i}") for i in range(1, 7)])
    steps = ["raw_rows", "clean_orders", "delivered", "known_dates", "customer_matched", "items_matched"]
    return both.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).cast("int").alias("step_number"),
                        F.lit(name).alias("step"),
                        F.col(f"s{i + 1}").cast("long").alias("orders"),
                    )
                    for i, name in enumerate(steps)
                ]
            )
        )
    )


def feature_store_checks(fs: DataFrame) -> DataFrame:
    """Invariant violations of the feature table, one row per rule; all zero on correct output."""
    money = None
    for c in ("item_value_capped", "freight_value_capped", "avg_item_price_capped", "payment_value", "prior_three_order_value"):
        cond = F.col(c) < 0
        money = cond if money is None else (money | cond)
    flags = {
        "label_binary": ~F.coalesce(F.col("is_late_delivery").isin(0, 1), F.lit(False)),
        "money_non_negative": F.coalesce(money, F.lit(False)),
        "items_positive": F.coalesce(F.col("item_count") < 1, F.lit(True)),
        "calendar_range": ~F.coalesce(
            F.col("purchase_month").between(1, 12) & F.col("purchase_day_of_week").between(0, 6), F.lit(False)
        ),
        "history_consistent": (
            ((F.col("prior_customer_orders") == 0) & F.col("days_since_prior_purchase").isNotNull())
            | ((F.col("prior_customer_orders") != 0) & F.col("days_since_prior_purchase").isNull())
        ),
    }
    per_order = fs.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.coalesce(v, F.lit(False))).alias(k) for k, v in flags.items()]
    )
    totals = per_order.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("order_id_unique"),
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in flags],
    )
    rules = ["order_id_unique", *flags]
    return totals.select(
        F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules]))
    )


class RepeatedKeyError(RuntimeError):
    """A cleaned table or the feature table repeats a key value."""


KEY_CHECKS = (
    ("clean_orders", ("order_id",)),
    ("clean_order_items", ("order_id", "order_item_id")),
    ("clean_customers", ("customer_id",)),
    ("clean_products", ("product_id",)),
    ("clean_sellers", ("seller_id",)),
    ("clean_order_payments", ("order_id", "payment_sequential")),
    ("order_feature_store", ("order_id",)),
)


def key_repeats(frames: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, key_columns, repeated_keys`` for each checked result."""
    out = None
    for name, cols in KEY_CHECKS:
        r = repeated_keys(frames[name], [F.col(c) for c in cols]).select(
            F.lit(name).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"), "repeated_keys"
        )
        out = r if out is None else out.unionByName(r)
    return out


def clean_key_assertions(clean: CleanTables, fs: DataFrame) -> DataFrame:
    """Count repeated keys in every cleaned table and the feature table; fail if any repeats."""
    frames = {
        "clean_orders": clean.orders,
        "clean_order_items": clean.items,
        "clean_customers": clean.customers,
        "clean_products": clean.products,
        "clean_sellers": clean.sellers,
        "clean_order_payments": clean.payments,
        "order_feature_store": fs,
    }
    report = key_repeats(frames)
    rows = report.collect()
    bad = [f"{r.table_name}({r.key_columns}) x{r.repeated_keys}" for r in rows if r.repeated_keys]
    if bad:
        raise RepeatedKeyError("Repeated keys: " + ", ".join(bad))
    return report.sparkSession.createDataFrame(rows, report.schema)


def seller_late_rate(clean: CleanTables) -> DataFrame:
    """Per seller over labelled orders: items, orders, late orders and the late share."""
    items = materialize(clean.items.select("order_id", "product_id", "seller_id"), "item_keys")
    labelled = features.labelled_with_customer(clean).select("order_id", "is_late_delivery")
    per_pair = (
        features.known_items(items, clean.products, clean.sellers)
        .join(labelled, "order_id", "inner")
        .groupBy("seller_id", "order_id")
        .agg(F.count(F.lit(1)).alias("items"), F.max("is_late_delivery").alias("late"))
    )
    return per_pair.groupBy("seller_id").agg(
        F.sum("items").cast("long").alias("items"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_if(F.col("late") == 1).cast("long").alias("late_orders"),
    ).select("seller_id", "items", "orders", "late_orders", _share(F.col("late_orders"), F.col("orders")).alias("late_share"))


def _late_rate(fs: DataFrame, keys, extra_name: str, extra_col: str) -> DataFrame:
    return fs.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_if(F.col("is_late_delivery") == 1).cast("long").alias("late_orders"),
        F.avg(F.col(extra_col).cast("double")).alias(extra_name),
    ).select(*keys, "orders", "late_orders", _share(F.col("late_orders"), F.col("orders")).alias("late_share"), extra_name)


def state_late_rate(fs: DataFrame) -> DataFrame:
    """Late-delivery rate and mean promised days per customer state (NULL is one group)."""
    return _late_rate(fs, ["customer_state"], "avg_promised_days", "promised_delivery_days")


def category_late_rate(fs: DataFrame) -> DataFrame:
    """Late-delivery rate and mean capped item value per category bucket."""
    return _late_rate(fs, ["product_category_bucket"], "avg_item_value", "item_value_capped")


def monthly_late_rate(fs: DataFrame) -> DataFrame:
    """Labelled orders, late deliveries and mean promised days per purchase year and month."""
    with_month = fs.withColumn("purchase_year", F.year("order_purchase_timestamp").cast("int")).withColumn(
        "purchase_month", F.month("order_purchase_timestamp").cast("int")
    )
    return _late_rate(with_month, ["purchase_year", "purchase_month"], "avg_promised_days", "promised_delivery_days")


def customer_lifetime_summary(fs: DataFrame) -> DataFrame:
    """Per person over labelled orders: count, first and last purchase, value and late deliveries."""
    return fs.groupBy("customer_key").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.sum("item_value_capped").cast("decimal(24,2)").alias("total_item_value"),
        F.sum("payment_value").cast("decimal(24,2)").alias("total_payment_value"),
        F.sum("is_late_delivery").cast("long").alias("late_orders"),
    )


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per normalized payment type: payments, distinct orders, money and share of all money."""
    per_pair = payments.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("v")
    )
    per_type = per_pair.groupBy("payment_type").agg(
        F.sum("n").cast("long").alias("payments"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("v").cast("decimal(24,2)").alias("total_value"),
    )
    per_type = materialize(per_type, "payment_types")
    grand = per_type.agg(F.sum("total_value").cast("decimal(24,2)").alias("__grand"))
    return per_type.join(F.broadcast(grand), how="cross").select(
        "payment_type", "payments", "orders", "total_value", _share(F.col("total_value"), F.col("__grand")).alias("value_share")
    )


def payment_item_mismatch(clean: CleanTables) -> DataFrame:
    """Orders whose cleaned payments differ from their cleaned item prices plus freight."""
    items = clean.items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(24,2)").alias("items_total")
    )
    paid = clean.payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(24,2)").alias("paid_total"))
    zero = F.lit(0).cast("decimal(24,2)")
    both = items.join(paid, "order_id", "full").select(
        "order_id",
        F.coalesce("items_total", zero).alias("items_total"),
        F.coalesce("paid_total", zero).alias("paid_total"),
    )
    return both.withColumn("difference", (F.col("paid_total") - F.col("items_total")).cast("decimal(24,2)")).where(
        F.col("difference") != 0
    )


def repeat_customer_share(fs: DataFrame) -> DataFrame:
    """How many people bought more than once, and their share of people and of orders."""
    per_key = fs.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"))
    t = per_key.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(F.col("n") >= 2).cast("long").alias("repeat_customers"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).cast("long").alias("repeat_orders"),
    )
    return t.select(
        "customers",
        "repeat_customers",
        _share(F.col("repeat_customers"), F.col("customers")).alias("repeat_share"),
        "orders",
        "repeat_orders",
        _share(F.col("repeat_orders"), F.col("orders")).alias("repeat_order_share"),
    )


def _ranked_top(df: DataFrame, order, k: int, rank_name: str) -> DataFrame:
    """First ``k`` rows by ``order`` (a distributed top-k), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def seller_concentration(items: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top sellers by cleaned item count and their share of all cleaned items."""
    per_seller = materialize(items.groupBy("seller_id").agg(F.count(F.lit(1)).cast("long").alias("items")), "seller_items")
    total = per_seller.agg(F.coalesce(F.sum("items"), F.lit(0)).alias("__total"))
    top = _ranked_top(per_seller.where(F.col("seller_id").isNotNull()), [F.col("items").desc(), F.col("seller_id").asc()], k, "seller_rank")
    return top.join(F.broadcast(total), how="cross").select(
        "seller_rank", "seller_id", "items", _share(F.col("items"), F.col("__total")).alias("item_share")
    )


def top_categories_by_revenue(dims: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top translated categories by capped item revenue (rounded to cents)."""
    per_cat = dims.where(F.col("product_category_name").isNotNull()).groupBy("product_category_name").agg(
        F.round(F.sum("price_capped"), 2).cast("decimal(24,2)").alias("revenue"),
        F.count(F.lit(1)).cast("long").alias("items"),
    )
    top = _ranked_top(per_cat, [F.col("revenue").desc(), F.col("product_category_name").asc()], k, "category_rank")
    return top.select("category_rank", "product_category_name", "revenue", "items")


def delivery_delay_distribution(clean: CleanTables) -> DataFrame:
    """How late or early delivered orders arrive, as an exact histogram per purchase month.

    Over cleaned orders with a known outcome (delivered, all three dates set): ``delay_days`` is
    the calendar-day difference from the promised date to the delivery date (negative when
    early). One row per purchase year, month and delay with the number of orders; any quantile of
    the delay can be read off it exactly, and it is a plain grouped count at any scale.
    """
    cohort = features.cohort_orders(clean.orders)
    return cohort.groupBy(
        F.year("order_purchase_timestamp").cast("int").alias("purchase_year"),
        F.month("order_purchase_timestamp").cast("int").alias("purchase_month"),
        calendar_day_diff(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date")).alias(
            "delay_days"
        ),
    ).agg(F.count(F.lit(1)).cast("long").alias("orders"))


def category_translation_coverage(clean: CleanTables) -> DataFrame:
    """Raw product categories left untranslated, with the products and cleaned items they hold.

    A category counts as translated when the lookup has a non-blank english name for its trimmed,
    lower-cased raw name. Products without a category are not listed.
    """
    kept = kept_raw_rows(clean.raw["products"], "products").select(
        trim_spaces("product_id").alias("product_id"),
        normalize_text("product_category_name", "lower").alias("category_key"),
    ).where(F.col("category_key").isNotNull())
    usable = normalized_translation(clean.raw["product_category_translation"]).where(
        F.col("category_english").isNotNull()
    ).select("category_key").distinct()
    untranslated = kept.join(usable, "category_key", "left_anti")
    items = clean.items.groupBy("product_id").agg(F.count(F.lit(1)).alias("__items"))
    return (
        untranslated.join(items, "product_id", "left")
        .groupBy("category_key")
        .agg(
            F.count(F.lit(1)).cast("long").alias("products"),
            F.coalesce(F.sum("__items"), F.lit(0)).cast("long").alias("items"),
        )
        .withColumnRenamed("category_key", "product_category_name")
    )



def carrier_handoff_lag(clean: CleanTables) -> DataFrame:
    """Per seller: how often orders reach the carrier after the item's shipping limit.

    Over cleaned items of existing cleaned orders with a seller: ``items``; ``handed_over``, items
    whose order has a carrier handoff time; ``late_handoffs``, those handed over strictly after the
    item's shipping limit; ``late_handoff_share`` of the handed-over items; and
    ``avg_approval_to_carrier_hours``, the mean time from approval to handoff where both are
    known (an exact sum of seconds divided once). A seller holding many items is aggregated
    map-side like any other.
    """
    orders = clean.orders.select("order_id", "order_approved_at", "order_delivered_carrier_date")
    rows = clean.items.where(F.col("seller_id").isNotNull()).join(orders, "order_id", "inner")
    carrier = F.col("order_delivered_carrier_date")
    secs = ((micros_since_epoch(carrier) - micros_since_epoch(F.col("order_approved_at"))) / 1_000_000).cast("long")
    per_seller = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        F.count(carrier).cast("long").alias("handed_over"),
        F.count_if(carrier > F.col("shipping_limit_date")).cast("long").alias("late_handoffs"),
        F.sum(secs).alias("__secs"),
        F.count(secs).alias("__timed"),
    )
    return per_seller.select(
        "seller_id",
        "items",
        "handed_over",
        "late_handoffs",
        _share(F.col("late_handoffs"), F.col("handed_over")).alias("late_handoff_share"),
        F.when(F.col("__timed") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("__secs").cast("double") / (F.col("__timed") * 3600).cast("double"))
        .alias("avg_approval_to_carrier_hours"),
    )
