"""The labelled order-level feature table for late-delivery prediction, and its parts.

Flow (each step is a lazy DataFrame; Catalyst plans the whole build as one job):

    clean items -------------------------------> price caps (one row)
    clean items, capped, join products/sellers -> item dimensions (per item)
    item dimensions, grouped by order ---------> item rollup (per order)
    clean payments, grouped by order ----------> payment rollup (per order)
    clean orders, cohort filter, join customers, item rollup, left join payments
                                               -> order context (per order)
    order context, sequenced per customer key --> history (per order)

Per-order rollups are aggregated before they are joined, so no join can multiply rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import calendar_day_diff, day_of_week_sunday_zero, elapsed_days
from quayside.functions.labels import bucket_category, late_flag
from quayside.functions.numeric import cap_at
from quayside.operators.history import DEFAULT_ROWS_PER_SPLIT, sequence_history
from quayside.operators.joins import DEFAULT_HOT_ROWS, rows_of_few, salted_join
from quayside.operators.percentiles import percentile_row
from quayside.operators.timeline import latest_before
from quayside.plans import cleaning
from quayside.session import materialize

# Categories kept by name in product_category_bucket; others become 'other', NULL 'unknown'.
KEPT_CATEGORIES = (
    "bed_bath_table",
    "health_beauty",
    "sports_leisure",
    "computers_accessories",
    "furniture_decor",
    "housewares",
    "watches_gifts",
    "telephony",
)
CAP_PERCENTILE = 0.99
MOST_SENT_SELLERS = 1_000_000
HISTORY_LENGTH = 3
HOLDOUT_CUTOFF = "2018-01-01 00:00:00"
TRAIN_CUTOFF = "2018-04-01 00:00:00"
"""Orders purchased before this time train the late-delivery model; later ones test it."""
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")

FEATURE_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_key",
    "customer_state",
    "order_purchase_timestamp",
    "purchase_month",
    "purchase_day_of_week",
    "item_count",
    "item_value_capped",
    "freight_value_capped",
    "avg_item_price_capped",
    "distinct_categories",
    "product_category_bucket",
    "distinct_seller_states",
    "max_product_weight_g",
    "payment_value",
    "max_payment_installments",
    "payment_type_count",
    "prior_customer_orders",
    "days_since_prior_purchase",
    "prior_three_order_value",
    "promised_delivery_days",
    "is_late_delivery",
)


class CleanTables:
    """The six cleaned tables, each built lazily on first use from the raw ones and then shared.

    Only the raw tables a caller actually touches need to be present in ``raw``.
    """

    def __init__(self, raw: Mapping[str, DataFrame], validate: bool = True):
        self.raw = raw
        self.validate = validate

    @classmethod
    def from_cleaned(cls, cleaned: Mapping[str, DataFrame]) -> "CleanTables":
        """Wrap already cleaned tables (keys: orders, items, customers, products, sellers, payments)."""
        out = cls({}, validate=False)
        out.__dict__.update(cleaned)
        return out

    def with_stored_people(self) -> "CleanTables":
        """The same tables with orders and customers cleaned and stored once, for jobs that look up orders by person."""
        return CleanTables.from_cleaned({
            "orders": materialize(self.orders, "clean_orders"), "items": self.items, "stored_items": self.stored_items,
            "customers": materialize(self.customers, "clean_customers"), "products": self.products, "sellers": self.sellers,
            "payments": self.payments,
        })

    def of_orders(self, orders: DataFrame) -> "CleanTables":
        """The same tables with the items, payments and customers of ``orders``, which are few and stored, only."""
        items = materialize(rows_of_few(self.stored_items, orders, "order_id"), "items_of_orders")
        return CleanTables.from_cleaned({
            "orders": orders, "items": items, "stored_items": items, "products": self.products, "sellers": self.sellers,
            "customers": rows_of_few(self.customers, orders, "customer_id"),
            "payments": rows_of_few(self.payments, orders, "order_id"),
        })

    def stored(self) -> "CleanTables":
        """The same tables, each cleaned and stored once, for jobs that read them several times."""
        tables = {name: materialize(getattr(self, name), f"clean_{name}") for name in ("orders", "items", "customers", "products", "sellers", "payments")}
        return CleanTables.from_cleaned(tables | {"stored_items": tables["items"]})

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw["shop_orders"])

    @cached_property
    def items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw["order_items"])

    @cached_property
    def stored_items(self) -> DataFrame:
        """Cleaned items stored once in the shared folder.

        The caps and the per-item features both read the cleaned items; storing them once
        saves a second deduplication shuffle of the largest table and cuts the lineage.
        """
        return materialize(self.items, "clean_order_items")

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw["customers"])

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(
            self.raw["products"], self.raw["product_category_translation"], validate=self.validate
        )

    @cached_property
    def sellers(self) -> DataFrame:
        return cleaning.clean_sellers(self.raw["sellers"])

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.clean_order_payments(self.raw["order_payments"])


def price_caps(items: DataFrame, p: float = CAP_PERCENTILE) -> DataFrame:
    """One row: exact continuous percentiles ``price_p99, freight_p99`` of cleaned items.

    Computed now (a few small jobs, see :mod:`quayside.operators.percentiles`) and returned as a
    one-row table, so every later use attaches the same fixed caps.
    """
    return percentile_row(items, ["price", "freight_value"], p, ["price_p99", "freight_p99"])


def no_caps(spark: SparkSession) -> DataFrame:
    """Caps that leave all money as it is, for results that hold no money: none need to be fitted."""
    return spark.sql("SELECT CAST(NULL AS DECIMAL(14,4)) AS price_p99, CAST(NULL AS DECIMAL(14,4)) AS freight_p99")


def capped_items(items: DataFrame, caps: DataFrame | None = None) -> DataFrame:
    """Cleaned items with ``price_capped`` and ``freight_capped`` (upper cap only, NULL kept).

    ``caps`` is a one-row DataFrame (``price_p99, freight_p99``), fitted on ``items`` when
    omitted. It is attached with a broadcast nested-loop join of that single row.
    """
    caps = price_caps(items) if caps is None else caps
    return items.join(F.broadcast(caps), how="cross").select(
        *items.columns,
        cap_at(F.col("price"), F.col("price_p99")).alias("price_capped"),
        cap_at(F.col("freight_value"), F.col("freight_p99")).alias("freight_capped"),
    )


def known_items(
    items: DataFrame, products: DataFrame, sellers: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Items with category, weight and seller state; items of unknown product or seller drop.

    Up to MOST_SENT_SELLERS sellers are sent to the items. Of more, and of products, one holding more than
    ``hot_rows`` items is salted so its items spread over many join tasks (see :mod:`quayside.operators.joins`).
    """
    prod = products.select("product_id", "product_category_name", "product_weight_g")
    sell = materialize(sellers.select("seller_id", "seller_state"), "seller_states")
    if sell.count() <= MOST_SENT_SELLERS:
        with_seller = items.join(F.broadcast(sell), "seller_id")
    else:
        with_seller = salted_join(items, sell, "seller_id", "inner", hot_rows)
    return salted_join(with_seller, prod, "product_id", "inner", hot_rows, counted=items)


def item_dimensions(
    capped: DataFrame, products: DataFrame, sellers: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """The capped items of known products and sellers, with the columns that the rollup reads."""
    return known_items(capped, products, sellers, hot_rows).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price_capped",
        "freight_capped",
        "product_category_name",
        "product_weight_g",
        "seller_state",
    )


def item_rollup(dims: DataFrame) -> DataFrame:
    """Per order: counts, capped sums and mean, distinct categories and states, dominant category.

    Distinct counts use ``size(collect_set)``: per-order sets are small and this keeps a single
    shuffle with map-side combining, where ``count(DISTINCT)`` would add an Expand and a second
    shuffle. The dominant category is the most frequent non-null one, the smallest on a tie.
    """
    return dims.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.round(F.sum("price_capped"), 2).cast("decimal(14,2)").alias("item_value_capped"),
        F.round(F.sum("freight_capped"), 2).cast("decimal(14,2)").alias("freight_value_capped"),
        F.round(F.avg("price_capped"), 2).cast("decimal(14,2)").alias("avg_item_price_capped"),
        F.size(F.collect_set("product_category_name")).cast("long").alias("distinct_categories"),
        F.mode("product_category_name", deterministic=True).alias("dominant_category"),
        F.size(F.collect_set("seller_state")).cast("long").alias("distinct_seller_states"),
        F.max("product_weight_g").alias("max_product_weight_g"),
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: total paid, most installments and the number of distinct payment types."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(14,2)").alias("payment_value"),
        F.max("payment_installments").alias("max_payment_installments"),
        F.size(F.collect_set("payment_type")).cast("long").alias("payment_type_count"),
    )


def labelled_cohort(orders: DataFrame) -> DataFrame:
    """Delivered cleaned orders with all three dates known, labelled late (1) or on time (0)."""
    return cohort_orders(orders).select(
        "order_id",
        "customer_id",
        late_flag(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias(
            "is_late_delivery"
        ),
    )


def labelled_with_customer(clean: CleanTables) -> DataFrame:
    """The labelled orders whose customer record exists."""
    return labelled_cohort(clean.orders).join(clean.customers.select("customer_id"), "customer_id", "left_semi")


def cohort_orders(orders: DataFrame) -> DataFrame:
    """Cleaned orders whose outcome is known: status 'delivered' and purchase, delivery, estimate set."""
    return orders.where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )


def calendar_columns(orders: DataFrame) -> list:
    ts = F.col("order_purchase_timestamp")
    return [
        F.month(ts).cast("int").alias("purchase_month"),
        day_of_week_sunday_zero(ts).alias("purchase_day_of_week"),
        elapsed_days(ts, F.col("order_estimated_delivery_date")).alias("promised_delivery_days"),
    ]


def order_calendar_features(orders: DataFrame) -> DataFrame:
    """Purchase month, weekday (Sunday 0) and promised delivery days of each cleaned order."""
    return orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", *calendar_columns(orders)
    )


def customer_key_resolution(customers: DataFrame) -> DataFrame:
    """Each cleaned customer record with its person key: stable id, else the record id."""
    return customers.select(
        "customer_id", F.coalesce("customer_unique_id", "customer_id").alias("customer_key")
    )


def open_orders(orders: DataFrame) -> DataFrame:
    """Cleaned orders still under way: not delivered, with known purchase and promised dates."""
    return orders.where(
        F.col("order_status").isin(*OPEN_STATUSES)
        & F.col("order_delivered_customer_date").isNull()
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )


def order_context(
    clean: CleanTables, caps: DataFrame | None = None, orders: DataFrame | None = None, further: Sequence[str] = ()
) -> DataFrame:
    """Labelled orders joined to customer, item and payment features (one row per order).

    ``orders`` are the cleaned orders to describe instead; their columns ``further`` are kept. What is grouped
    by order is joined first, because it already lies together by order.
    """
    items = clean.stored_items
    caps = price_caps(items) if caps is None else caps
    dims = item_dimensions(capped_items(items, caps), clean.products, clean.sellers)
    items = item_rollup(dims)
    pays = payment_rollup(clean.payments)
    cust = clean.customers.select(
        "customer_id",
        F.coalesce("customer_unique_id", "customer_id").alias("customer_key"),
        "customer_state",
    )
    base = cohort_orders(clean.orders) if orders is None else orders
    return (
        base.join(items, "order_id", "inner")
        .join(pays, "order_id", "left")
        .join(cust, "customer_id", "inner")
        .select(
            "order_id",
            "customer_id",
            "customer_key",
            "customer_state",
            "order_purchase_timestamp",
            *calendar_columns(base),
            "item_count",
            "item_value_capped",
            "freight_value_capped",
            "avg_item_price_capped",
            "distinct_categories",
            bucket_category(F.col("dominant_category"), KEPT_CATEGORIES).alias("product_category_bucket"),
            "distinct_seller_states",
            "max_product_weight_g",
            F.coalesce("payment_value", F.lit(0)).cast("decimal(14,2)").alias("payment_value"),
            F.coalesce("max_payment_installments", F.lit(0)).cast("int").alias("max_payment_installments"),
            F.coalesce("payment_type_count", F.lit(0)).cast("long").alias("payment_type_count"),
            late_flag(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias(
                "is_late_delivery"
            ),
            *further,
        )
    )


def add_history(context: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Leakage-safe customer history: only earlier orders of the same person count."""
    seq = sequence_history(
        context,
        key="customer_key",
        order=[F.col("order_purchase_timestamp").asc_nulls_last(), F.col("order_id").asc_nulls_last()],
        time_col="order_purchase_timestamp",
        value_col="item_value_capped",
        n_prior=HISTORY_LENGTH,
        rows_per_split=rows_per_split,
    )
    return seq.select(
        *context.columns,
        (F.col("seq_number") - 1).cast("int").alias("prior_customer_orders"),
        calendar_day_diff(F.col("seq_prev_time"), F.col("order_purchase_timestamp")).alias(
            "days_since_prior_purchase"
        ),
        F.coalesce(F.col("seq_prior_sum"), F.lit(0)).cast("decimal(14,2)").alias("prior_three_order_value"),
    )


def order_feature_store(
    raw: Mapping[str, DataFrame],
    caps: DataFrame | None = None,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """One labelled row per delivered order with item, payment, calendar and history features.

    Fails before reading any large table if the category lookup has a repeated key.
    """
    return feature_rows(CleanTables(raw), caps, rows_per_split)


def feature_rows(clean: CleanTables, caps: DataFrame | None = None, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """The rows of the feature table, from cleaned tables."""
    return add_history(order_context(clean, caps), rows_per_split).select(*FEATURE_COLUMNS)


def customer_order_history(raw: Mapping[str, DataFrame], rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """History columns of the feature table: earlier orders, day gap and three-order value."""
    return order_feature_store(raw, rows_per_split=rows_per_split).select(
        "order_id",
        "customer_key",
        "prior_customer_orders",
        "days_since_prior_purchase",
        "prior_three_order_value",
    )


def holdout_caps(clean: CleanTables, cutoff: str = HOLDOUT_CUTOFF, p: float = CAP_PERCENTILE) -> DataFrame:
    """Caps fitted only on items of orders purchased before ``cutoff``.

    Their money is stored first, because fitting reads it several times.
    """
    train_orders = clean.orders.where(
        F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    ).select("order_id")
    items = clean.stored_items.select("order_id", "price", "freight_value").join(train_orders, "order_id", "left_semi")
    return price_caps(materialize(items.select("price", "freight_value"), "training_money"), p)


def holdout_capped_features(
    clean: CleanTables,
    caps: DataFrame,
    cutoff: str = HOLDOUT_CUTOFF,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Feature-store orders with ``caps`` fitted on the training period only (see ``holdout_caps``).

    Rows before ``cutoff`` are 'train', the rest 'test'. The caps come from training items alone,
    so nothing about later orders leaks into the capped money features.
    """
    hist = add_history(order_context(clean, caps), rows_per_split)
    return hist.join(F.broadcast(caps), how="cross").select(
        "order_id",
        F.when(F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz"), "train")
        .otherwise("test")
        .alias("split"),
        F.col("price_p99").alias("price_cap"),
        F.col("freight_p99").alias("freight_cap"),
        "item_value_capped",
        "freight_value_capped",
        "avg_item_price_capped",
        "prior_three_order_value",
    )


def orders_of_waiting_people(clean: CleanTables) -> DataFrame:
    """Open orders (``is_open``) and the labelled orders of the same people; all others have no part in their history."""
    people = customer_key_resolution(clean.customers)
    waiting = rows_of_few(people, open_orders(clean.orders), "customer_id")
    records = rows_of_few(people, waiting, "customer_key")
    is_open = F.col("order_delivered_customer_date").isNull().alias("is_open")
    orders = cohort_orders(clean.orders).unionByName(open_orders(clean.orders)).select("*", is_open)
    return rows_of_few(orders, records, "customer_id")


def open_order_features(clean: CleanTables, caps: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per open order with the feature table's columns, except the label.

    ``caps`` are those kept from the training period. The history counts labelled orders only: an order
    still under way says nothing about later ones. Each labelled order leaves a state behind (the orders
    so far, its time, the value of the last three). An open order takes the latest state of its customer.
    """
    orders = materialize(orders_of_waiting_people(clean), "orders_of_waiting_people")
    context = materialize(order_context(clean.of_orders(orders), caps, orders, further=["is_open"]), "open_and_labelled")

    order = ["order_purchase_timestamp", "order_id"]
    labelled = sequence_history(
        context.where("NOT is_open").select("customer_key", *order, "item_value_capped"),
        key="customer_key",
        order=[F.col(name).asc() for name in order],
        time_col="order_purchase_timestamp",
        value_col="item_value_capped",
        n_prior=HISTORY_LENGTH - 1,
    )
    value = F.coalesce("seq_prior_sum", F.lit(0)) + F.coalesce("item_value_capped", F.lit(0))
    state = F.struct(F.col("seq_number").alias("orders"), F.col("order_purchase_timestamp").alias("at"), value.alias("value"))
    timeline = context.where("is_open").unionByName(labelled.select("customer_key", *order, state.alias("state")), allowMissingColumns=True)
    known = F.col("state_before")
    return latest_before(timeline, "customer_key", order, "state", parts).where("is_open").select(
        "*",
        F.coalesce(known["orders"], F.lit(0)).cast("int").alias("prior_customer_orders"),
        calendar_day_diff(known["at"], F.col("order_purchase_timestamp")).alias("days_since_prior_purchase"),
        F.coalesce(known["value"], F.lit(0)).cast("decimal(14,2)").alias("prior_three_order_value"),
    ).select(*(name for name in FEATURE_COLUMNS if name != "is_late_delivery"))
