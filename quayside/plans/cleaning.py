"""Cleaning: one deduplicated, normalized row per key for each of the six shop tables.

Each cleaner drops rows with a missing key, keeps the best raw row per trimmed key (the
preference differs per table, and the raw columns break remaining ties), and only then
normalizes the survivor. Deduplication looks at raw values, so a blank string counts as present
and an earlier cancelled copy of an order wins over a later delivered one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numeric import floor_at_zero
from quayside.functions.text import col, normalize_text, trim_spaces
from quayside.operators.dedup import keep_best, present_first


_KEY = "__key"


class CleaningRule:
    """How one raw table is cleaned: which rows have a usable key and which copy wins.

    ``text_key`` must be non-blank after trimming spaces and ``required`` columns non-null; rows
    then group by the trimmed text key plus ``grouped`` columns, and ``prefer`` ranks the copies.
    """

    def __init__(self, table: str, text_key: str, required: tuple[str, ...],
                 grouped: tuple[str, ...], prefer):
        self.table = table
        self.text_key = text_key
        self.required = required
        self.grouped = grouped
        self._prefer = prefer

    def has_key(self) -> Column:
        cond = normalize_text(self.text_key).isNotNull()
        for k in self.required:
            cond = cond & F.col(k).isNotNull()
        return cond

    def key_columns(self) -> list[Column]:
        return [trim_spaces(self.text_key)] + [F.col(k) for k in self.grouped]

    def preference(self) -> list[Column]:
        return list(self._prefer())

    def rank_struct(self, df: DataFrame) -> Column:
        """A struct whose minimum over a key's rows is that key's best row (``row`` field).

        It encodes the same total order as :meth:`preference` plus the raw-column tie-break, so
        ``min`` over it, a map-side-combinable aggregate, picks exactly the row the window picks.
        """
        fields = [t.alias(f"p{i}") for i, t in enumerate(RANK_TERMS[self.table]())]
        for i, name in enumerate(df.columns):
            fields += [col(name).isNull().alias(f"n{i}"), col(name).alias(f"c{i}")]
        fields.append(F.struct(*[col(c) for c in df.columns]).alias("row"))
        return F.struct(*fields)


# Per table: the trimmed text key, other key columns, and the preferred copy within a key.
RULES: dict[str, CleaningRule] = {
    "shop_orders": CleaningRule(
        "shop_orders", "order_id", (), (),
        lambda: [F.col("order_purchase_timestamp").asc_nulls_last()],
    ),
    "order_items": CleaningRule(
        "order_items", "order_id", ("order_item_id",), ("order_item_id",),
        lambda: [present_first(F.col("product_id")), present_first(F.col("seller_id")),
                 present_first(F.col("price"))],
    ),
    "customers": CleaningRule(
        "customers", "customer_id", (), (),
        lambda: [present_first(F.col("customer_unique_id"))],
    ),
    "products": CleaningRule(
        "products", "product_id", (), (),
        lambda: [F.col("product_id").asc_nulls_last()],
    ),
    "sellers": CleaningRule(
        "sellers", "seller_id", (), (),
        lambda: [F.col("seller_id").asc_nulls_last()],
    ),
    "order_payments": CleaningRule(
        "order_payments", "order_id", (), ("payment_sequential",),
        lambda: [present_first(F.col("payment_value")), F.col("payment_value").desc_nulls_last()],
    ),
}


# The same preferences as ascending struct terms (NULLs last via an is-null flag first).
RANK_TERMS = {
    "shop_orders": lambda: [F.col("order_purchase_timestamp").isNull(), F.col("order_purchase_timestamp")],
    "order_items": lambda: [F.col("product_id").isNull(), F.col("seller_id").isNull(), F.col("price").isNull()],
    "customers": lambda: [F.col("customer_unique_id").isNull()],
    "products": lambda: [F.col("product_id").isNull(), F.col("product_id")],
    "sellers": lambda: [F.col("seller_id").isNull(), F.col("seller_id")],
    "order_payments": lambda: [F.col("payment_value").isNull(), -F.col("payment_value")],
}


def best_rows(df: DataFrame, table: str) -> DataFrame:
    """Best raw row per key by aggregation instead of a window; works on streams too.

    Returns the key columns (``__k0``, ...) and the winning raw columns. ``min`` over the rank
    struct combines map-side, so a key with many copies never travels whole.
    """
    rule = RULES[table]
    keys = [k.alias(f"__k{i}") for i, k in enumerate(rule.key_columns())]
    best = df.where(rule.has_key()).groupBy(*keys).agg(F.min(rule.rank_struct(df)).alias("__best"))
    return best.select(*[f"__k{i}" for i in range(len(keys))], "__best.row.*")


def kept_raw_rows(df: DataFrame, table: str) -> DataFrame:
    """The raw rows that cleaning keeps for ``table``, untouched (one per trimmed key)."""
    return _keyed_rows(df, table).drop(_KEY)


def _keyed_rows(df: DataFrame, table: str) -> DataFrame:
    """The raw rows that cleaning keeps, with their trimmed text key."""
    rule = RULES[table]
    text_key, *grouped = rule.key_columns()
    keyed = df.where(rule.has_key()).withColumn(_KEY, text_key)
    return keep_best(keyed, [F.col(_KEY), *grouped], rule.preference())


def _clean(df: DataFrame, table: str) -> DataFrame:
    """The kept rows, normalized.

    The key is the very column that the rows were grouped by. Spark then knows that they lie together by
    key, and joins them on it without another shuffle.
    """
    key = RULES[table].text_key
    rows = NORMALIZERS[table](_keyed_rows(df, table), _KEY)
    return rows.select(*(F.col(_KEY).alias(key) if name == key else name for name in rows.columns if name != _KEY))


def dropped_duplicates(df: DataFrame, table: str) -> DataFrame:
    """Raw rows with a usable key that lost the per-key choice, each copy once.

    They are what is left when every kept row is taken away once. This compares counts of equal rows,
    so the copies of one key never meet in one task, however many there are.
    """
    return df.where(RULES[table].has_key()).exceptAll(best_rows(df, table).select(*df.columns))


def missing_key_rows(df: DataFrame, table: str) -> DataFrame:
    """Raw rows dropped before deduplication for a NULL or blank key."""
    return df.where(~F.coalesce(RULES[table].has_key(), F.lit(False)))


# Normalizations applied to the kept raw row. Columns named as ``further`` are kept unchanged.


def normalize_orders(kept: DataFrame, *further: str) -> DataFrame:
    return kept.select(
        trim_spaces("order_id").alias("order_id"),
        trim_spaces("customer_id").alias("customer_id"),
        normalize_text("order_status", "lower").alias("order_status"),
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        *further,
    )


def normalize_order_items(kept: DataFrame, *further: str) -> DataFrame:
    return kept.select(
        trim_spaces("order_id").alias("order_id"),
        "order_item_id",
        trim_spaces("product_id").alias("product_id"),
        trim_spaces("seller_id").alias("seller_id"),
        "shipping_limit_date",
        floor_at_zero(F.col("price"), "decimal(12,2)").alias("price"),
        floor_at_zero(F.col("freight_value"), "decimal(12,2)").alias("freight_value"),
        *further,
    )


def normalize_customers(kept: DataFrame, *further: str) -> DataFrame:
    return kept.select(
        trim_spaces("customer_id").alias("customer_id"),
        normalize_text("customer_unique_id").alias("customer_unique_id"),
        "customer_zip_code_prefix",
        normalize_text("customer_city", "lower").alias("customer_city"),
        normalize_text("customer_state", "upper").alias("customer_state"),
        *further,
    )


def normalize_sellers(kept: DataFrame, *further: str) -> DataFrame:
    return kept.select(
        trim_spaces("seller_id").alias("seller_id"),
        "seller_zip_code_prefix",
        normalize_text("seller_city", "lower").alias("seller_city"),
        normalize_text("seller_state", "upper").alias("seller_state"),
        *further,
    )


def normalize_order_payments(kept: DataFrame, *further: str) -> DataFrame:
    return kept.select(
        trim_spaces("order_id").alias("order_id"),
        "payment_sequential",
        normalize_text("payment_type", "lower").alias("payment_type"),
        floor_at_zero(F.col("payment_installments"), "int").alias("payment_installments"),
        floor_at_zero(F.col("payment_value"), "decimal(12,2)").alias("payment_value"),
        *further,
    )


# Normalization of the kept raw row, per table (products also need the category lookup).
NORMALIZERS = {
    "shop_orders": normalize_orders,
    "order_items": normalize_order_items,
    "customers": normalize_customers,
    "sellers": normalize_sellers,
    "order_payments": normalize_order_payments,
}


def clean_orders(orders: DataFrame) -> DataFrame:
    """One row per trimmed order id, keeping the earliest purchase (NULL last)."""
    return _clean(orders, "shop_orders")


def clean_order_items(items: DataFrame) -> DataFrame:
    """One row per (trimmed order id, item number) with non-negative money."""
    return _clean(items, "order_items")


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per trimmed customer id, preferring a record with a stable person id."""
    return _clean(customers, "customers")


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """One row per trimmed seller id, keeping the smallest raw id."""
    return _clean(sellers, "sellers")


def clean_order_payments(payments: DataFrame) -> DataFrame:
    """One row per (trimmed order id, sequence number); NULL sequence numbers form one group."""
    return _clean(payments, "order_payments")


def normalized_translation(translation: DataFrame) -> DataFrame:
    """Lookup rows keyed by trimmed, lower-cased raw name; blank keys are ignored."""
    return translation.select(
        normalize_text("product_category_name", "lower").alias("category_key"),
        normalize_text("product_category_name_english", "lower").alias("category_english"),
    ).where(F.col("category_key").isNotNull())


def translation_key_check(translation: DataFrame) -> DataFrame:
    """Normalized translation keys held by more than one row: ``product_category_name, row_count``."""
    return (
        normalized_translation(translation)
        .groupBy(F.col("category_key").alias("product_category_name"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


class RepeatedTranslationKeyError(RuntimeError):
    """The category lookup has a repeated normalized key and would multiply product rows."""


def assert_translation_unique(translation: DataFrame) -> None:
    """Fail when a normalized translation key repeats. The lookup is small, so this is cheap."""
    repeated = translation_key_check(translation).limit(5).collect()
    if repeated:
        names = ", ".join(f"{r.product_category_name!r} x{r.row_count}" for r in repeated)
        raise RepeatedTranslationKeyError(f"Repeated translation keys: {names}")


def clean_products(products: DataFrame, translation: DataFrame, validate: bool = True) -> DataFrame:
    """One row per trimmed product id with a normalized, translated category.

    The category is the translation's english name (trimmed, lower-cased) when one exists and is
    not blank, otherwise the normalized raw name. The lookup is a left join on the normalized
    name; it is checked for repeated keys first so it can never multiply products.
    """
    if validate:
        assert_translation_unique(translation)
    return normalize_products(kept_raw_rows(products, "products"), translation)


def normalize_product_text(kept: DataFrame, *further: str) -> DataFrame:
    """Kept product rows with a trimmed id and the category as the shop wrote it, normalized."""
    return kept.select(
        trim_spaces("product_id").alias("product_id"),
        normalize_text("product_category_name", "lower").alias("product_category_name"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        *further,
    )


def normalize_products(kept_rows: DataFrame, translation: DataFrame) -> DataFrame:
    """Trim the id and translate the normalized category of kept product rows."""
    kept = normalize_product_text(kept_rows).withColumnRenamed("product_category_name", "category_key")
    lookup = normalized_translation(translation).where(F.col("category_english").isNotNull())
    joined = kept.join(lookup, "category_key", "left")
    return joined.select(
        "product_id",
        F.coalesce("category_english", "category_key").alias("product_category_name"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def item_quarantine(items: DataFrame) -> DataFrame:
    """Raw item rows that cleaning discards, unchanged, with ``reason`` 'missing_key' or 'duplicate'."""
    missing = missing_key_rows(items, "order_items").withColumn("reason", F.lit("missing_key"))
    dupes = dropped_duplicates(items, "order_items").withColumn("reason", F.lit("duplicate"))
    return missing.unionByName(dupes)


def cleaning_impact(tables: dict[str, DataFrame]) -> DataFrame:
    """Per cleaned table: raw rows, rows dropped for a missing key, duplicates dropped, rows kept.

    Kept rows are the number of distinct keys, so no ranking is needed: a grouped count (with
    map-side partial aggregation, safe for hot keys) gives both kept and duplicate rows.
    """
    frames = []
    for table, rule in RULES.items():
        flagged = tables[table].withColumn("__ok", F.coalesce(rule.has_key(), F.lit(False)))
        totals = flagged.agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(~F.col("__ok")).alias("missing_key_rows"),
        )
        keys = [k.alias(f"__k{i}") for i, k in enumerate(rule.key_columns())]
        groups = (
            flagged.where("__ok")
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("__n"))
            .agg(F.count(F.lit(1)).alias("clean_rows"), F.sum("__n").alias("ok_rows"))
        )
        both = totals.unionByName(groups, allowMissingColumns=True).agg(
            *[F.max(c).alias(c) for c in ("raw_rows", "missing_key_rows", "clean_rows", "ok_rows")]
        )
        frames.append(
            both.select(
                F.lit(table).alias("table_name"),
                F.col("raw_rows").cast("long"),
                F.col("missing_key_rows").cast("long"),
                (F.coalesce(F.col("ok_rows"), F.lit(0)) - F.col("clean_rows")).cast("long").alias("duplicate_rows"),
                F.col("clean_rows").cast("long"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
