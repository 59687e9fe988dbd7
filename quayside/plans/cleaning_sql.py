"""DuckDB SQL for which raw rows the cleaning keeps and discards, over the raw tables as views.

A kept row is the least record of its key: all fields that decide are put into one record, most
important first, and records are compared as a whole, with missing fields last. Discarded rows are
what is left when each kept row is taken away once.
"""

SOURCES = {
    "orders": ("shop_orders", "order_id", ()),
    "items": ("order_items", "order_id", ("order_item_id",)),
    "customers": ("customers", "customer_id", ()),
    "products": ("products", "product_id", ()),
    "sellers": ("sellers", "seller_id", ()),
    "payments": ("order_payments", "order_id", ("payment_sequential",)),
}
"""Kept rows by name: raw table, padded text key and further key columns."""

DECIDING = {
    "orders": ("order_purchase_timestamp",),
    "items": ("product_id IS NULL", "seller_id IS NULL", "price IS NULL"),
    "customers": ("customer_unique_id IS NULL",),
    "products": (),
    "sellers": (),
    "payments": ("-payment_value",),
}
"""What makes a copy better than another, before all columns in stored order decide."""


def _has_key(name: str) -> str:
    _, key, further = SOURCES[name]
    numbered = " AND order_item_id IS NOT NULL" if "order_item_id" in further else ""
    return f"trim({key}, ' ') <> ''{numbered}"


def _kept(name: str) -> str:
    table, key, further = SOURCES[name]
    fields = "".join(f"'d{i}': {rule}, " for i, rule in enumerate(DECIDING[name]))
    keys = ", ".join([f"trim({key}, ' ')", *further])
    return (
        f"kept_{name} AS (SELECT unnest(best.stored) FROM (SELECT min({{{fields}'stored': {table}}}) AS best "
        f"FROM {table} WHERE {_has_key(name)} GROUP BY {keys}))"
    )


KEPT_ROWS_CTES = ",\n".join(map(_kept, SOURCES))

ITEM_QUARANTINE_SQL = f"""
WITH {KEPT_ROWS_CTES}
SELECT *, 'duplicate' AS reason FROM (SELECT * FROM order_items WHERE {_has_key("items")} EXCEPT ALL SELECT * FROM kept_items)
UNION ALL
SELECT *, 'missing_key' AS reason FROM order_items WHERE ({_has_key("items")}) IS NOT TRUE
"""
