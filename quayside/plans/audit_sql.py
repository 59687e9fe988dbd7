"""DuckDB SQL stating what the audit jobs return, over the raw tables as views."""

from quayside.plans.cleaning_sql import KEPT_ROWS_CTES

_ORPHANS = """
orphan_items AS (
  SELECT
    (SELECT count(*) FROM order_items i WHERE NOT EXISTS
       (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id))::BIGINT AS orphan_order_id,
    (SELECT count(*) FROM order_items i WHERE NOT EXISTS
       (SELECT 1 FROM products p WHERE p.product_id = i.product_id))::BIGINT AS orphan_product_id,
    (SELECT count(*) FROM order_items i WHERE NOT EXISTS
       (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id))::BIGINT AS orphan_seller_id
)
"""

DEFECT_CHECKS_SQL = f"""
WITH {_ORPHANS}
SELECT 'customers' AS table_name, 'customer_state' AS column_name,
       count(*) FILTER (WHERE customer_state IS NOT NULL
                        AND NOT regexp_full_match(trim(customer_state, ' '), '[A-Za-z]{{2}}'))::BIGINT AS count
FROM customers
UNION ALL
SELECT 'sellers', 'seller_state',
       count(*) FILTER (WHERE seller_state IS NOT NULL
                        AND NOT regexp_full_match(trim(seller_state, ' '), '[A-Za-z]{{2}}'))::BIGINT
FROM sellers
UNION ALL SELECT 'order_items', 'price', count(*) FILTER (WHERE price < 0)::BIGINT FROM order_items
UNION ALL SELECT 'order_items', 'freight_value', count(*) FILTER (WHERE freight_value < 0)::BIGINT FROM order_items
UNION ALL SELECT 'shop_orders', 'delivery_dates',
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)::BIGINT FROM shop_orders
UNION ALL SELECT 'order_items', 'orphan_order_id', orphan_order_id FROM orphan_items
UNION ALL SELECT 'order_items', 'orphan_product_id', orphan_product_id FROM orphan_items
UNION ALL SELECT 'order_items', 'orphan_seller_id', orphan_seller_id FROM orphan_items
"""

EXACT_PERCENTILES_SQL = """
SELECT 'price' AS column_name, 0.5::DOUBLE AS percentile,
       CAST(quantile_cont(CAST(price AS DOUBLE), 0.5) AS DECIMAL(16,4)) AS value FROM order_items
UNION ALL SELECT 'price', 0.99, CAST(quantile_cont(CAST(price AS DOUBLE), 0.99) AS DECIMAL(16,4)) FROM order_items
UNION ALL SELECT 'freight_value', 0.5, CAST(quantile_cont(CAST(freight_value AS DOUBLE), 0.5) AS DECIMAL(16,4)) FROM order_items
UNION ALL SELECT 'freight_value', 0.99, CAST(quantile_cont(CAST(freight_value AS DOUBLE), 0.99) AS DECIMAL(16,4)) FROM order_items
"""

OUTLIER_COUNT_SQL = """
WITH caps AS (
  SELECT CAST(quantile_cont(CAST(price AS DOUBLE), 0.99) AS DECIMAL(16,4)) AS pc,
         CAST(quantile_cont(CAST(freight_value AS DOUBLE), 0.99) AS DECIMAL(16,4)) AS fc
  FROM order_items
)
SELECT 'price' AS column_name, pc AS cap,
       (SELECT count(*) FROM order_items WHERE price > pc)::BIGINT AS outlier_count FROM caps
UNION ALL
SELECT 'freight_value', fc, (SELECT count(*) FROM order_items WHERE freight_value > fc)::BIGINT FROM caps
"""

MALFORMED_STATES_SQL = """
SELECT 'customers' AS table_name, customer_state AS state_value, count(*)::BIGINT AS row_count
FROM customers WHERE customer_state IS NOT NULL AND NOT regexp_full_match(trim(customer_state, ' '), '[A-Za-z]{2}')
GROUP BY customer_state
UNION ALL
SELECT 'sellers', seller_state, count(*)::BIGINT
FROM sellers WHERE seller_state IS NOT NULL AND NOT regexp_full_match(trim(seller_state, ' '), '[A-Za-z]{2}')
GROUP BY seller_state
"""

NEGATIVE_AMOUNTS_SQL = """
SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price < 0)::BIGINT AS negative_count FROM order_items
UNION ALL SELECT 'order_items', 'freight_value', count(*) FILTER (WHERE freight_value < 0)::BIGINT FROM order_items
UNION ALL SELECT 'order_payments', 'payment_value', count(*) FILTER (WHERE payment_value < 0)::BIGINT FROM order_payments
UNION ALL SELECT 'order_payments', 'payment_installments', count(*) FILTER (WHERE payment_installments < 0)::BIGINT FROM order_payments
"""

TIMESTAMP_ORDER_VIOLATIONS_SQL = """
SELECT 'approved_before_purchase' AS check_name, count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp)::BIGINT AS violations FROM shop_orders
UNION ALL SELECT 'carrier_before_approved', count(*) FILTER (WHERE order_delivered_carrier_date < order_approved_at)::BIGINT FROM shop_orders
UNION ALL SELECT 'delivered_before_carrier', count(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date)::BIGINT FROM shop_orders
UNION ALL SELECT 'delivered_before_purchase', count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp)::BIGINT FROM shop_orders
UNION ALL SELECT 'estimate_before_purchase', count(*) FILTER (WHERE order_estimated_delivery_date < order_purchase_timestamp)::BIGINT FROM shop_orders
UNION ALL SELECT 'late_delivery', count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)::BIGINT FROM shop_orders
"""

_RELATIONS = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
)

ORPHAN_REFERENCE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, '{pc}' AS parent_column,
  (SELECT count(*) FROM {c} x WHERE NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc}))::BIGINT AS raw_orphans,
  (SELECT count(*) FROM {c} x WHERE NOT EXISTS (SELECT 1 FROM {p} y
      WHERE nullif(trim(y.{pc}, ' '), '') = nullif(trim(x.{cc}, ' '), '')))::BIGINT AS trimmed_orphans"""
    for c, cc, p, pc in _RELATIONS
)

ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}"
    for t in (
        "shop_orders", "order_items", "customers", "products", "sellers", "order_payments",
        "product_category_translation", "marketing_leads",
    )
)

SOURCE_READINESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}"
    for t in ("shop_orders", "order_items", "customers", "products", "sellers", "order_payments")
)

_PK_VIOLATIONS = (
    ("shop_orders", ("order_id",)),
    ("order_items", ("order_id", "order_item_id")),
    ("customers", ("customer_id",)),
    ("products", ("product_id",)),
    ("sellers", ("seller_id",)),
    ("order_payments", ("order_id", "payment_sequential")),
)


def _pk_sql(table: str, cols: tuple[str, ...]) -> str:
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    keys = ", ".join(cols)
    total = (
        f"(SELECT count(*) FROM {table} WHERE {any_null}) + "
        f"(SELECT count(*) FROM (SELECT {keys} FROM {table} WHERE NOT ({any_null}) "
        f"GROUP BY {keys} HAVING count(*) > 1))"
    )
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'PRIMARY KEY' AS details, ({total})::BIGINT AS violations"
        for c in cols
    )


CONSTRAINT_INVENTORY_SQL = "\nUNION ALL\n".join(
    [_pk_sql(t, cols) for t, cols in _PK_VIOLATIONS]
    + [
        f"SELECT '{c}', '{cc}', 'FOREIGN KEY references {p}.{pc}', "
        f"(SELECT count(*) FROM {c} x WHERE NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc}))::BIGINT"
        for c, cc, p, pc in (
            ("order_items", "order_id", "shop_orders", "order_id"),
            ("order_payments", "order_id", "shop_orders", "order_id"),
            ("shop_orders", "customer_id", "customers", "customer_id"),
            ("order_items", "product_id", "products", "product_id"),
            ("order_items", "seller_id", "sellers", "seller_id"),
        )
    ]
)

CLEANING_IMPACT_SQL = f"""
WITH {KEPT_ROWS_CTES}
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders)::BIGINT AS raw_rows,
  (SELECT count(*) FROM shop_orders WHERE nullif(trim(order_id, ' '), '') IS NULL)::BIGINT AS missing_key_rows,
  ((SELECT count(*) FROM shop_orders WHERE nullif(trim(order_id, ' '), '') IS NOT NULL)
     - (SELECT count(*) FROM kept_orders))::BIGINT AS duplicate_rows,
  (SELECT count(*) FROM kept_orders)::BIGINT AS clean_rows
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM order_items),
  (SELECT count(*) FROM order_items WHERE nullif(trim(order_id, ' '), '') IS NULL OR order_item_id IS NULL),
  (SELECT count(*) FROM order_items WHERE nullif(trim(order_id, ' '), '') IS NOT NULL AND order_item_id IS NOT NULL)
     - (SELECT count(*) FROM kept_items),
  (SELECT count(*) FROM kept_items)
UNION ALL
SELECT 'customers', (SELECT count(*) FROM customers),
  (SELECT count(*) FROM customers WHERE nullif(trim(customer_id, ' '), '') IS NULL),
  (SELECT count(*) FROM customers WHERE nullif(trim(customer_id, ' '), '') IS NOT NULL) - (SELECT count(*) FROM kept_customers),
  (SELECT count(*) FROM kept_customers)
UNION ALL
SELECT 'products', (SELECT count(*) FROM products),
  (SELECT count(*) FROM products WHERE nullif(trim(product_id, ' '), '') IS NULL),
  (SELECT count(*) FROM products WHERE nullif(trim(product_id, ' '), '') IS NOT NULL) - (SELECT count(*) FROM kept_products),
  (SELECT count(*) FROM kept_products)
UNION ALL
SELECT 'sellers', (SELECT count(*) FROM sellers),
  (SELECT count(*) FROM sellers WHERE nullif(trim(seller_id, ' '), '') IS NULL),
  (SELECT count(*) FROM sellers WHERE nullif(trim(seller_id, ' '), '') IS NOT NULL) - (SELECT count(*) FROM kept_sellers),
  (SELECT count(*) FROM kept_sellers)
UNION ALL
SELECT 'order_payments', (SELECT count(*) FROM order_payments),
  (SELECT count(*) FROM order_payments WHERE nullif(trim(order_id, ' '), '') IS NULL),
  (SELECT count(*) FROM order_payments WHERE nullif(trim(order_id, ' '), '') IS NOT NULL) - (SELECT count(*) FROM kept_payments),
  (SELECT count(*) FROM kept_payments)
"""
