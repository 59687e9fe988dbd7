"""DuckDB SQL stating what the report, incremental and profile jobs return.

The statements read raw tables, or the tables that a report is built on, as views: the cleaned tables by
their names, ``item_dimensions`` and ``feature_store``.
"""

from quayside.sources.tables import DECLARED_SCHEMAS

STATUS_BREAKDOWN_SQL = """
SELECT order_status, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL)::BIGINT AS missing_delivery_date
FROM shop_orders GROUP BY order_status ORDER BY orders DESC
"""

ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT o.order_id, o.customer_id, o.order_status FROM clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id)
"""

HIDDEN_DELIVERED_ORDERS_SQL = """
WITH groups AS (
  SELECT trim(order_id, ' ') AS order_id,
         count(*) FILTER (WHERE lower(trim(order_status, ' ')) = 'delivered')::BIGINT AS delivered_copies,
         count(*)::BIGINT AS raw_rows
  FROM shop_orders WHERE nullif(trim(order_id, ' '), '') IS NOT NULL GROUP BY 1
)
SELECT g.order_id, o.order_status AS kept_status, o.order_purchase_timestamp AS kept_purchase,
       g.delivered_copies, g.raw_rows
FROM groups g JOIN clean_orders o ON o.order_id = g.order_id
WHERE g.delivered_copies > 0 AND (o.order_status IS NULL OR o.order_status <> 'delivered')
"""

PAYMENT_TYPE_MIX_SQL = """
WITH grand AS (SELECT CAST(sum(payment_value) AS DECIMAL(24,2)) AS g FROM clean_order_payments)
SELECT payment_type, count(*)::BIGINT AS payments, count(DISTINCT order_id)::BIGINT AS orders,
       CAST(sum(payment_value) AS DECIMAL(24,2)) AS total_value,
       CASE WHEN (SELECT g FROM grand) = 0 THEN NULL
            ELSE CAST(CAST(sum(payment_value) AS DECIMAL(24,2)) AS DOUBLE) / CAST((SELECT g FROM grand) AS DOUBLE) END AS value_share
FROM clean_order_payments GROUP BY payment_type
"""

PAYMENT_ITEM_MISMATCH_SQL = """
WITH items AS (SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(24,2)) AS t FROM clean_order_items GROUP BY 1),
paid AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(24,2)) AS t FROM clean_order_payments GROUP BY 1),
both_sides AS (
  SELECT coalesce(i.order_id, p.order_id) AS order_id,
         coalesce(i.t, CAST(0 AS DECIMAL(24,2))) AS items_total,
         coalesce(p.t, CAST(0 AS DECIMAL(24,2))) AS paid_total
  FROM items i FULL OUTER JOIN paid p ON p.order_id = i.order_id
)
SELECT order_id, items_total, paid_total, CAST(paid_total - items_total AS DECIMAL(24,2)) AS difference
FROM both_sides WHERE paid_total <> items_total
"""

SELLER_CONCENTRATION_SQL = """
WITH per_seller AS (SELECT seller_id, count(*)::BIGINT AS items FROM clean_order_items WHERE seller_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY items DESC, seller_id ASC) AS r FROM per_seller)
SELECT CAST(r AS INTEGER) AS seller_rank, seller_id, items,
       CAST(items AS DOUBLE) / CAST((SELECT count(*) FROM clean_order_items) AS DOUBLE) AS item_share
FROM ranked WHERE r <= 10
"""

TOP_CATEGORIES_BY_REVENUE_SQL = """
WITH per_cat AS (
  SELECT product_category_name,
         CAST(CAST((2 * sum(CAST(price_capped * 10000 AS BIGINT)) + 100) // 200 AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,2)) AS revenue,
         count(*)::BIGINT AS items
  FROM item_dimensions WHERE product_category_name IS NOT NULL GROUP BY 1
),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_category_name ASC) AS r FROM per_cat)
SELECT CAST(r AS INTEGER) AS category_rank, product_category_name, revenue, items FROM ranked WHERE r <= 10
"""

SELLER_LATE_RATE_SQL = """
WITH pairs AS (
  SELECT d.seller_id, d.order_id, count(*) AS items, max(f.is_late_delivery) AS late
  FROM item_dimensions d JOIN feature_store f ON f.order_id = d.order_id GROUP BY 1, 2
)
SELECT seller_id, sum(items)::BIGINT AS items, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE late = 1)::BIGINT AS late_orders,
       (count(*) FILTER (WHERE late = 1))::DOUBLE / count(*)::DOUBLE AS late_share
FROM pairs GROUP BY seller_id
"""


def _late_rate(keys: str, extra_name: str, extra_expr: str, source: str = "feature_store") -> str:
    return f"""
SELECT {keys}, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE is_late_delivery = 1)::BIGINT AS late_orders,
       (count(*) FILTER (WHERE is_late_delivery = 1))::DOUBLE / count(*)::DOUBLE AS late_share,
       avg(CAST({extra_expr} AS DOUBLE)) AS {extra_name}
FROM {source} GROUP BY {keys}
"""


STATE_LATE_RATE_SQL = _late_rate("customer_state", "avg_promised_days", "promised_delivery_days")
CATEGORY_LATE_RATE_SQL = _late_rate("product_category_bucket", "avg_item_value", "item_value_capped")
MONTHLY_LATE_RATE_SQL = _late_rate(
    "purchase_year, purchase_month",
    "avg_promised_days",
    "promised_delivery_days",
    "(SELECT * EXCLUDE (purchase_month), CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year, "
    "CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month FROM feature_store)",
)

CUSTOMER_LIFETIME_SUMMARY_SQL = """
SELECT customer_key, count(*)::BIGINT AS orders, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase,
       CAST(sum(item_value_capped) AS DECIMAL(24,2)) AS total_item_value,
       CAST(sum(payment_value) AS DECIMAL(24,2)) AS total_payment_value,
       sum(is_late_delivery)::BIGINT AS late_orders
FROM feature_store GROUP BY customer_key
"""

REPEAT_CUSTOMER_SHARE_SQL = """
WITH per_key AS (SELECT customer_key, count(*) AS n FROM feature_store GROUP BY 1),
t AS (
  SELECT count(*)::BIGINT AS customers, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_customers,
         coalesce(sum(n), 0)::BIGINT AS orders, coalesce(sum(n) FILTER (WHERE n >= 2), 0)::BIGINT AS repeat_orders
  FROM per_key
)
SELECT customers, repeat_customers,
       CASE WHEN customers = 0 THEN NULL ELSE repeat_customers::DOUBLE / customers::DOUBLE END AS repeat_share,
       orders, repeat_orders,
       CASE WHEN orders = 0 THEN NULL ELSE repeat_orders::DOUBLE / orders::DOUBLE END AS repeat_order_share
FROM t
"""

COHORT_FUNNEL_SQL = """
WITH d AS (SELECT * FROM clean_orders WHERE order_status = 'delivered'),
k AS (SELECT * FROM d WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL),
c AS (SELECT * FROM k WHERE customer_id IN (SELECT customer_id FROM clean_customers)),
i AS (SELECT * FROM c WHERE order_id IN (SELECT order_id FROM item_dimensions))
SELECT 1 AS step_number, 'raw_rows' AS step, (SELECT count(*) FROM shop_orders)::BIGINT AS orders
UNION ALL SELECT 2, 'clean_orders', (SELECT count(*) FROM clean_orders)
UNION ALL SELECT 3, 'delivered', (SELECT count(*) FROM d)
UNION ALL SELECT 4, 'known_dates', (SELECT count(*) FROM k)
UNION ALL SELECT 5, 'customer_matched', (SELECT count(*) FROM c)
UNION ALL SELECT 6, 'items_matched', (SELECT count(*) FROM i)
"""

FEATURE_STORE_CHECKS_SQL = """
SELECT 'order_id_unique' AS rule,
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM feature_store GROUP BY order_id) WHERE n > 1), 0)::BIGINT AS violations
UNION ALL SELECT 'label_binary', count(*) FILTER (WHERE is_late_delivery IS NULL OR is_late_delivery NOT IN (0, 1)) FROM feature_store
UNION ALL SELECT 'money_non_negative', count(*) FILTER (WHERE item_value_capped < 0 OR freight_value_capped < 0
    OR avg_item_price_capped < 0 OR payment_value < 0 OR prior_three_order_value < 0) FROM feature_store
UNION ALL SELECT 'items_positive', count(*) FILTER (WHERE item_count IS NULL OR item_count < 1) FROM feature_store
UNION ALL SELECT 'calendar_range', count(*) FILTER (WHERE NOT coalesce(purchase_month BETWEEN 1 AND 12
    AND purchase_day_of_week BETWEEN 0 AND 6, false)) FROM feature_store
UNION ALL SELECT 'history_consistent', count(*) FILTER (WHERE (prior_customer_orders = 0 AND days_since_prior_purchase IS NOT NULL)
    OR (prior_customer_orders <> 0 AND days_since_prior_purchase IS NULL)) FROM feature_store
"""


def _repeats(name: str, table: str, keys: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, '{keys.replace(' ', '')}' AS key_columns, "
        f"(SELECT count(*) FROM (SELECT {keys} FROM {table} GROUP BY {keys} HAVING count(*) > 1))::BIGINT AS repeated_keys"
    )


CLEAN_KEY_ASSERTIONS_SQL = "\nUNION ALL\n".join(
    [
        _repeats("clean_orders", "clean_orders", "order_id"),
        _repeats("clean_order_items", "clean_order_items", "order_id, order_item_id"),
        _repeats("clean_customers", "clean_customers", "customer_id"),
        _repeats("clean_products", "clean_products", "product_id"),
        _repeats("clean_sellers", "clean_sellers", "seller_id"),
        _repeats("clean_order_payments", "clean_order_payments", "order_id, payment_sequential"),
        _repeats("order_feature_store", "feature_store", "order_id"),
    ]
)

CLEAN_TABLES_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS row_count"
    for t in ("clean_orders", "clean_order_items", "clean_customers", "clean_products", "clean_sellers", "clean_order_payments")
)

_VISITS = """
visits AS (
  SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp,
         row_number() OVER w AS visit_number,
         date_diff('day', CAST(lag(o.order_purchase_timestamp) OVER w AS DATE), CAST(o.order_purchase_timestamp AS DATE)) AS days_since_prior
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  WINDOW w AS (PARTITION BY c.customer_unique_id ORDER BY
      o.order_purchase_timestamp ASC NULLS LAST, o.order_id ASC NULLS LAST,
      o.customer_id ASC NULLS LAST, o.order_status ASC NULLS LAST, o.order_approved_at ASC NULLS LAST,
      o.order_delivered_carrier_date ASC NULLS LAST, o.order_delivered_customer_date ASC NULLS LAST,
      o.order_estimated_delivery_date ASC NULLS LAST, c.customer_unique_id ASC NULLS LAST,
      c.customer_zip_code_prefix ASC NULLS LAST, c.customer_city ASC NULLS LAST, c.customer_state ASC NULLS LAST)
)
"""

VISIT_SEQUENCE_FULL_SQL = f"""WITH {_VISITS}
SELECT order_id, customer_unique_id, CAST(visit_number AS INTEGER) AS visit_number,
       CAST(days_since_prior AS INTEGER) AS days_since_prior FROM visits
"""

VISIT_SEQUENCE_TOP20_SQL = f"""WITH {_VISITS}
SELECT order_id, CAST(visit_number AS INTEGER) AS visit_number, CAST(days_since_prior AS INTEGER) AS days_since_prior
FROM visits
ORDER BY customer_unique_id ASC NULLS LAST, order_purchase_timestamp ASC NULLS LAST, order_id ASC, visit_number ASC
LIMIT 20
"""

STREAMING_DAILY_ORDERS_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*)::BIGINT AS raw_rows,
       count(DISTINCT nullif(trim(order_id, ' '), ''))::BIGINT AS distinct_orders,
       count(*) FILTER (WHERE lower(trim(order_status, ' ')) = 'delivered')::BIGINT AS delivered_rows,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)::BIGINT AS late_rows
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""


def _profile_sql(numeric_only: bool) -> str:
    parts = []
    for table, ddl in DECLARED_SCHEMAS.items():
        for item in ddl.split(", "):
            name, data_type = item.split(" ", 1)
            q = f'"{name}"'
            is_numeric = data_type in ("int", "bigint", "double") or data_type.startswith("decimal")
            if numeric_only:
                if not is_numeric:
                    continue
                parts.append(
                    f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type, "
                    f"count({q})::BIGINT AS row_count, count(*) FILTER (WHERE {q} IS NULL)::BIGINT AS null_count, "
                    f"min({q})::DOUBLE AS min_value, max({q})::DOUBLE AS max_value, "
                    f"sum({q})::DOUBLE / nullif(count({q}), 0)::DOUBLE AS avg_value, stddev_samp({q}::DOUBLE) AS stddev_value, "
                    f"quantile_cont({q}::DOUBLE, 0.5) AS median_value FROM {table}"
                )
            else:
                blank = (
                    f"count(*) FILTER (WHERE {q} IS NOT NULL AND regexp_full_match({q}, '[ \\t\\n\\r\\f\\x0B]*'))::BIGINT"
                    if data_type == "string"
                    else "NULL::BIGINT"
                )
                parts.append(
                    f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                    f"count(*) FILTER (WHERE {q} IS NULL)::BIGINT AS null_count, {blank} AS blank_count FROM {table}"
                )
    return "\nUNION ALL\n".join(parts)


NULL_BLANK_PROFILE_SQL = _profile_sql(numeric_only=False)
NUMERIC_PROFILE_SQL = _profile_sql(numeric_only=True)

DELIVERY_DELAY_DISTRIBUTION_SQL = """
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delay_days,
       count(*)::BIGINT AS orders
FROM clean_orders
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
  AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY 1, 2, 3
"""

CARRIER_HANDOFF_LAG_SQL = """
WITH rows_ AS (
  SELECT i.seller_id, i.shipping_limit_date, o.order_approved_at, o.order_delivered_carrier_date,
         CASE WHEN o.order_approved_at IS NULL OR o.order_delivered_carrier_date IS NULL THEN NULL
              ELSE epoch(o.order_delivered_carrier_date) - epoch(o.order_approved_at) END AS secs
  FROM clean_order_items i JOIN clean_orders o ON o.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL
)
SELECT seller_id, count(*)::BIGINT AS items, count(order_delivered_carrier_date)::BIGINT AS handed_over,
       count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date)::BIGINT AS late_handoffs,
       CASE WHEN count(order_delivered_carrier_date) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date))::DOUBLE
                 / count(order_delivered_carrier_date)::DOUBLE END AS late_handoff_share,
       CASE WHEN count(secs) = 0 THEN NULL
            ELSE sum(CAST(secs AS BIGINT))::DOUBLE / (count(secs) * 3600)::DOUBLE END AS avg_approval_to_carrier_hours
FROM rows_ GROUP BY seller_id
"""
