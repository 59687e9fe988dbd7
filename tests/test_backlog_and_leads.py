"""Open orders and marketing leads, against rows worked out by hand and by plain counting."""

import datetime as dt

from quayside import jobs
from quayside.plans import backlog, leads
from quayside.plans.features import CleanTables
from quayside.sources.tables import read_tables

ORDERS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz,"
    " order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)


def test_backlog_equals_counting_orders_at_each_midnight(spark, sf0001):
    clean = jobs.clean_orders(spark, sf0001)
    kept = []
    for row in clean.collect():
        bought, delivered, promised = row.order_purchase_timestamp, row.order_delivered_customer_date, row.order_estimated_delivery_date
        outcome_known = row.order_status == "delivered" and delivered
        if bought and promised and (outcome_known or (row.order_status in backlog.OPEN_STATUSES and not delivered)):
            kept.append((bought, delivered, promised))
    result = backlog.daily_delivery_backlog(clean, "2017-11-20", "2018-10-20").collect()
    assert len(result) == 335
    for row in result:
        midnight = dt.datetime.combine(row.day, dt.time()) + dt.timedelta(days=1)
        still_open = [promised for bought, delivered, promised in kept if bought < midnight and not (delivered and delivered < midnight)]
        assert row.open_orders == len(still_open), row
        assert row.overdue_orders == sum(promised < midnight for promised in still_open), row


def test_overdue_orders(spark):
    # Made-up orders for the test.
    day = dt.datetime(2018, 10, 1)
    orders = [
        ("a", "c1", "shipped", day, None, day, None, dt.datetime(2018, 10, 10)),
        ("b", "gone", " Created", None, None, None, None, dt.datetime(2018, 10, 16, 23)),
        ("c", "c1", "shipped", day, None, day, None, dt.datetime(2018, 10, 17)),
        ("d", "c1", "canceled", day, None, None, None, day),
        ("e", "c1", "shipped", day, None, day, day, day),
    ]
    items = [("a", 1, "p", "s2"), ("a", 2, "p", "s1"), ("a", 3, "p", "s2"), ("a", 4, "p", None)]
    item_columns = "order_id string, order_item_id int, product_id string, seller_id string"
    raw = {
        "shop_orders": spark.createDataFrame(orders, ORDERS),
        "order_items": spark.createDataFrame(items, item_columns).selectExpr(
            "*", "cast(null as timestamp_ntz) shipping_limit_date", "cast(1 as decimal(12,2)) price", "cast(1 as decimal(12,2)) freight_value"
        ),
        "customers": spark.createDataFrame([("c1", "u", 1, "x", "SP")], (
            "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string"
        )),
    }
    rows = {r.order_id: r for r in backlog.overdue_open_orders(CleanTables(raw)).collect()}
    assert {key: (r.days_overdue, r.customer_state, r.seller_ids) for key, r in rows.items()} == {"a": (7, "SP", ["s1", "s2"]), "b": (1, None, [])}


def test_leads(spark):
    # Made-up leads for the test.
    rows = [
        ("a", ["Shop", "shop ", None, ""]),
        (" a", ["shop", "\tnew"]),
        ("A", ["food", "food"]),
        ("b", None),
        (None, ["FOOD"]),
        ("  ", []),
    ]
    result = leads.marketing_leads_quality(spark.createDataFrame(rows, "lead_id string, tags array<string>"))
    assert {tuple(map(repr, r)) for r in result.collect()} == {
        tuple(map(repr, r))
        for r in [
            ("a", 2, 1, ["\tnew", "shop"], ["Shop", "shop", "shop "]),
            ("A", 1, 0, ["food"], ["food"]),
            ("b", 1, 0, [], []),
            (None, 2, 1, ["food"], ["FOOD"]),
        ]
    }


def test_leads_table_is_counted_whole(spark, odd):
    table = read_tables(spark, odd, ("marketing_leads",))["marketing_leads"]
    result = jobs.marketing_leads_quality(spark, odd).collect()
    assert sum(r.row_count for r in result) == table.count()
    assert len({r.lead_id for r in result}) == len(result)
