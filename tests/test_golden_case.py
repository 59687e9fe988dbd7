"""A small messy dataset with answers derived by hand, independent of Spark and of the SQL.

All rows are made up for the test; all dates are in 2018.
"""

import datetime as dt
from decimal import Decimal

import pytest

from quayside.plans import features, insights
from quayside.plans.cleaning import clean_orders, translation_key_check

D = Decimal


def ts(month, day, hour=0, minute=0, second=0):
    return dt.datetime(2018, month, day, hour, minute, second)


@pytest.fixture(scope="module")
def golden(spark):
    orders = [
        ("o1", "c1", "delivered", ts(1, 7, 10), ts(1, 10, 12), ts(1, 15)),
        (" o1 ", "c1", "canceled", None, None, None),
        ("o2", "c2", " Delivered ", ts(1, 8, 23, 59), ts(1, 20, 8), ts(1, 20)),
        ("o3", "c1", "delivered", ts(1, 9, 0, 1), ts(1, 19), ts(1, 19)),
        ("o4", "c1", "delivered", ts(1, 9, 0, 1), ts(1, 12), ts(1, 10, 0, 8, 12)),
        ("o5", "c2", "delivered", ts(2, 3, 12), ts(2, 5), ts(2, 10)),
        ("o6", "c3", "delivered", ts(3, 1), ts(3, 4), ts(3, 8)),
        ("o7", "c1", "shipped", ts(1, 8), ts(1, 30), ts(1, 20)),
        ("o8", "c1", "delivered", ts(1, 8), None, ts(1, 20)),
        ("o9", "c9", "delivered", ts(4, 1), ts(4, 2), ts(4, 5)),
    ]
    shop_orders = spark.createDataFrame(
        [(o, c, s, p, None, None, d, e) for o, c, s, p, d, e in orders],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    items = [
        ("o1", 1, "p1", "s1", D("10.00"), D("1.00")),
        ("o1", 1, "p1", "s1", None, D("9.00")),
        ("o1", 2, "p2", "s2", D("20.01"), D("2.00")),
        ("o2", 1, " p1", "s1", D("30.00"), D("-3.00")),
        ("o3", 1, "p3", "s3", D("-5.00"), None),
        ("o4", 1, "p4", "s1", D("40.00"), D("4.00")),
        ("o5", 1, "p1", "s1", D("1000.00"), D("50.00")),
        ("o5", 2, "p9", "s1", D("60.00"), D("6.00")),
        ("o6", 1, "p1", "s2", D("50.00"), D("5.00")),
        ("o6", None, "p1", "s2", D("70.00"), D("7.00")),
        ("o7", 1, "p1", "s1", D("12.00"), D("1.20")),
        ("o8", 1, "p1", "s1", D("14.00"), D("1.40")),
        ("o9", 1, "p1", "s1", D("25.00"), D("2.50")),
        ("oX", 1, "p1", "s9", D("15.00"), D("1.50")),
    ]
    order_items = spark.createDataFrame(
        [(o, i, p, s, None, pr, f) for o, i, p, s, pr, f in items],
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2)",
    )
    payments = spark.createDataFrame(
        [
            ("o1", 1, "Credit_Card ", 3, D("20.00")),
            ("o1", 1, "voucher", 1, D("5.00")),
            ("o1", 2, "voucher", 1, D("13.01")),
            ("o2", None, "boleto", 1, D("10.00")),
            ("o2", None, "boleto", 2, D("30.00")),
            ("o3", 1, " ", -1, D("-4.00")),
            ("o5", 1, "credit_card", 10, D("1116.00")),
            ("o6", 1, "boleto", None, None),
        ],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(12,2)",
    )
    customers = spark.createDataFrame(
        [("c1", "u1", None, " São Paulo", "sp "), ("c1", None, None, "x", "XX"), ("c2", " u1", None, "rio", "RJ"), ("c3", " ", None, None, "M1")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string",
    )
    products = spark.createDataFrame(
        [("p1", " Beleza_Saude", 500), ("p2", "brinquedos", 1200), ("p3", None, None), ("p4", "telefonia", 300)],
        "product_id string, product_category_name string, product_weight_g int",
    ).selectExpr("*", "CAST(NULL AS INT) AS product_length_cm", "CAST(NULL AS INT) AS product_height_cm", "CAST(NULL AS INT) AS product_width_cm")
    sellers = spark.createDataFrame(
        [("s1", None, None, "sp"), ("s2", None, None, "RJ"), ("s3", None, None, None)],
        "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
    )
    translation = spark.createDataFrame(
        [("beleza_saude", "Health_Beauty"), ("telefonia", " ")],
        "product_category_name string, product_category_name_english string",
    )
    return {
        "shop_orders": shop_orders,
        "order_items": order_items,
        "customers": customers,
        "products": products,
        "sellers": sellers,
        "order_payments": payments,
        "product_category_translation": translation,
    }


def test_cleaned_rows(golden):
    clean = features.CleanTables(golden)
    orders = {r.order_id: (r.customer_id, r.order_status, r.order_purchase_timestamp) for r in clean.orders.collect()}
    assert orders["o1"] == ("c1", "delivered", ts(1, 7, 10)) and orders["o2"][1] == "delivered"
    items = {(r.order_id, r.order_item_id): (r.product_id, r.seller_id, r.price, r.freight_value) for r in clean.items.collect()}
    assert items["o1", 1] == ("p1", "s1", D("10.00"), D("1.00"))
    assert items["o2", 1] == ("p1", "s1", D("30.00"), D("0.00"))
    assert items["o3", 1] == ("p3", "s3", D("0.00"), D("0.00"))
    assert ("o6", None) not in items
    assert {tuple(r) for r in clean.customers.collect()} == {
        ("c1", "u1", None, "são paulo", "SP"), ("c2", "u1", None, "rio", "RJ"), ("c3", None, None, None, "M1")
    }
    assert {r.product_id: r.product_category_name for r in clean.products.collect()} == {
        "p1": "health_beauty", "p2": "brinquedos", "p3": None, "p4": "telefonia"
    }
    assert {r.seller_id: r.seller_state for r in clean.sellers.collect()} == {"s1": "SP", "s2": "RJ", "s3": None}
    paid = {(r.order_id, r.payment_sequential, r.payment_type, r.payment_installments, r.payment_value) for r in clean.payments.collect()}
    assert paid == {
        ("o1", 1, "credit_card", 3, D("20.00")), ("o1", 2, "voucher", 1, D("13.01")), ("o2", None, "boleto", 2, D("30.00")),
        ("o3", 1, None, 0, D("0.00")), ("o5", 1, "credit_card", 10, D("1116.00")), ("o6", 1, "boleto", 0, D("0.00")),
    }


def test_repeated_translation_key_is_found(spark, golden):
    # Made-up lookup: one key in three spellings, a blank one and a missing one.
    rows = [("Toys", "a"), (" toys", "b"), ("toys ", None), ("x", "y"), (" ", "z"), (None, "z")]
    lookup = spark.createDataFrame(rows, golden["product_category_translation"].schema)
    assert [tuple(r) for r in translation_key_check(lookup).collect()] == [("toys", 3)]


def test_feature_table(golden):
    rows = {r.order_id: r for r in features.order_feature_store(golden).collect()}
    assert sorted(rows) == ["o1", "o2", "o3", "o4", "o5", "o6"]
    expected = {
        # order: key, state, month, dow, items, value, freight, avg, cats, bucket, states, weight,
        #        paid, installments, types, prior, days, prior3, promised, late
        "o1": ("u1", "SP", 1, 0, 2, "30.01", "3.00", "15.01", 2, "other", 2, 1200, "33.01", 3, 2, 0, None, "0.00", "7.58", 0),
        "o2": ("u1", "RJ", 1, 1, 1, "30.00", "0.00", "30.00", 1, "health_beauty", 1, 500, "30.00", 2, 1, 1, 1, "30.01", "11.00", 1),
        "o3": ("u1", "SP", 1, 2, 1, "0.00", "0.00", "0.00", 0, "unknown", 0, None, "0.00", 0, 0, 2, 1, "60.01", "10.00", 0),
        "o4": ("u1", "SP", 1, 2, 1, "40.00", "4.00", "40.00", 1, "other", 1, 300, "0.00", 0, 0, 3, 0, "60.01", "1.01", 1),
        "o5": ("u1", "RJ", 2, 6, 1, "896.60", "45.16", "896.60", 1, "health_beauty", 1, 500, "1116.00", 10, 1, 4, 25, "70.00", "6.50", 0),
        "o6": ("c3", "M1", 3, 4, 1, "50.00", "5.00", "50.00", 1, "health_beauty", 1, 500, "0.00", 0, 1, 0, None, "0.00", "7.00", 0),
    }
    for oid, e in expected.items():
        r = rows[oid]
        got = (
            r.customer_key, r.customer_state, r.purchase_month, r.purchase_day_of_week, r.item_count,
            str(r.item_value_capped), str(r.freight_value_capped), str(r.avg_item_price_capped), r.distinct_categories,
            r.product_category_bucket, r.distinct_seller_states, r.max_product_weight_g, str(r.payment_value),
            r.max_payment_installments, r.payment_type_count, r.prior_customer_orders, r.days_since_prior_purchase,
            str(r.prior_three_order_value), str(r.promised_delivery_days), r.is_late_delivery,
        )
        assert got == e, oid


def test_status_breakdown_and_visits(golden):
    status = {r.order_status: (r.orders, r.missing_delivery_date) for r in insights.status_breakdown(golden["shop_orders"]).collect()}
    assert status == {"delivered": (7, 1), "canceled": (1, 1), "shipped": (1, 0), " Delivered ": (1, 0)}
    visits = [tuple(r) for r in insights.visit_sequence_top20(golden["shop_orders"], golden["customers"]).collect()]
    assert visits == [
        ("o6", 1, None), ("o5", 1, None),
        ("o1", 1, None), ("o3", 2, 2), ("o4", 3, 0),
        ("o1", 1, None), ("o3", 2, 2), ("o4", 3, 0),
    ]


def test_cancelled_earlier_copy_hides_delivered(spark):
    rows = [("a", "c", "delivered", ts(1, 5)), (" a", "c", "canceled", ts(1, 4))]
    df = spark.createDataFrame(
        [(o, c, s, p, None, None, p, p) for o, c, s, p in rows],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    kept = clean_orders(df).collect()
    assert [(r.order_id, r.order_status) for r in kept] == [("a", "canceled")]
    hidden = insights.hidden_delivered_orders(df, clean_orders(df)).collect()
    assert [(r.order_id, r.kept_status, r.delivered_copies, r.raw_rows) for r in hidden] == [("a", "canceled", 1, 2)]
