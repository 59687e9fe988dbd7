"""Edge cases: session time zone, money overflow, tab-only values and state line breaks."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from quayside.functions.text import is_ascii_blank, is_malformed_state, normalize_text
from quayside.plans import features
from quayside.plans.cleaning import clean_order_items
from quayside.sources.tables import FEATURE_INPUTS, read_tables
from tests.oracle import bag


def test_features_do_not_depend_on_session_time_zone(spark, sf0001):
    raw = read_tables(spark, sf0001, FEATURE_INPUTS)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = bag(features.order_feature_store(raw).collect())
        # A zone with daylight-saving changes inside the data's time span.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = bag(features.order_feature_store(raw).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local


def test_money_too_large_for_its_type_fails(spark):
    # Made-up item whose price does not fit decimal(12,2).
    items = spark.createDataFrame(
        [("o1", 1, "p", "s", dt.datetime(2018, 1, 1), Decimal("12345678901.00"), Decimal("1.00"))],
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(20,2), freight_value decimal(20,2)",
    )
    with pytest.raises(ArithmeticException):
        clean_order_items(items).collect()


def test_blank_and_state_rules(spark):
    # Made-up text values: tab-only, empty, spaces, and states with a line break.
    df = spark.createDataFrame([("\t",), ("",), ("  ",), ("SP\n",), (" sp ",), ("X1",), (None,)], "v string")
    rows = df.select(
        "v",
        is_ascii_blank("v").alias("blank"),
        is_malformed_state("v").alias("bad"),
        normalize_text("v").alias("clean"),
    ).collect()
    got = {r.v: (r.blank, r.bad, r.clean) for r in rows}
    assert got["\t"] == (True, True, "\t")
    assert got[""] == (True, True, None)
    assert got["  "] == (True, True, None)
    assert got["SP\n"] == (False, True, "SP\n")
    assert got[" sp "] == (False, False, "sp")
    assert got["X1"][1] is True
    assert got[None] == (False, False, None)
