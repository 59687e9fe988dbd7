"""Results must not depend on row order or partitioning, and cleaned keys must be unique."""

from pyspark.sql import functions as F

from quayside.plans import features
from quayside.plans.cleaning import RULES, kept_raw_rows
from quayside.sources.tables import FEATURE_INPUTS, read_tables
from tests.oracle import bag


def _shuffled(tables, seed):
    return {name: df.orderBy(F.rand(seed)).repartition(7) for name, df in tables.items()}


def test_cleaning_ignores_row_order_and_partitions(spark, odd):
    raw = read_tables(spark, odd, tuple(RULES))
    for table in RULES:
        first = bag(kept_raw_rows(raw[table], table).collect())
        again = bag(kept_raw_rows(_shuffled({table: raw[table]}, 3)[table], table).collect())
        assert first == again, table


def test_feature_table_ignores_row_order_and_is_unique(spark, sf0001):
    raw = read_tables(spark, sf0001, FEATURE_INPUTS)
    base = features.order_feature_store(raw)
    rows = base.collect()
    assert len({r.order_id for r in rows}) == len(rows)
    assert all(r.item_value_capped >= 0 and r.payment_value >= 0 for r in rows)
    assert bag(rows) == bag(features.order_feature_store(_shuffled(raw, 5)).collect())


def test_later_order_changes_no_earlier_history(spark, sf0001):
    raw = read_tables(spark, sf0001, FEATURE_INPUTS)
    caps = features.price_caps(features.CleanTables(raw).items)
    full = {r.order_id: r for r in features.order_feature_store(raw, caps=caps).collect()}
    latest = max(full.values(), key=lambda r: (r.order_purchase_timestamp, r.order_id))
    trimmed = dict(raw)
    trimmed["shop_orders"] = raw["shop_orders"].where(
        F.coalesce(F.btrim("order_id", F.lit(" ")) != latest.order_id, F.lit(True))
    )
    fewer = {r.order_id: r for r in features.order_feature_store(trimmed, caps=caps).collect()}
    assert set(fewer) == set(full) - {latest.order_id}
    for oid, r in fewer.items():
        assert r == full[oid], oid
