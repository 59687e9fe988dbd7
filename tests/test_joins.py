"""Salted joins must equal plain joins, whichever keys are hot."""

import pytest

from quayside.operators import joins
from quayside.operators.joins import frequent_keys, rows_of_few, salted_join
from quayside.plans import features
from quayside.sources.tables import FEATURE_INPUTS, read_tables
from tests.oracle import bag


def test_salted_join_equals_plain_join(spark):
    # Made-up rows: one hot key, NULL keys, keys without a match and repeated dimension keys.
    fact = spark.createDataFrame(
        [("h", i) for i in range(40)] + [("c", 1), ("c", 1), (None, 2), ("x", 3)], "k string, v int"
    )
    dim = spark.createDataFrame([("h", "H"), ("c", "C"), ("c", "C2"), ("y", "Y")], "k string, d string")
    for how in ("inner", "left"):
        plain = bag(fact.join(dim, "k", how).collect())
        for hot in (1, 5, 1000):
            got = salted_join(fact, dim, "k", how, hot_rows=hot, salts=7)
            assert bag(got.select("k", "v", "d").collect()) == plain, (how, hot)


def test_item_dimensions_with_every_key_salted(spark, sf001):
    clean = features.CleanTables(read_tables(spark, sf001, FEATURE_INPUTS))
    plain, salted = (features.known_items(clean.stored_items, clean.products, clean.sellers, hot) for hot in (1_000_000, 1))
    assert bag(salted.select(*plain.columns).collect()) == bag(plain.collect())


def test_frequent_keys_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "COUNTED_BUCKETS", 3)
    # Made-up keys: "a" and null are frequent, the others share their buckets.
    df = spark.createDataFrame([("a",)] * 9 + [(None,)] * 6 + [(c,) for c in "bcdefghbcd"], "k string")
    assert bag(frequent_keys(df, "k", 5).collect()) == bag([("a", 9), (None, 6)])
    assert frequent_keys(df, "k", 9).isEmpty()


@pytest.mark.parametrize("most", [0, 100])
def test_rows_of_few_equal_a_semi_join(spark, monkeypatch, most):
    monkeypatch.setattr(joins, "MOST_FEW", most)
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "k string, v int")
    ids = spark.createDataFrame([("a",), ("a",), (None,), ("z",)], "k string")
    assert bag(rows_of_few(rows, ids, "k").collect()) == bag([("a", 1), ("a", 1)])


def test_known_sellers_sent_or_joined_by_shuffle(spark, sf0001, monkeypatch):
    clean = features.CleanTables(read_tables(spark, sf0001, FEATURE_INPUTS))
    sent = features.known_items(clean.stored_items, clean.products, clean.sellers)
    monkeypatch.setattr(features, "MOST_SENT_SELLERS", 0)
    shuffled = features.known_items(clean.stored_items, clean.products, clean.sellers)
    assert bag(shuffled.select(*sent.columns).collect()) == bag(sent.collect())
