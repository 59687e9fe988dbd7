"""Timelines, seller records, open-order features and drift, against plain versions on small rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.operators.timeline import latest_before, running_totals
from quayside.plans import drift, features
from quayside.plans.modeling import NUMERIC
from quayside.plans.track_record import SELLER_TRACK_RECORD_SQL, seller_track_record
from quayside.sources.tables import FEATURE_INPUTS, read_tables
from tests.oracle import assert_same


@pytest.mark.parametrize("parts", [1, 7])
def test_totals_and_states_of_a_busy_key(spark, parts):
    draw = random.Random(4)
    # Made-up rows: one busy key, a null key, ties in time and rows without a state.
    rows = [(draw.choice(["hot"] * 8 + ["a", None]), draw.randrange(50), i, draw.randrange(9), draw.choice([None, i])) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t int, id int, v long, s int")
    expected, total, last = {}, defaultdict(int), {}
    for k, _, i, v, s in sorted(rows, key=lambda row: row[1:3]):
        expected[i] = (total[k], last.get(k))
        total[k] += v
        last[k] = last.get(k) if s is None else s
    assert {r.id: r.v_before for r in running_totals(df, "k", ["t", "id"], ["v"], parts).collect()} == {i: e[0] for i, e in expected.items()}
    assert {r.id: r.s_before for r in latest_before(df, "k", ["t", "id"], "s", parts).collect()} == {i: e[1] for i, e in expected.items()}


@pytest.fixture(scope="module")
def built(spark, sf0001, tmp_path_factory):
    """Cleaned tables, the feature table and a folder with the tables that the plain SQL reads."""
    clean = features.CleanTables(read_tables(spark, sf0001, FEATURE_INPUTS))
    context = features.order_context(clean)
    place = str(tmp_path_factory.mktemp("steps"))
    dims = features.item_dimensions(features.capped_items(clean.stored_items), clean.products, clean.sellers)
    for name, table in {"clean_orders": clean.orders, "item_dimensions": dims, "feature_store": features.add_history(context)}.items():
        table.write.parquet(f"{place}/{name}.parquet")
    return clean, spark.read.parquet(f"{place}/feature_store.parquet"), place


def test_seller_records_equal_nested_count(built, sf0001):
    clean, _, place = built
    assert_same(seller_track_record(clean, parts=5), sf0001, SELLER_TRACK_RECORD_SQL, place)


def _orders(spark, rows):
    """Made-up orders of one customer and one seller: id, status, purchase, delivery (days of 2018; promised on day 50)."""
    day = dt.datetime(2018, 1, 1)
    times = [(i, "c", s, *(None if d is None else day + dt.timedelta(days=d) for d in (bought, delivered, 50))) for i, s, bought, delivered in rows]
    kinds = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    orders = spark.createDataFrame(times, kinds + "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    one = {
        "customers": "SELECT 'c' customer_id, 'u' customer_unique_id, 'SP' customer_state",
        "products": "SELECT 'p' product_id, 'toys' product_category_name, 7 product_weight_g",
        "sellers": "SELECT 's' seller_id, 'SP' seller_state",
        "payments": "SELECT '' order_id, 1.5BD payment_value, 1 payment_installments, 'x' payment_type LIMIT 0",
    }
    items = orders.select(
        "order_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("order_item_id"), F.lit("p").alias("product_id"), F.lit("s").alias("seller_id"),
        F.datediff("order_purchase_timestamp", F.lit("2017-12-31")).cast("decimal(12,2)").alias("price"), F.lit(1).cast("decimal(12,2)").alias("freight_value"),
    )
    return features.CleanTables.from_cleaned({"orders": orders, "items": items, "stored_items": items, **{k: spark.sql(v) for k, v in one.items()}})


def test_seller_record_by_hand(spark):
    rows = [
        ("a", "delivered", 1, 5),
        ("b", "delivered", 5, 60),  # bought the moment a arrives, so a isn't known; late
        ("c", "delivered", 6, 7),
        ("d", "delivered", 70, 65),  # stamped as delivered before its purchase
        ("e", "delivered", 71, 72),
        ("f", "shipped", 80, None),
    ]
    found = {r.order_id: tuple(r)[2:] for r in seller_track_record(_orders(spark, rows), parts=3).collect()}
    assert found == {"a": (0, 0, None), "b": (0, 0, None), "c": (1, 0, 0.0), "d": (3, 1, 1 / 3), "e": (4, 2, 0.5)}


def test_open_orders_by_hand(spark):
    rows = [
        ("a", "delivered", 1, 5), ("b", "delivered", 2, 5), ("c", "delivered", 3, 9), ("d", "delivered", 8, 9),
        ("e", "shipped", 0, None), ("f", "created", 2, None), ("g", "approved", 9, None), ("h", "canceled", 9, None), ("i", "processing", 9, None),
    ]
    clean = _orders(spark, rows)
    caps = spark.sql("SELECT 4BD price_p99, 1BD freight_p99")
    found = {r.order_id: r for r in features.open_order_features(clean, caps, parts=4).collect()}
    history = {key: (r.prior_customer_orders, r.days_since_prior_purchase, float(r.prior_three_order_value)) for key, r in found.items()}
    # Order b, bought at the same time as f, comes first by its id. Each item costs its day plus one, at most 4.
    assert history == {"e": (0, None, 0.0), "f": (2, 0, 10.0), "g": (4, 1, 22.0), "i": (4, 1, 22.0)}
    assert found["e"].item_value_capped == 2 and found["g"].item_value_capped == 8 and "is_late_delivery" not in found["e"].asDict()


def test_later_items_never_change_the_kept_caps(spark):
    clean = _orders(spark, [("a", "delivered", 1, 5), ("b", "delivered", 300, 305), ("c", "shipped", 310, None)])
    assert float(features.holdout_caps(clean, features.TRAIN_CUTOFF).first().price_p99) == 2
    uncapped = features.open_order_features(clean, features.holdout_caps(clean, "2017-01-01 00:00:00")).first()
    assert uncapped.order_id == "c" and uncapped.item_value_capped == 622


def test_only_people_with_open_orders_are_described(built, monkeypatch):
    clean, store, _ = built
    described = []
    context = features.order_context
    monkeypatch.setattr(features, "order_context", lambda *args, **kinds: described.append(context(*args, **kinds)) or described[0])
    features.open_order_features(clean, features.no_caps(store.sparkSession))
    people = {True: set(), False: set()}
    for row in described[0].select("is_open", "customer_key").collect():
        people[row.is_open].add(row.customer_key)
    assert people[False] <= people[True] and described[0].where("NOT is_open").count() < store.count()


def test_caps_are_fitted_on_stored_money(built, monkeypatch):
    clean, _, _ = built
    fitted = []
    monkeypatch.setattr(features, "price_caps", lambda items, p: fitted.append(items))
    features.holdout_caps(clean, features.TRAIN_CUTOFF)
    assert fitted[0].columns == ["price", "freight_value"] and fitted[0].inputFiles()


def test_open_orders_are_never_labelled(built):
    clean, store, _ = built
    rows = features.open_order_features(clean, features.holdout_caps(clean, features.TRAIN_CUTOFF))
    assert rows.columns == [name for name in features.FEATURE_COLUMNS if name != "is_late_delivery"]
    assert rows.count() > 0 and rows.join(store, "order_id").isEmpty()


def test_drift_equals_plain_distances(built):
    _, store, _ = built
    found = {r.feature: r for r in drift.feature_drift(store, parts=6).collect()}
    assert len(found) == 18
    cutoff = dt.datetime.fromisoformat(features.TRAIN_CUTOFF)
    rows = store.collect()
    for name, result in found.items():
        periods = [[r[name] for r in rows if (r.order_purchase_timestamp < cutoff) == train] for train in (True, False)]
        kept = [[v for v in period if v is not None] for period in periods]
        nulls = [1 - len(k) / len(p) for k, p in zip(kept, periods, strict=True)]
        if name in NUMERIC:
            gaps = [abs(sum(v <= x for v in kept[0]) / len(kept[0]) - sum(v <= x for v in kept[1]) / len(kept[1])) for x in set(kept[0] + kept[1])]
            distance = max(gaps)
        else:
            counts = [Counter(k) for k in kept]
            distance = sum(abs(counts[0][v] / len(kept[0]) - counts[1][v] / len(kept[1])) for v in counts[0] | counts[1]) / 2
        assert (result.train_null_share, result.test_null_share, result.distance) == pytest.approx((*nulls, distance)), name


def test_drift_of_one_period(built):
    _, store, _ = built
    later = store.where(F.col("order_purchase_timestamp") >= F.lit(features.TRAIN_CUTOFF).cast("timestamp_ntz"))
    assert {(r.train_null_share, r.distance) for r in drift.feature_drift(later).collect()} == {(None, None)}


def test_drift_stays_when_periods_are_swapped(built):
    _, store, _ = built
    late = F.col("order_purchase_timestamp") >= F.lit(features.TRAIN_CUTOFF).cast("timestamp_ntz")
    swapped = store.withColumn("order_purchase_timestamp", F.when(late, F.lit("2017-01-01")).otherwise(F.lit("2019-01-01")).cast("timestamp_ntz"))
    distances = [{r.feature: r.distance for r in drift.feature_drift(rows).collect()} for rows in (store, swapped)]
    assert distances[0] == pytest.approx(distances[1])
