"""The hot-key split of the sequence operator must equal a plain per-entity window."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators.history import sequence_history, split_by_rank
from quayside.plans import features
from quayside.sources.tables import FEATURE_INPUTS, read_tables
from tests.oracle import assert_same, bag


def _plain(df):
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), F.col("id"))
    return df.select(
        "id",
        F.row_number().over(w).alias("n"),
        F.lag("t").over(w).alias("prev"),
        F.sum("v").over(w.rowsBetween(-3, -1)).alias("s"),
    )


def test_split_equals_plain_window(spark):
    base = dt.datetime(2018, 1, 1)
    rows = []
    # Made-up rows for the test: one hot key (some rows sharing a time, some with no time), light keys.
    for i in range(60):
        t = None if i % 17 == 0 else base + dt.timedelta(hours=(i * 7) % 50)
        rows.append(("hot", f"o{i:03d}", t, Decimal(i) / 4))
    for i in range(10):
        rows.append((f"k{i % 3}", f"x{i:03d}", base + dt.timedelta(days=i), Decimal(i)))
    rows.append((None, "n1", base, Decimal("1.50")))
    rows.append((None, "n2", base, None))
    df = spark.createDataFrame(rows, "k string, id string, t timestamp_ntz, v decimal(14,2)")
    expected = {r.id: (r.n, r.prev, r.s) for r in _plain(df).collect()}
    for split in (1, 4, 7, 1000):
        out = sequence_history(
            df, "k", [F.col("t").asc_nulls_last(), F.col("id").asc()], "t", "v", 3, rows_per_split=split
        )
        got = {r.id: (r.seq_number, r.seq_prev_time, r.seq_prior_sum) for r in out.collect()}
        assert got == expected, split


def test_feature_store_with_every_customer_split(spark, sf001):
    raw = read_tables(spark, sf001, FEATURE_INPUTS)
    split = features.order_feature_store(raw, rows_per_split=1)
    assert bag(split.collect()) == bag(features.order_feature_store(raw).collect())


def test_visit_sequence_with_every_person_split(spark, odd):
    from quayside.plans import insights, insights_sql
    from quayside.sources.tables import read_table

    full = insights.visit_sequence_full(
        read_table(spark, odd, "shop_orders"), read_table(spark, odd, "customers"), rows_per_split=2
    ).drop("order_purchase_timestamp")
    assert_same(full, odd, insights_sql.VISIT_SEQUENCE_FULL_SQL)


def test_hot_person_is_cut_evenly_whatever_the_times(spark):
    early, late = dt.datetime(1970, 1, 1), dt.datetime(2037, 1, 1)
    shared = dt.datetime(2018, 1, 1)
    # Made-up rows for the test: two far-off times, many equal ones and many missing ones.
    rows = [("hot", i, early if i == 0 else late if i == 1 else None if i % 2 else shared, Decimal(i)) for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, id long, t timestamp_ntz, v decimal(14,2)").repartition(8, "id")
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    sizes = [row["count"] for row in split_by_rank(df, "k", order, parts=8).groupBy("__part").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 2 * 500

    got = sequence_history(df, "k", order, "t", "v", 3, rows_per_split=500)
    expected = {r.id: (r.n, r.prev, r.s) for r in _plain(df).collect()}
    assert {r.id: (r.seq_number, r.seq_prev_time, r.seq_prior_sum) for r in got.collect()} == expected
