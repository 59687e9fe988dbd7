"""Distributed exact percentiles against a brute-force computation."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.operators.percentiles import exact_medians, exact_percentile_values


def brute(values, p):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    x = Decimal(repr(p)) * (len(v) - 1)
    k = int(x)
    frac = x - k
    if frac == 0 or k + 1 >= len(v):
        return Decimal(v[k])
    return Decimal(v[k]) + frac * (Decimal(v[k + 1]) - Decimal(v[k]))


@pytest.mark.parametrize("accuracy,max_bracket", [(10_000, 200_000), (20, 5)])
def test_matches_brute_force(spark, accuracy, max_bracket):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        # Made-up values: heavy repeats, negatives, a long tail and NULLs.
        cents = rng.choice([1999, 1999, 1999, -500, 0]) if i % 3 == 0 else int(rng.paretovariate(1.2) * 1000)
        rows.append((Decimal(cents) / 100 if i % 17 else None, rng.randint(-5, 5), float(rng.random())))
    df = spark.createDataFrame(rows, "price decimal(12,2), small int, x double").repartition(5)
    ps = [0.0, 0.01, 0.5, 0.9, 0.99, 1.0]
    got = exact_percentile_values(df, ["price", "small", "x"], ps, accuracy=accuracy, max_bracket=max_bracket)
    for name, idx in (("price", 0), ("small", 1)):
        for p in ps:
            assert got[(name, p)] == brute([r[idx] for r in rows], p), (name, p)
    for p in ps:
        assert abs(float(got[("x", p)]) - float(brute([r[2] for r in rows], p))) < 1e-12


def test_empty_and_single(spark):
    df = spark.createDataFrame([(None,), (Decimal("2.50"),)], "v decimal(12,2)")
    assert exact_percentile_values(df, ["v"], [0.5, 0.99]) == {("v", 0.5): Decimal("2.50"), ("v", 0.99): Decimal("2.50")}
    empty = spark.createDataFrame([(None,)], "v decimal(12,2)")
    assert exact_percentile_values(empty, ["v"], [0.5]) == {("v", 0.5): None}


def test_medians_of_all_columns_at_once(spark):
    # Made-up columns: even and odd counts, many copies, NaN, infinity, nulls only and large whole numbers.
    inf, nan = float("inf"), float("nan")
    rows = [(i, i % 3, [1.5, nan, nan, nan][i % 4], [inf, None][i % 2], None, 2**62 + i) for i in range(8)]
    df = spark.createDataFrame(rows, "a int, b int, c double, `d.e` double, f int, g long").repartition(5)
    found = {column: median for (_, column), median in exact_medians({"t": df}, [("t", c) for c in df.columns]).items()}
    assert math.isnan(found.pop("c"))
    assert found == {"a": 3.5, "b": 1.0, "d.e": inf, "f": None, "g": float(2**62 + 3)}


def test_as_many_jobs_for_many_columns_as_for_few(spark):
    def jobs(columns):
        group = f"medians of {columns}"
        spark.sparkContext.setJobGroup(group, group)
        names = [f"c{i}" for i in range(columns)]
        exact_medians({"t": spark.range(50).select(*(F.col("id").alias(name) for name in names))}, [("t", name) for name in names])
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    try:
        assert jobs(300) <= jobs(3)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
