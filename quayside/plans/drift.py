"""How far the model's features moved between the training and the test period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.timeline import running_totals
from quayside.plans.modeling import CATEGORICAL, NUMERIC, TRAIN_CUTOFF
from quayside.session import materialize

PERIODS = ("train", "test")


def value_counts(rows: DataFrame, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """``feature``, ``number`` or ``name`` (its value), and how many ``train`` and ``test`` rows hold it."""
    numbers = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("name")) for c in NUMERIC]
    names = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("name")) for c in CATEGORICAL]
    train = F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    values = rows.select(train.alias("is_train"), F.explode(F.array(*numbers, *names)).alias("value")).select("is_train", "value.*")
    return values.groupBy("feature", "number", "name").agg(F.count_if("is_train").alias("train"), F.count_if(~F.col("is_train")).alias("test"))


def feature_drift(rows: DataFrame, cutoff: str = TRAIN_CUTOFF, parts: int | None = None) -> DataFrame:
    """Per feature: the share of nulls in each period and the ``distance`` of its two distributions.

    For numbers this is the largest gap between the shares of values at most x, over all x (the statistic
    of the Kolmogorov-Smirnov test). For categories it is half the sum of the differences between their
    shares. Only values that aren't null count. Equal values are counted together first. The shares then
    come from one running total over all distinct values, which is spread over many tasks.
    """
    counts = materialize(value_counts(rows, cutoff), "value-counts")
    missing = F.col("number").isNull() & F.col("name").isNull()
    sums = [F.sum(period).alias(f"{period}_rows") for period in PERIODS]
    nulls = [F.coalesce(F.sum(F.when(missing, F.col(period))), F.lit(0)).alias(f"{period}_nulls") for period in PERIODS]
    sizes = materialize(counts.groupBy("feature").agg(*sums, *nulls), "feature-sizes")

    held = counts.where(~missing).join(F.broadcast(sizes), "feature")
    shares = {period: F.col(period) / F.nullif(F.col(f"{period}_rows") - F.col(f"{period}_nulls"), F.lit(0)) for period in PERIODS}
    moved = held.where("name IS NOT NULL").groupBy("feature").agg((F.sum(F.abs(shares["train"] - shares["test"])) / 2).alias("distance"))

    totals = running_totals(counts.where("number IS NOT NULL"), "feature", ["number"], PERIODS, parts)
    reached = totals.select("feature", *((F.col(f"{period}_before") + F.col(period)).alias(period) for period in PERIODS))
    gap = reached.join(F.broadcast(sizes), "feature").groupBy("feature").agg(F.max(F.abs(shares["train"] - shares["test"])).alias("distance"))

    null_shares = [(F.col(f"{period}_nulls") / F.nullif(F.col(f"{period}_rows"), F.lit(0))).alias(f"{period}_null_share") for period in PERIODS]
    return sizes.join(F.broadcast(moved.union(gap)), "feature", "left").select("feature", *null_shares, "distance")
