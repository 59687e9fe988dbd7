"""Equi-joins that stay balanced when one key holds a large share of the fact rows.

Keys with more than ``hot_rows`` fact rows are found by ``frequent_keys``.
The MOST_HOT_KEYS most frequent of them are broadcast. Fact
rows of a hot key are spread over ``salts`` sub-keys by a hash of the whole row (deterministic,
so a recomputed task sends every row to the same place), and only the dimension rows of hot keys
are replicated once per sub-key. Cold keys join on the key alone, exactly as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize

DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_SALTS = 64
MOST_HOT_KEYS = 1_000_000
"""Most keys that are salted; the others join as cold keys, which changes only the balance."""
MOST_FEW = 2_000_000
"""Most ids whose hashes are broadcast."""
COUNTED_BUCKETS = 1 << 16
"""Buckets of keys whose rows are counted before single keys are."""


def frequent_keys(df: DataFrame, key: str, more_than: int) -> DataFrame:
    """``key`` and ``__n``, its rows, for each key (null is one) with more than ``more_than`` rows in ``df``.

    Buckets of keys are counted first. Only the keys of buckets with that many rows are then counted one by
    one, so a table of mostly rare keys isn't shuffled to find that none of them is frequent.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(COUNTED_BUCKETS)).alias("__bucket")
    n = F.count(F.lit(1)).alias("__n")
    full = df.groupBy(bucket).agg(n).where(F.col("__n") > more_than).select("__bucket")
    rows = df.select(key, bucket).join(F.broadcast(full), "__bucket", "left_semi")
    return rows.groupBy(key).agg(n).where(F.col("__n") > more_than)


def rows_of_few(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``ids``, for ids that are likely few beside the rows.

    Hashes of up to MOST_FEW ids are broadcast, so that most other rows are left out where they are read
    instead of being shuffled. The ids themselves decide on the rest.
    """
    ids = materialize(ids.select(key).distinct(), "few_ids")
    if ids.limit(MOST_FEW + 1).count() <= MOST_FEW:
        hashes = ids.select(F.xxhash64(key).alias("__hash"))
        df = df.join(F.broadcast(hashes), F.xxhash64(df[key]) == F.col("__hash"), "left_semi")
    return df.join(ids, key, "left_semi")


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    hot_rows: int = DEFAULT_HOT_ROWS,
    salts: int = DEFAULT_SALTS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``fact.join(dim, key, how)`` for ``how`` in inner or left, with hot keys salted.

    Hot keys are counted on ``counted`` (default ``fact``): any cheaper frame holding the same
    keys will do, because which keys are salted never changes the result, only the balance.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = (
        frequent_keys((fact if counted is None else counted).where(F.col(key).isNotNull()), key, hot_rows)
        .orderBy(F.desc("__n"), key)
        .limit(MOST_HOT_KEYS)
        .select(key, F.lit(True).alias("__hot"))
    )
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts))
    salted_fact = (
        fact.join(F.broadcast(hot), key, "left")
        .withColumn("__salt", F.when(F.col("__hot"), salt).otherwise(F.lit(0)).cast("long"))
        .drop("__hot")
    )
    hot_dim = dim.join(F.broadcast(hot), key, "left_semi").withColumn(
        "__salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))
    )
    cold_dim = dim.join(F.broadcast(hot), key, "left_anti").withColumn("__salt", F.lit(0).cast("long"))
    return salted_fact.join(hot_dim.unionByName(cold_dim), [key, "__salt"], how).drop("__salt")
