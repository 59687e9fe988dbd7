"""Cleaned tables kept current from streams of raw rows.

The state store holds the best raw row per key, chosen with the same total order as batch
cleaning, so a better copy arriving late (an earlier purchase, a known product) replaces the
kept one, and the merged result equals batch cleaning of everything read so far, whatever the
batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import cleaning
from quayside.streaming.changelog import BYTES_PER_BATCH, appended_rows, latest_rows, run_to_change_log, table_stream


def best_row_changes(stream: DataFrame, table: str) -> DataFrame:
    """Streaming best raw row per cleaning key (emitted for keys a batch touches)."""
    return cleaning.best_rows(stream, table)


def kept_rows(spark: SparkSession, root: str, table: str, raw_schema) -> DataFrame:
    """Merged best raw rows from the change log (empty if nothing was read yet)."""
    n_keys = len(cleaning.RULES[table].key_columns())
    keys = [f"__k{i}" for i in range(n_keys)]
    key_ddl = ", ".join(
        f"{k} {t}" for k, t in zip(keys, _key_types(table, raw_schema))
    )
    schema = key_ddl + ", " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in raw_schema.fields)
    return latest_rows(spark, root, keys, schema).drop(*keys)


def _key_types(table: str, raw_schema) -> list[str]:
    rule = cleaning.RULES[table]
    return ["string"] + [raw_schema[c].dataType.simpleString() for c in rule.grouped]


def stream_clean_table(
    spark: SparkSession, folder: str, table: str, root: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Consume the raw table's stream into the change log; return the current kept raw rows."""
    stream = table_stream(spark, folder, table, bytes_per_batch)
    run_to_change_log(best_row_changes(stream, table), root)
    return kept_rows(spark, root, table, stream.schema)


def streaming_order_dedup(spark: SparkSession, folder: str, root: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Cleaned orders kept current from the raw order stream."""
    kept = stream_clean_table(spark, folder, "shop_orders", root, bytes_per_batch)
    return cleaning.normalize_orders(kept)


def streaming_item_dedup(spark: SparkSession, folder: str, root: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Cleaned order items kept current from the raw item stream."""
    kept = stream_clean_table(spark, folder, "order_items", root, bytes_per_batch)
    return cleaning.normalize_order_items(kept)


def stream_clean_tables(spark: SparkSession, folder: str, root: str, bytes_per_batch: int = BYTES_PER_BATCH) -> dict[str, DataFrame]:
    """All six cleaned tables from streams (translation rows are streamed and kept as a log)."""
    out = {}
    for table in ("shop_orders", "order_items", "customers", "products", "sellers", "order_payments"):
        kept = stream_clean_table(spark, folder, table, f"{root}/{table}", bytes_per_batch)
        out[table] = kept
    translation = table_stream(spark, folder, "product_category_translation", bytes_per_batch)
    run_to_change_log(translation, f"{root}/product_category_translation", output_mode="append")
    lookup = appended_rows(spark, f"{root}/product_category_translation")
    out["product_category_translation"] = lookup.select(*translation.columns)
    return out


def cleaned_from_kept(kept: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Normalize merged kept rows into the six cleaned tables."""
    cleaning.assert_translation_unique(kept["product_category_translation"])
    return {
        "orders": cleaning.normalize_orders(kept["shop_orders"]),
        "items": cleaning.normalize_order_items(kept["order_items"]),
        "customers": cleaning.normalize_customers(kept["customers"]),
        "products": cleaning.normalize_products(kept["products"], kept["product_category_translation"]),
        "sellers": cleaning.normalize_sellers(kept["sellers"]),
        "payments": cleaning.normalize_order_payments(kept["order_payments"]),
    }

