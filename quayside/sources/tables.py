"""The shop's raw tables: declared schemas, keys and readers.

Tables are read from a folder holding one Parquet dataset per table, ``<folder>/<name>.parquet``.
Nothing here cleans or filters; every reader returns the rows exactly as stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Declared column names and Spark types of the eight raw tables, in stored column order.
DECLARED_SCHEMAS: dict[str, str] = {
    "shop_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz"
    ),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2)"
    ),
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string"
    ),
    "products": (
        "product_id string, product_category_name string, product_weight_g int, "
        "product_length_cm int, product_height_cm int, product_width_cm int"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(12,2)"
    ),
    "product_category_translation": "product_category_name string, product_category_name_english string",
    "marketing_leads": (
        "lead_id string, first_contact_date timestamp_ntz, landing_page_id string, "
        "origin string, tags array<string>"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(DECLARED_SCHEMAS)

# Tables the cleaning and feature jobs cannot run without.
REQUIRED_TABLES: tuple[str, ...] = (
    "shop_orders",
    "order_items",
    "customers",
    "products",
    "sellers",
    "order_payments",
)

# Tables the cleaning and feature build read (the translation lookup included).
FEATURE_INPUTS: tuple[str, ...] = REQUIRED_TABLES + ("product_category_translation",)

# Declared keys: (table, columns) primary keys and (child, column, parent, column) foreign keys.
PRIMARY_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("shop_orders", ("order_id",)),
    ("order_items", ("order_id", "order_item_id")),
    ("customers", ("customer_id",)),
    ("products", ("product_id",)),
    ("sellers", ("seller_id",)),
    ("order_payments", ("order_id", "payment_sequential")),
)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)


def is_missing_path(exc: Exception) -> bool:
    """True when Spark reports that a path does not exist (not any other read error)."""
    condition = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    return bool(condition) and condition() == "PATH_NOT_FOUND"


class MissingTablesError(RuntimeError):
    """Raised when required tables are absent; the message names all of them, sorted."""

    def __init__(self, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__("Missing source tables: " + ", ".join(self.missing))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table as stored."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = RAW_TABLES, missing_ok: bool = False
) -> dict[str, DataFrame]:
    """Read several raw tables into a name -> DataFrame mapping.

    With ``missing_ok`` absent tables are left out of the mapping; otherwise one
    :class:`MissingTablesError` names every absent table.
    """
    found: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        try:
            found[name] = read_table(spark, folder, name)
        except AnalysisException as exc:
            if not is_missing_path(exc):
                raise
            missing.append(name)
    if missing and not missing_ok:
        raise MissingTablesError(missing)
    return found


def require(tables: Mapping[str, DataFrame], names: Iterable[str] = REQUIRED_TABLES) -> None:
    """Fail with one error naming every required table that ``tables`` lacks."""
    missing = [n for n in names if n not in tables]
    if missing:
        raise MissingTablesError(missing)


def read_catalog_tables(
    spark: SparkSession, names: Iterable[str] = RAW_TABLES, database: str | None = None, missing_ok: bool = False
) -> dict[str, DataFrame]:
    """Read raw tables registered in the session catalog (metastore tables or views)."""
    found: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        qualified = f"{database}.{name}" if database else name
        if spark.catalog.tableExists(qualified):
            found[name] = spark.table(qualified)
        else:
            missing.append(name)
    if missing and not missing_ok:
        raise MissingTablesError(missing)
    return found
