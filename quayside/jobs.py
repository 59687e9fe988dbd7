"""Runnable jobs: each takes a SparkSession and the folder holding the raw Parquet tables.

A job reads only the tables it needs and returns a DataFrame. Many jobs run some Spark jobs when
called, for instance to fit price caps or to store an intermediate that is read twice; the rest runs
when the caller writes or collects the result. Jobs that publish, export or refresh data write as
they run and return what they stored, read back. What is stored for one source folder never takes the place
of what another one left; only the names of the cleaned tables in the catalog are shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import trim_spaces

from quayside.plans import audit, backlog, cleaning, drift, features, insights, lanes, leads, modeling, publishing
from quayside.plans import references, repairs, snapshots, track_record, upserts
from quayside.session import work_path
from quayside.streaming import cleaning as stream_cleaning
from quayside.streaming import counters as stream_counters
from quayside.streaming import features as stream_features
from quayside.streaming.changelog import source_tag
from quayside.sources import sinks
from quayside.sources.tables import FEATURE_INPUTS, RAW_TABLES, read_table, read_tables


def _raw(spark: SparkSession, folder: str, names=FEATURE_INPUTS) -> dict[str, DataFrame]:
    return read_tables(spark, folder, names)


def _clean(spark: SparkSession, folder: str, names=FEATURE_INPUTS) -> features.CleanTables:
    return features.CleanTables(_raw(spark, folder, names))


# Cleaning


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_orders(read_table(spark, folder, "shop_orders"))


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_order_items(read_table(spark, folder, "order_items"))


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_customers(read_table(spark, folder, "customers"))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_products(
        read_table(spark, folder, "products"), read_table(spark, folder, "product_category_translation")
    )


def clean_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sellers(read_table(spark, folder, "sellers"))


def clean_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_order_payments(read_table(spark, folder, "order_payments"))


def translation_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.translation_key_check(read_table(spark, folder, "product_category_translation"))


def item_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The discarded item rows, also stored as a table of their own."""
    discarded = cleaning.item_quarantine(read_table(spark, folder, "order_items"))
    return sinks.replace_table(discarded, work_path(spark, "quarantine", "order_items", source_tag(folder)))


def cleaning_impact(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_impact(read_tables(spark, folder, cleaning.RULES))


# Features


def price_caps(spark: SparkSession, folder: str) -> DataFrame:
    return features.price_caps(_clean(spark, folder, ("order_items",)).stored_items)


def capped_items(spark: SparkSession, folder: str) -> DataFrame:
    return features.capped_items(_clean(spark, folder, ("order_items",)).stored_items).select(
        "order_id", "order_item_id", "price_capped", "freight_capped"
    )


def item_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder, ("order_items", "products", "product_category_translation", "sellers"))
    return features.item_dimensions(features.capped_items(clean.stored_items), clean.products, clean.sellers)


def item_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return features.item_rollup(item_dimensions(spark, folder))


def payment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return features.payment_rollup(clean_order_payments(spark, folder))


def labelled_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return features.labelled_cohort(clean_orders(spark, folder))


def order_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.order_calendar_features(clean_orders(spark, folder))


def customer_key_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return features.customer_key_resolution(clean_customers(spark, folder))


def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    return features.customer_order_history(_raw(spark, folder))


def order_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild, check and store the feature table, export it as sorted CSV and return the stored rows."""
    stored = feature_store_refresh(spark, folder)
    publishing.export_feature_csv(stored, work_path(spark, "exports", "feature_store_csv", source_tag(folder)))
    return stored


def holdout_capped_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features under caps of the training period; the caps are stored for later scoring."""
    clean = _clean(spark, folder)
    caps = sinks.replace_table(features.holdout_caps(clean), work_path(spark, "holdout_caps", source_tag(folder)))
    return features.holdout_capped_features(clean, caps)


# Readiness, profiling and audit


def source_readiness(spark: SparkSession, folder: str) -> DataFrame:
    return audit.source_readiness(read_tables(spark, folder, missing_ok=True))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.row_counts(read_tables(spark, folder, RAW_TABLES))


def column_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return audit.column_inventory(read_tables(spark, folder, RAW_TABLES))


def constraint_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return audit.constraint_inventory(read_tables(spark, folder, RAW_TABLES))


def null_blank_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audit.null_blank_profile(read_tables(spark, folder, RAW_TABLES))


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audit.numeric_profile(read_tables(spark, folder, RAW_TABLES))


def approx_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audit.approx_numeric_profile(read_tables(spark, folder, RAW_TABLES))


def exact_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return audit.exact_percentiles(read_table(spark, folder, "order_items"))


def approx_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return audit.approx_price_percentiles(read_table(spark, folder, "order_items"))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.approx_distinct_counts(read_tables(spark, folder, ("shop_orders", "customers", "order_items")))


def target_rate(spark: SparkSession, folder: str) -> DataFrame:
    return audit.target_rate(read_table(spark, folder, "shop_orders"))


def duplicate_key_count(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_key_count(read_table(spark, folder, "order_items"))


def defect_checks(spark: SparkSession, folder: str) -> DataFrame:
    return audit.defect_checks(read_tables(spark, folder, audit.DEFECT_TABLES))


def integrity_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return audit.integrity_diagnostics(read_tables(spark, folder, ("shop_orders", "order_items", "products", "sellers")))


def outlier_count(spark: SparkSession, folder: str) -> DataFrame:
    return audit.outlier_count(read_table(spark, folder, "order_items"))


def orphan_reference_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.orphan_reference_counts(read_tables(spark, folder, audit.REQUIRED_TABLES))


def malformed_states(spark: SparkSession, folder: str) -> DataFrame:
    return audit.malformed_states(read_tables(spark, folder, ("customers", "sellers")))


def negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.negative_amounts(read_tables(spark, folder, ("order_items", "order_payments")))


def timestamp_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    return audit.timestamp_order_violations(read_table(spark, folder, "shop_orders"))


def raw_schema_validation(spark: SparkSession, folder: str) -> DataFrame:
    return audit.raw_schema_validation(spark, read_tables(spark, folder, RAW_TABLES, missing_ok=True))


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The quality audit, also written as a CSV report."""
    report = audit.quality_audit(read_tables(spark, folder, RAW_TABLES))
    return publishing.publish_report(report, "quality_audit", work_path(spark, "reports", source_tag(folder)))


def eda_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary of all tables, also written as a CSV report."""
    report = audit.eda_summary(read_tables(spark, folder, RAW_TABLES))
    return publishing.publish_report(report, "eda_summary", work_path(spark, "reports", source_tag(folder)))


# Reports


def _labelled_orders(spark: SparkSession, folder: str, caps: DataFrame | None = None) -> DataFrame:
    """The feature table's orders without the customer history, which these reports don't need."""
    return features.order_context(_clean(spark, folder), caps)


def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return insights.status_breakdown(read_table(spark, folder, "shop_orders"))


def visit_sequence_full(spark: SparkSession, folder: str) -> DataFrame:
    return insights.visit_sequence_full(
        read_table(spark, folder, "shop_orders"), read_table(spark, folder, "customers")
    ).drop("order_purchase_timestamp")


def visit_sequence_top20(spark: SparkSession, folder: str) -> DataFrame:
    return insights.visit_sequence_top20(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "customers"))


def orders_without_customer(spark: SparkSession, folder: str) -> DataFrame:
    clean = features.CleanTables(read_tables(spark, folder, ("shop_orders", "customers")))
    return insights.orders_without_customer(clean)


def hidden_delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "shop_orders")
    return insights.hidden_delivered_orders(raw, cleaning.clean_orders(raw))


def cohort_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return insights.cohort_funnel(_clean(spark, folder))


def feature_store_checks(spark: SparkSession, folder: str) -> DataFrame:
    return insights.feature_store_checks(features.order_feature_store(_raw(spark, folder)))


def clean_key_assertions(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder).stored()
    return insights.clean_key_assertions(clean, features.feature_rows(clean))


def seller_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    return insights.seller_late_rate(_clean(spark, folder))


def state_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    return insights.state_late_rate(_labelled_orders(spark, folder, features.no_caps(spark)))


def category_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    return insights.category_late_rate(_labelled_orders(spark, folder))


def monthly_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    return insights.monthly_late_rate(_labelled_orders(spark, folder, features.no_caps(spark)))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    return insights.customer_lifetime_summary(_labelled_orders(spark, folder))


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return insights.payment_type_mix(clean_order_payments(spark, folder))


def payment_item_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    clean = features.CleanTables(read_tables(spark, folder, ("order_items", "order_payments")))
    return insights.payment_item_mismatch(clean)


def repeat_customer_share(spark: SparkSession, folder: str) -> DataFrame:
    return insights.repeat_customer_share(_labelled_orders(spark, folder, features.no_caps(spark)))


def seller_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return insights.seller_concentration(clean_order_items(spark, folder))


def top_categories_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_categories_by_revenue(item_dimensions(spark, folder))


# Publishing. Outputs go under this library's folder in the shared checkpoint directory.


def feature_store_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return publishing.refresh_feature_store(_raw(spark, folder), work_path(spark, "feature_store", source_tag(folder)))


def feature_store_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    fs = features.order_feature_store(_raw(spark, folder))
    path = publishing.export_feature_csv(fs, work_path(spark, "exports", "feature_store_csv", source_tag(folder)))
    return publishing.read_export_lines(spark, path)


def clean_tables_build(spark: SparkSession, folder: str) -> DataFrame:
    return publishing.publish_clean_tables(_raw(spark, folder), work_path(spark, "clean", source_tag(folder)))


def report_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    return publishing.export_reports(read_tables(spark, folder, RAW_TABLES), work_path(spark, "reports", source_tag(folder)))


def all_phases_run(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_tables(spark, folder, RAW_TABLES, missing_ok=True)
    return publishing.run_all_phases(spark, tables, work_path(spark, "runs", source_tag(folder)))


# Streams. Each source folder keeps its own checkpoint and change log, so a rerun resumes.


def _stream_root(spark: SparkSession, name: str, folder: str) -> str:
    return work_path(spark, "streams", name, source_tag(folder))


def streaming_order_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return stream_cleaning.streaming_order_dedup(spark, folder, _stream_root(spark, "order_dedup", folder))


def streaming_item_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return stream_cleaning.streaming_item_dedup(spark, folder, _stream_root(spark, "item_dedup", folder))


def streaming_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stream_counters.streaming_status_counts(spark, folder, _stream_root(spark, "status_counts", folder))


def streaming_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    return stream_counters.streaming_daily_orders(spark, folder, _stream_root(spark, "daily_orders", folder))


def streaming_defect_counters(spark: SparkSession, folder: str) -> DataFrame:
    return stream_counters.streaming_defect_counters(spark, folder, _stream_root(spark, "defect_counters", folder))


def streaming_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    return stream_features.streaming_feature_store(spark, folder, _stream_root(spark, "feature_store", folder))


# Upserts: an initial load, then a second load merged into the store.

UPSERT_ORDERS_CUTOFF = "2018-01-01 00:00:00"
UPSERT_PAYMENTS_SPLIT = "8"


def upsert_clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "shop_orders")
    early = F.col("order_purchase_timestamp") < F.lit(UPSERT_ORDERS_CUTOFF).cast("timestamp_ntz")
    root = work_path(spark, "upserts", "clean_orders", source_tag(folder))
    upserts.merge_load(raw.where(early), root, "shop_orders")
    kept = upserts.merge_load(raw.where(~F.coalesce(early, F.lit(False))), root, "shop_orders")
    return upserts.cleaned(kept, "shop_orders")


def upsert_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "order_payments")
    first = trim_spaces("order_id") < F.lit(UPSERT_PAYMENTS_SPLIT)
    root = work_path(spark, "upserts", "clean_order_payments", source_tag(folder))
    upserts.merge_load(raw.where(first), root, "order_payments")
    kept = upserts.merge_load(raw.where(~F.coalesce(first, F.lit(False))), root, "order_payments")
    return upserts.cleaned(kept, "order_payments")


# Late-delivery model. Each source folder keeps its own model and the caps of its training period.


def _fit_training_caps(spark: SparkSession, folder: str, clean: features.CleanTables) -> DataFrame:
    """Fit the caps on orders of the training period, store them and return the stored ones."""
    caps = features.holdout_caps(clean, features.TRAIN_CUTOFF)
    return sinks.replace_table(caps, work_path(spark, "training_caps", source_tag(folder)))


def open_order_features(spark: SparkSession, folder: str) -> DataFrame:
    """The model's input rows for open orders, with caps fitted on and kept from the training period."""
    clean = _clean(spark, folder).with_stored_people()
    return features.open_order_features(clean, _fit_training_caps(spark, folder, clean))


def late_delivery_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate the model on features under the training period's caps; store both."""
    return _train(spark, folder, _clean(spark, folder))


def _train(spark: SparkSession, folder: str, clean: features.CleanTables) -> DataFrame:
    rows = features.add_history(features.order_context(clean, _fit_training_caps(spark, folder, clean)))
    return modeling.train_and_evaluate(rows, work_path(spark, "models", "late_delivery", source_tag(folder)))


def late_risk_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score open orders with the stored model and its caps; both are fitted first if there are none."""
    root = work_path(spark, "models", "late_delivery", source_tag(folder))
    clean = _clean(spark, folder).with_stored_people()
    if modeling.load_model(spark, root) is None:
        _train(spark, folder, clean)
    caps = sinks.read_current(spark, work_path(spark, "training_caps", source_tag(folder)))
    rows = features.open_order_features(clean, caps)
    return modeling.score_open_orders(rows, modeling.load_model(spark, root))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model feature moved from the training to the test period."""
    return drift.feature_drift(features.order_feature_store(_raw(spark, folder)))


def seller_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's deliveries, and late ones, known when a labelled order was placed."""
    return track_record.seller_track_record(_clean(spark, folder))


# Further reports


def delivery_delay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return insights.delivery_delay_distribution(features.CleanTables(read_tables(spark, folder, ("shop_orders",))))


def category_translation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    names = ("products", "product_category_translation", "order_items")
    return insights.category_translation_coverage(features.CleanTables(read_tables(spark, folder, names)))


def carrier_handoff_lag(spark: SparkSession, folder: str) -> DataFrame:
    return insights.carrier_handoff_lag(features.CleanTables(read_tables(spark, folder, ("shop_orders", "order_items"))))


def overdue_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.overdue_open_orders(_clean(spark, folder, ("shop_orders", "order_items", "customers")))


def daily_delivery_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.daily_delivery_backlog(clean_orders(spark, folder))


def marketing_leads_quality(spark: SparkSession, folder: str) -> DataFrame:
    return leads.marketing_leads_quality(read_table(spark, folder, "marketing_leads"))


def lane_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return lanes.lane_lead_times(_clean(spark, folder, ("shop_orders", "order_items", "customers", "sellers")))


def open_order_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    # Only the products' ids matter here, so repeated translations do no harm.
    return snapshots.open_order_snapshots(features.CleanTables(_raw(spark, folder), validate=False))


def source_repair_list(spark: SparkSession, folder: str) -> DataFrame:
    return repairs.source_repair_list(read_tables(spark, folder, cleaning.RULES))


def reference_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return references.reference_discovery(read_tables(spark, folder, RAW_TABLES))
