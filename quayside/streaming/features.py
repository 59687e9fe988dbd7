"""The labelled feature table kept current from streams of every source table.

The six cleaned tables are maintained incrementally from their streams (state store plus change
log). The feature table itself is rebuilt from their merged state after each catch-up: the
price caps are fitted on all items, so any new item can move every capped value, and a late
earlier order changes the history of later ones; a full rebuild is what keeps it exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import features
from quayside.sources import sinks
from quayside.streaming.changelog import BYTES_PER_BATCH
from quayside.streaming.cleaning import cleaned_from_kept, stream_clean_tables


def streaming_feature_store(spark: SparkSession, folder: str, root: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Catch up all source streams, then publish the rebuilt feature table; return it."""
    kept = stream_clean_tables(spark, folder, f"{root}/clean", bytes_per_batch)
    clean = features.CleanTables.from_cleaned(cleaned_from_kept(kept))
    fs = features.add_history(features.order_context(clean)).select(*features.FEATURE_COLUMNS)
    return sinks.replace_table(
        fs, f"{root}/feature_store", validate=lambda stored: sinks.assert_unique(stored, ["order_id"])
    )
