"""Quality of the marketing leads: repeated leads, padded ids and tags in several spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import normalize_text, trim_spaces


def marketing_leads_quality(leads: DataFrame) -> DataFrame:
    """One row per lead: its raw rows, those with a padded id, its tags and their odd spellings.

    Ids are compared without outer spaces; rows without an id share one row. ``tags`` are trimmed, in
    lower case and listed once. ``variant_tags`` are the lead's raw tags that the table also holds in
    another spelling. Tags are made distinct per lead before they are collected, so a lead with very
    many rows, or the rows without an id, need no more room than their different tags.
    """
    rows = leads.select(normalize_text("lead_id").alias("lead"), "lead_id", "tags")
    counts = rows.groupBy("lead").agg(
        F.count("*").alias("row_count"), F.count_if(trim_spaces("lead_id") != F.col("lead_id")).alias("padded_id_rows")
    )
    spelled = rows.select("lead", F.explode("tags").alias("raw")).distinct()
    spelled = spelled.select(F.col("lead").alias("tagged"), "raw", normalize_text("raw", "lower").alias("tag")).where("tag IS NOT NULL")
    varied = spelled.groupBy("tag").agg((F.min("raw") != F.max("raw")).alias("varied"))
    lists = (
        spelled.join(varied, "tag")
        .groupBy("tagged")
        .agg(
            F.array_sort(F.collect_set("tag")).alias("tags"),
            F.array_sort(F.collect_set(F.when(F.col("varied"), F.col("raw")))).alias("variant_tags"),
        )
    )
    none = F.array().cast("array<string>")
    return counts.join(lists, F.col("lead").eqNullSafe(F.col("tagged")), "left").select(
        F.col("lead").alias("lead_id"),
        "row_count",
        "padded_id_rows",
        F.coalesce("tags", none).alias("tags"),
        F.coalesce("variant_tags", none).alias("variant_tags"),
    )
