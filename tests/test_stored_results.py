"""Jobs that must leave something behind: what they store equals what they return."""

from quayside import jobs
from quayside.plans.publishing import read_export_lines
from quayside.session import work_path
from quayside.sources import sinks
from quayside.streaming.changelog import source_tag
from tests.oracle import bag


def test_feature_table_is_stored_and_exported(spark, sf0001):
    returned = jobs.order_feature_store(spark, sf0001)
    stored = sinks.read_current(spark, work_path(spark, "feature_store", source_tag(sf0001)))
    assert bag(stored.collect()) == bag(returned.collect())
    export = sinks.current_export(spark, work_path(spark, "exports", "feature_store_csv", source_tag(sf0001)))
    ids = [r.order_id for r in read_export_lines(spark, export).orderBy("line_number").collect()]
    assert ids == sorted(r.order_id for r in returned.collect())


def test_quarantine_and_caps_are_stored(spark, sf0001):
    discarded = jobs.item_quarantine(spark, sf0001)
    assert bag(sinks.read_current(spark, work_path(spark, "quarantine", "order_items", source_tag(sf0001))).collect()) == bag(discarded.collect())
    used = jobs.holdout_capped_features(spark, sf0001).select("price_cap", "freight_cap").distinct()
    caps = sinks.read_current(spark, work_path(spark, "holdout_caps", source_tag(sf0001)))
    assert bag(caps.collect()) == bag(used.collect())
