"""The late-delivery model: time split without leakage, persisted model, held-out quality."""

import tempfile

from pyspark.sql import functions as F

from quayside.plans import features, modeling
from quayside.sources.tables import FEATURE_INPUTS, read_tables


def test_classifier_beats_chance_on_later_orders(spark, sf001):
    raw = read_tables(spark, sf001, FEATURE_INPUTS)
    fs = features.order_feature_store(raw)
    root = tempfile.mkdtemp(prefix="quayside-model-")
    row = modeling.train_and_evaluate(fs, root).first()
    cutoff = F.lit(modeling.TRAIN_CUTOFF).cast("timestamp_ntz")
    assert row.train_rows == fs.where(F.col("order_purchase_timestamp") < cutoff).count()
    assert row.test_rows == fs.where(F.col("order_purchase_timestamp") >= cutoff).count()
    assert 0.0 <= row.test_auc <= 1.0
    assert row.test_auc > 0.6
    assert row.test_log_loss < 0.5
    model = modeling.load_model(spark, root)
    clean = features.CleanTables(raw)
    rows = features.open_order_features(clean, features.holdout_caps(clean, modeling.TRAIN_CUTOFF))
    scored = modeling.score_open_orders(rows, model)
    risks = [r.late_risk for r in scored.collect()]
    assert risks and all(0.0 <= r <= 1.0 for r in risks)
    open_ids = {r.order_id for r in features.open_orders(clean.orders).collect()}
    assert {r.order_id for r in scored.collect()} <= open_ids
