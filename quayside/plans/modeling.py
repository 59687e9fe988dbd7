"""Late-delivery model: train and evaluate on the feature table, then score open orders.

Training uses Spark ML, so fitting runs on the executors over the whole feature table. The
split is by purchase time (train before the cutoff, test from it on), so no later order
informs the model that is judged on it. Imputation statistics and category indexes are fitted
inside the pipeline on training rows only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.plans.features import TRAIN_CUTOFF
from quayside.session import materialize
from quayside.sources import sinks

LABEL = "is_late_delivery"
CATEGORICAL = ("customer_state", "product_category_bucket")
NUMERIC = (
    "purchase_month",
    "purchase_day_of_week",
    "item_count",
    "item_value_capped",
    "freight_value_capped",
    "avg_item_price_capped",
    "distinct_categories",
    "distinct_seller_states",
    "max_product_weight_g",
    "payment_value",
    "max_payment_installments",
    "payment_type_count",
    "prior_customer_orders",
    "days_since_prior_purchase",
    "prior_three_order_value",
    "promised_delivery_days",
)
LOG_LOSS_EPS = 1e-15


def model_frame(df: DataFrame, *further: Column) -> DataFrame:
    """Features as doubles plus missing-value flags for the nullable ones, and ``further`` columns."""
    cols = [*further, *(F.col(c) for c in ("order_id", "order_purchase_timestamp", *CATEGORICAL))]
    for c in NUMERIC:
        cols.append(F.col(c).cast("double").alias(c))
    for c in ("max_product_weight_g", "days_since_prior_purchase"):
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    if LABEL in df.columns:
        cols.append(F.col(LABEL).cast("double").alias("label"))
    return df.select(*cols)


def build_pipeline(seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    imputer = Imputer(inputCols=list(NUMERIC), outputCols=[f"{c}_imp" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_imp" for c in NUMERIC]
        + ["max_product_weight_g_missing", "days_since_prior_purchase_missing"]
        + [f"{c}_vec" for c in CATEGORICAL],
        outputCol="features",
    )
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, seed=seed)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, gbt])


def split(fs: DataFrame, cutoff: str = TRAIN_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Train and test frames. The model frame is stored once in the shared folder first:
    fitting makes many passes, which must not each recompute the feature build."""
    before = F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    frame = materialize(model_frame(fs), "model_frame")
    return frame.where(before), frame.where(~before)


def late_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("late_risk", vector_to_array("probability").getItem(1))


def evaluate(model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: split sizes, late shares, test AUC (ties count half) and test log loss."""
    spark = train.sparkSession
    scored = late_probability(model.transform(test))
    p = F.least(F.greatest(F.col("late_risk"), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("label").alias("share"),
        F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("log_loss"),
        F.count_if(F.col("label") == 1).alias("pos"),
    ).first()
    train_stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("share")).first()
    auc = None
    if stats.n and 0 < stats.pos < stats.n:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="late_risk", metricName="areaUnderROC", numBins=0).evaluate(scored)
    return spark.createDataFrame(
        [(train_stats.n, stats.n, train_stats.share, stats.share, auc, stats.log_loss)],
        "train_rows bigint, test_rows bigint, train_late_share double, test_late_share double, "
        "test_auc double, test_log_loss double",
    )


def train_and_evaluate(fs: DataFrame, model_root: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Fit on orders before ``cutoff``, persist the model as a new version, evaluate on the rest."""
    train, test = split(fs, cutoff)
    model = build_pipeline().fit(train)
    version, path = sinks.new_version_path(model_root)
    model.save(path)
    sinks.publish_version(fs.sparkSession, model_root, version, path, note=f"train before {cutoff}")
    return evaluate(model, train, test)


def load_model(spark, model_root: str) -> PipelineModel | None:
    path = sinks.current_version(spark, model_root)
    return None if path is None else PipelineModel.load(path)


def score_open_orders(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Late-delivery risk of each open order in ``rows`` (see ``features.open_order_features``)."""
    scored = late_probability(model.transform(model_frame(rows, F.col("customer_key"), F.col("promised_delivery_days").alias("promised"))))
    return scored.select(
        "order_id",
        "customer_key",
        "order_purchase_timestamp",
        F.col("promised").alias("promised_delivery_days"),
        F.col("late_risk").cast("double"),
        (F.col("late_risk") >= 0.5).cast("int").alias("predicted_late"),
    )
