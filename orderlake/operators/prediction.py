"""Scoring pending payments by their chance of being paid, with a distributed logistic regression.

Labels come from payments whose outcome is known at the end of the data:
PAID is a success; a payment still PENDING after `settle_days` counts as
not completing. Payments pending for less than that are scored. Features are
the payment method, amount, the order's total, quantity and discount rate, the
product category, the hour and weekday the payment was made and how many
payments the order has. Training and scoring are Spark ML stages, so both
run on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import integer_text

CATEGORICAL = ("payment_method", "category")
NUMERIC = ("log_amount", "log_total", "quantity", "discount_rate", "hour", "weekday", "order_payments")


def _category(c: str) -> F.Column:
    """A category value usable as a feature level: blank or null becomes `?`."""
    return F.when(F.trim(F.col(c)) != "", F.col(c)).otherwise(F.lit("?"))


def payment_features(payments_current: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row per current payment with its order's facts and model features."""
    orders = enriched.select("order_id", "category", "quantity", "subtotal", "discount", "total_amount", "payments")
    p = payments_current.join(orders, "order_id", "left")
    amount = integer_text("amount")
    rate = F.when(F.col("subtotal") > 0, F.col("discount") / F.col("subtotal"))
    return p.select(
        "payment_id", "order_id", "payment_status", "_ingestion_time",
        _category("payment_method").alias("payment_method"),
        _category("category").alias("category"),
        F.coalesce(F.log1p(F.greatest(amount, F.lit(0))), F.lit(0.0)).alias("log_amount"),
        F.coalesce(F.log1p(F.greatest("total_amount", F.lit(0))), F.lit(0.0)).alias("log_total"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        F.coalesce(rate, F.lit(0.0)).alias("discount_rate"),
        F.coalesce(F.hour("_ingestion_time").cast("double"), F.lit(0.0)).alias("hour"),
        F.coalesce(F.dayofweek("_ingestion_time").cast("double"), F.lit(0.0)).alias("weekday"),
        F.coalesce(F.col("payments").cast("double"), F.lit(0.0)).alias("order_payments"))


def _pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, vec, lr])


def label_payments(features: DataFrame, settle_days: int = 7) -> DataFrame:
    """Add `age_hours` (to the latest payment insert time) and `label` (1 paid, 0 unsettled, null too young to tell).

    Young payments teach nothing, paid or not: their pending ones may still be paid.
    """
    as_of = features.agg(F.max("_ingestion_time")).first()[0]
    age_h = (F.unix_micros(F.lit(as_of).cast("timestamp_ntz").cast("timestamp"))
             - F.unix_micros(F.col("_ingestion_time").cast("timestamp"))) / F.lit(3.6e9)
    settled = age_h > settle_days * 24
    label = (F.when(settled & (F.col("payment_status") == "PAID"), F.lit(1.0))
             .when(settled & (F.col("payment_status") == "PENDING"), F.lit(0.0)))
    return features.withColumn("age_hours", age_h).withColumn("label", label)


def predict_payment_completion(features: DataFrame, settle_days: int = 7, seed: int = 7) -> DataFrame:
    """Probability of being paid for every payment still pending."""
    labeled = label_payments(features, settle_days)
    known = labeled.where(F.col("label").isNotNull())
    model = _pipeline().fit(known)
    open_ = labeled.where(F.col("payment_status") == "PENDING")
    scored = model.transform(open_)
    return scored.select("payment_id", "order_id", "payment_method", "age_hours",
                         vector_to_array("probability")[1].alias("p_paid"))


def holdout_auc(features: DataFrame, settle_days: int = 7, seed: int = 7, test_fraction: float = 0.3) -> float:
    """Area under the ROC curve on a held-out share of the labelled payments."""
    known = label_payments(features, settle_days).where(F.col("label").isNotNull())
    train, test = known.randomSplit([1 - test_fraction, test_fraction], seed)
    model = _pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
