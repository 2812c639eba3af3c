"""Quality, capture, identity and forecasting jobs over the source tables and the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import anomaly, capture, identity, prediction, quality
from orderlake.operators.events import change_events
from orderlake.operators.orders import current_rows, enriched_orders
from orderlake.operators.sales import daily_gmv
from orderlake.schemas import ENTITIES
from orderlake.sources.tables import read_bronze, read_change_log


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {e: read_bronze(spark, root, e) for e in ENTITIES}


def _orders_only(spark: SparkSession, root: str) -> DataFrame:
    return enriched_orders(read_bronze(spark, root, "orders"))


def verify_row_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows whose stored row hash is missing or does not match their business values."""
    return quality.verify_row_hashes(_tables(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, distinct values and text lengths per bronze table and column."""
    return quality.column_profile(_tables(spark, root))


def check_order_quality(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the hash, duplicate, date, pricing and reference rules per bronze table."""
    return quality.check_order_quality(_tables(spark, root))


def reconcile_log_with_source(spark: SparkSession, root: str) -> DataFrame:
    """Current state rebuilt from the change log compared with the source tables, per table."""
    return quality.reconcile_log_with_source(change_events(read_change_log(spark, root)), _tables(spark, root))


def capture_change_log(spark: SparkSession, root: str, old_table: str = "bronze_product_raw_prev") -> DataFrame:
    """Snapshot of the older product table, then the creates, updates and deletes leading to the current one."""
    old = read_bronze(spark, root, "product", old_table)
    new = read_bronze(spark, root, "product")
    log = capture.select_captured_tables({"product": (old, new)}, include=["product"])
    return log.orderBy("phase", "key_value", "op").select("topic", "op", F.col("key_value").alias("product_id"), "after")


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer records grouped into one person through shared email or phone, transitively."""
    customers = current_rows(read_bronze(spark, root, "customer"), "customer", ["customer_id", "email", "phone"])
    return identity.customer_identity_clusters(customers)


def gmv_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Business days whose GMV departs sharply from the previous week."""
    return anomaly.gmv_anomaly_flags(daily_gmv(_orders_only(spark, root)))


def forecast_daily_gmv(spark: SparkSession, root: str, horizon: int = 14) -> DataFrame:
    """GMV forecast for the next fourteen business days from the daily history."""
    return anomaly.forecast_daily_gmv(daily_gmv(_orders_only(spark, root)), horizon)


def predict_payment_completion(spark: SparkSession, root: str) -> DataFrame:
    """Pending payments scored by their chance of becoming paid."""
    payments = current_rows(read_bronze(spark, root, "payments"), "payments",
                            ["payment_id", "order_id", "payment_method", "payment_status", "amount", "_ingestion_time"])
    orders = enriched_orders(read_bronze(spark, root, "orders"), products=read_bronze(spark, root, "product"),
                             payments=read_bronze(spark, root, "payments"))
    return prediction.predict_payment_completion(prediction.payment_features(payments, orders))
