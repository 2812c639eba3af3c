"""Payment and shipment reports over current bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import business_date
from orderlake.functions.text import integer_text

PENDING = "PENDING"


def payment_method_mix(payments_current: DataFrame) -> DataFrame:
    """Payments and summed integer amounts per business day, method and status."""
    return (payments_current
            .groupBy(business_date("date").alias("business_date"), "payment_method", "payment_status")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum(integer_text("amount")).alias("amount")))


def pending_payment_aging(payments_current: DataFrame, as_of: str | None = None) -> DataFrame:
    """Pending payments per method and age bucket at instant `as_of` (UTC wall time).

    By default `as_of` is the latest `_ingestion_time` of all current payments:
    one scalar, computed by a distributed aggregate and used as a literal.
    """
    if as_of is None:
        t = payments_current.agg(F.max("_ingestion_time")).first()[0]
        as_of_col = F.lit(t).cast("timestamp_ntz")
    else:
        as_of_col = F.lit(as_of).cast("timestamp_ntz")
    pending = payments_current.where((F.col("payment_status") == PENDING) & F.col("_ingestion_time").isNotNull())
    age = as_of_col - F.col("_ingestion_time")
    bucket = (F.when(age < F.expr("INTERVAL 1 HOUR"), "under_1h")
              .when(age < F.expr("INTERVAL 24 HOURS"), "1h_24h")
              .when(age < F.expr("INTERVAL 7 DAYS"), "1d_7d").otherwise("over_7d"))
    return (pending.groupBy("payment_method", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum(integer_text("amount")).alias("amount")))


def route_matrix(shipping_current: DataFrame) -> DataFrame:
    cost = integer_text("shipping_cost")
    return shipping_current.groupBy("pick_up", "delivery").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum(cost).alias("total_cost"), F.avg(cost).alias("avg_cost"))
