"""Sales reports over the enriched order fact.

GMV is the sum of `total_amount` (after discount, without shipping, whatever
the payment status). Units sum `quantity`. Dimension values are grouped exactly
as stored (case and spaces kept) and nulls form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import largest_discount
from orderlake.operators.ranking import top_k_per_group


def sales_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("gmv")]


def sales_by(enriched: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Orders, units and GMV per combination of `dims` (a partial aggregate, then one shuffle)."""
    return enriched.groupBy(*dims).agg(*sales_measures())


def sales_by_product(enriched: DataFrame) -> DataFrame:
    return sales_by(enriched.where(F.col("product_id").isNotNull()), ["product_id", "product_name"])


def sales_by_time_window(enriched: DataFrame, size: str = "1 hour", slide: str | None = None,
                         time_col: str = "_ingestion_time", dims: Sequence[str] = ()) -> DataFrame:
    """Orders, units and GMV per window [start, start + size), starts on multiples of `slide` from the epoch.

    A sliding window counts an order in every window that holds its time.
    """
    w = F.window(time_col, size, slide or size)
    return (enriched.where(F.col(time_col).isNotNull())
            .groupBy(w.alias("w"), *dims).agg(*sales_measures())
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *dims, "orders", "units", "gmv"))


def top_products_per_category(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the highest GMV per category (ties by product_id)."""
    per_product = (enriched.where(F.col("product_id").isNotNull())
                   .groupBy("product_id", "product_name", "category")
                   .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("gmv"))
                   .where(F.col("gmv").isNotNull() & F.col("category").isNotNull()))
    ranked = top_k_per_group(per_product, ["category"], [F.col("gmv").desc(), F.col("product_id").asc()], k)
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "product_name", "orders", "gmv")


def discount_depth_by_category(enriched: DataFrame) -> DataFrame:
    """Mean discount rate per category, and orders at or above the cap of a fifth of the subtotal."""
    cap = largest_discount("subtotal")
    usable = enriched.where(F.col("subtotal").isNotNull() & F.col("discount").isNotNull()
                            & (F.col("subtotal") > 0))
    return usable.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("discount") / F.col("subtotal")).alias("avg_discount_rate"),
        F.count(F.when(F.col("discount") == cap, 1)).alias("at_cap"),
        F.count(F.when(F.col("discount") > cap, 1)).alias("over_cap"))


def approx_order_total_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of integer order totals per category from a mergeable quantile sketch.

    `percentile_approx` keeps a bounded summary per group and merges partial
    summaries, so its memory does not grow with the group; the rank error is
    at most 1/accuracy of the group size.
    """
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75], accuracy)
    return (enriched.where(F.col("total_amount").isNotNull())
            .groupBy("category").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("category", "orders", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def daily_gmv(enriched: DataFrame) -> DataFrame:
    """GMV per business day over every calendar day from the first to the last, 0 on days without orders.

    The day series is bounded by the calendar span, not by order volume.
    """
    daily = (enriched.where(F.col("business_date").isNotNull())
             .groupBy("business_date").agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("gmv")))
    bounds = daily.agg(F.min("business_date").alias("lo"), F.max("business_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("business_date"))
    return (days.join(daily, "business_date", "left")
            .select("business_date", F.coalesce("gmv", F.lit(0)).cast("bigint").alias("gmv")))
