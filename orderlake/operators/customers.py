"""Customer reports: lifetime value, top customers, RFM scores, cohorts, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ranking import global_row_number


def customer_lifetime_value(enriched: DataFrame) -> DataFrame:
    return (enriched.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").alias("gmv"),
                 (F.sum("total_amount") / F.count("total_amount")).alias("avg_order_value"),
                 F.min("business_date").alias("first_order_date"),
                 F.max("business_date").alias("last_order_date"),
                 F.countDistinct("product_id").alias("distinct_products")))


def top_customers_by_gmv(clv: DataFrame, customers_current: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the highest GMV (ties by customer_id).

    `orderBy(...).limit(k)` is planned as a per-partition top-k merged at the
    end, so only k rows per partition move.
    """
    top = (clv.where(F.col("gmv").isNotNull())
           .orderBy(F.col("gmv").desc(), F.col("customer_id").asc()).limit(k))
    names = customers_current.select("customer_id", "full_name")
    ranked = top.join(names, "customer_id", "left")
    return (global_row_number(ranked, [F.col("gmv").desc(), F.col("customer_id").asc()], "rank", partitions=1)
            .select(F.col("rank").cast("int"), "customer_id", "full_name", "orders", "gmv"))


def rfm_segments(clv: DataFrame, reference_date: str = "2026-04-01") -> DataFrame:
    """Recency, frequency and monetary scores 1..5 by exact rank among all ordering customers.

    score = 5 - floor(5 * (rank - 1) / n), best first, ties by customer_id.
    Each rank is an exact distributed position (range partitioning), not a
    single-task window over the whole table.
    """
    base = (clv.where(F.col("last_order_date").isNotNull() & F.col("gmv").isNotNull())
            .select("customer_id",
                    F.datediff(F.lit(reference_date).cast("date"), "last_order_date").alias("recency_days"),
                    F.col("orders").alias("frequency"), F.col("gmv").alias("monetary")))
    n = F.lit(base.count())
    r = global_row_number(base, [F.col("recency_days").asc(), F.col("customer_id").asc()], "r_rank")
    f = global_row_number(base.select("customer_id", "frequency"),
                          [F.col("frequency").desc(), F.col("customer_id").asc()], "f_rank")
    m = global_row_number(base.select("customer_id", "monetary"),
                          [F.col("monetary").desc(), F.col("customer_id").asc()], "m_rank")

    def score(c: str) -> F.Column:
        return (F.lit(5) - F.floor(F.lit(5) * (F.col(c) - 1) / n)).cast("int")

    return (r.join(f.select("customer_id", "f_rank"), "customer_id")
            .join(m.select("customer_id", "m_rank"), "customer_id")
            .select("customer_id", F.col("recency_days").cast("int"), "frequency", "monetary",
                    score("r_rank").alias("r_score"), score("f_rank").alias("f_score"),
                    score("m_rank").alias("m_score")))


def cohort_retention(enriched: DataFrame) -> DataFrame:
    """Customers of each first-order month active in each later month (offset 0 is the cohort itself).

    Orders are first reduced to distinct (customer, month) pairs, so a customer
    contributes at most one row per month however many orders they place.
    """
    months = (enriched.where(F.col("customer_id").isNotNull() & F.col("business_date").isNotNull())
              .select("customer_id", F.trunc("business_date", "month").alias("month")).distinct())
    firsts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(firsts, "customer_id").select(
        "cohort_month",
        (F.months_between("month", "cohort_month")).cast("int").alias("month_offset"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "customers", "cohort_size"))


def daily_active_customers(enriched: DataFrame) -> DataFrame:
    return (enriched.where(F.col("business_date").isNotNull()).groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_id").alias("customers")))


def approx_daily_active_customers(enriched: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Like daily_active_customers with a HyperLogLog sketch per day (bounded memory, mergeable).

    Relative standard error about 1.04 / sqrt(2^lg_config_k), 0.8% by default;
    small days are counted exactly by the sketch's sparse mode.
    """
    return (enriched.where(F.col("business_date").isNotNull()).groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("approx_customers")))
