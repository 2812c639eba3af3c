"""Daily GMV: anomaly flags against the trailing week, and a short forecast.

Both work on the daily series (one row per calendar day), whose length is
bounded by the calendar span, not by order volume; the heavy part, reducing
orders to days, is an ordinary distributed aggregate.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import checkpoint_root


def gmv_anomaly_flags(daily: DataFrame, window_days: int = 7, z_threshold: float = 3.0) -> DataFrame:
    """Days whose GMV departs from the mean of the previous `window_days` by more than `z_threshold` sd."""
    w = Window.orderBy("business_date").rowsBetween(-window_days, -1)
    s = daily.select("business_date", "gmv",
                     F.count("gmv").over(w).alias("_n"),
                     F.avg("gmv").over(w).alias("trailing_mean"),
                     F.stddev_pop("gmv").over(w).alias("trailing_sd"))
    z = F.when(F.col("trailing_sd") != 0, (F.col("gmv") - F.col("trailing_mean")) / F.col("trailing_sd"))
    return (s.where(F.col("_n") == window_days)
            .select("business_date", "gmv", "trailing_mean", "trailing_sd", z.alias("z"))
            .withColumn("flagged", F.coalesce(F.abs("z") > z_threshold, F.lit(False))))


def forecast_daily_gmv(daily: DataFrame, horizon: int = 14) -> DataFrame:
    """GMV for the `horizon` days after the series: linear trend plus day-of-week effect.

    The trend is fitted with the `regr_slope` / `regr_intercept` aggregates over
    the whole series; the weekly effect is the mean residual per day of
    week; the band is ±1.96 residual standard deviations. Model parameters are
    a handful of scalars, so they travel as literals.
    """
    checkpoint_root(daily.sparkSession)
    # The series is a few rows per calendar day and is read by several small
    # aggregates; materialise it once rather than recompute it from the orders.
    daily = daily.checkpoint(eager=True)
    last = daily.agg(F.max("business_date")).first()[0]
    if last is None:
        return daily.sparkSession.createDataFrame(
            [], "business_date date, forecast_gmv bigint, lower_gmv bigint, upper_gmv bigint")
    recent = daily.withColumn(
        "t", F.datediff("business_date", F.lit(last)).cast("double"))
    slope, intercept = recent.agg(F.regr_slope("gmv", "t"), F.regr_intercept("gmv", "t")).first()
    slope = slope or 0.0
    intercept = intercept if intercept is not None else 0.0
    resid = recent.withColumn("r", F.col("gmv") - (F.lit(intercept) + F.lit(slope) * F.col("t")))
    weekly = {r["dow"]: r["m"] for r in resid.groupBy(F.dayofweek("business_date").alias("dow"))
              .agg(F.avg("r").alias("m")).collect()}
    pairs = []
    for k, v in weekly.items():
        pairs += [F.lit(k), F.lit(float(v))]
    effect = F.coalesce(F.try_element_at(F.create_map(*pairs), F.dayofweek("business_date")), F.lit(0.0)) \
        if pairs else F.lit(0.0)
    sd = resid.withColumn("e", F.col("r") - effect).agg(F.stddev_pop("e")).first()[0] or 0.0
    days = daily.sparkSession.range(1, horizon + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("business_date"), F.col("id").cast("double").alias("t"))
    point = F.lit(intercept) + F.lit(slope) * F.col("t") + effect
    return days.select(
        "business_date",
        F.round(point).cast("bigint").alias("forecast_gmv"),
        F.round(point - F.lit(1.96 * sd)).cast("bigint").alias("lower_gmv"),
        F.round(point + F.lit(1.96 * sd)).cast("bigint").alias("upper_gmv"))
