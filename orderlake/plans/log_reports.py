"""Reports over the change log: row state and history, lifecycle, traffic and ingest outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import business_date
from orderlake.functions.jsonvalue import variant_text
from orderlake.functions.text import integer_text
from orderlake.operators import curation, lifecycle, monitoring, orders, state
from orderlake.operators.envelope import LANDED, classify_messages
from orderlake.operators.events import change_events, last_version_per_key
from orderlake.schemas import ORDERS
from orderlake.session import fresh_folder
from orderlake.sources.tables import read_change_log


def _events(spark: SparkSession, root: str) -> DataFrame:
    return change_events(read_change_log(spark, root))


def latest_row_state(spark: SparkSession, root: str) -> DataFrame:
    """Current row per source table and key, rebuilt from the log with deletes applied."""
    return state.latest_row_state(_events(spark, root))


def point_in_time_state(spark: SparkSession, root: str, instant: str = "2026-02-15 00:00:00") -> DataFrame:
    """Rows of every source table as they stood at `instant` (UTC)."""
    return state.point_in_time_state(_events(spark, root), instant)


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of every distinct version of every source row."""
    return state.scd2_history(_events(spark, root))


def field_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every field that changed in any source row, with its old and new value and when."""
    return state.field_changes(_events(spark, root))


def delete_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every deleted source row, when it was deleted and when it first appeared."""
    return state.delete_audit(_events(spark, root))


def hot_keys_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most frequently changed keys per source table."""
    return state.hot_keys_top_k(_events(spark, root), k)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every base price change of every product."""
    return state.product_price_history(_events(spark, root))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields of captured row images missing from, or absent against, the declared table schemas."""
    return state.schema_drift(_events(spark, root))


def order_state_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Every lifecycle stage change of every order, its timing and legality."""
    return lifecycle.order_state_transitions(_events(spark, root))


def stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """Count and timing of each kind of lifecycle stage change."""
    return lifecycle.stage_durations(lifecycle.order_state_transitions(_events(spark, root)))


def stuck_orders(spark: SparkSession, root: str, threshold_hours: float = 72.0) -> DataFrame:
    """Orders sitting in one unfinished stage for longer than the threshold at the end of the log."""
    return lifecycle.stuck_orders(_events(spark, root), threshold_hours=threshold_hours)


def courier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per courier: shipments, deliveries and hours from creation to delivery."""
    return lifecycle.courier_performance(_events(spark, root))


def backdated_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose business date lies well before their commit day."""
    return lifecycle.backdated_orders(_events(spark, root))


def shipment_route_durations(spark: SparkSession, root: str) -> DataFrame:
    """Hours from creation to transit and on to delivery per courier and city pair."""
    return lifecycle.shipment_route_durations(_events(spark, root))


def payment_settlement_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours from a payment's first PENDING version to its first PAID version, per business day and method."""
    return lifecycle.payment_settlement_times(_events(spark, root))


def enrich_orders_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every order with the customer and product facts that held when it was placed."""
    return orders.enriched_orders_as_of(_events(spark, root))


def curate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Publish trusted orders as a typed table and quarantine the others; all current orders with their faults."""
    folder = fresh_folder(spark, "curated-orders")
    curation.publish_orders(spark, curation.judged_orders(_events(spark, root)), folder)
    accepted = curation.read_accepted_orders(spark, folder).withColumn("reasons", F.array().cast("array<string>"))
    return accepted.unionByName(curation.read_quarantined_orders(spark, folder).drop("row"))


def change_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Message counts per topic, UTC hour and change type."""
    return monitoring.change_volume_hourly(read_change_log(spark, root))


def ingestion_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Commit-to-append delay per topic and day: count, extremes, mean and percentiles."""
    return monitoring.ingestion_lag_stats(read_change_log(spark, root))


def approx_ingestion_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate commit-to-append delay quantiles per topic."""
    return monitoring.approx_ingestion_lag_quantiles(read_change_log(spark, root))


def partition_load(spark: SparkSession, root: str) -> DataFrame:
    """Load per topic partition: messages, bytes, offsets, time range and distinct keys."""
    return monitoring.partition_load(read_change_log(spark, root))


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Change messages delivered more than once and how far apart the copies arrived."""
    return monitoring.duplicate_messages(read_change_log(spark, root))


def approx_distinct_keys_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct changed keys per topic and day."""
    return monitoring.approx_distinct_keys_per_topic(_events(spark, root))


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return classify_messages(read_change_log(spark, root))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every change-log message counted by topic and ingest outcome."""
    return monitoring.reject_summary(_classified(spark, root))


def late_arrivals(spark: SparkSession, root: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Landed records that reached the log long after their database commit."""
    return monitoring.late_arrivals(_classified(spark, root), threshold_seconds)


def dedupe_replayed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed records without the copies left by replays, redeliveries and repeated snapshots."""
    landed = _classified(spark, root).where(F.col("outcome") == LANDED)
    return state.dedupe_replayed_records(landed)


def gmv_by_business_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders and GMV per UTC+7 business day from the current orders rebuilt from the raw log.

    The batch form of the running GMV stream: the newest version per order
    (deletes and updates applied), its date checked and shifted, its total
    read by the integer rule.
    """
    date, total = (variant_text(F.try_element_at("after", F.lit(c))).alias(c) for c in ("date", "total_amount"))
    last = last_version_per_key(_events(spark, root).where(F.col("table_name") == ORDERS.table), "op", date, total)
    live = last.where(F.col("op") != "d")
    return (live.select(business_date(F.col("date")).alias("business_date"), integer_text(F.col("total_amount")).alias("total_amount"))
            .where(F.col("business_date").isNotNull())
            .groupBy("business_date").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("gmv")))
