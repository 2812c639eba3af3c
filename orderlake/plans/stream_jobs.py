"""Streaming jobs run over the change log until it is drained, with their results read back.

Each run gets fresh lake, checkpoint and output folders under the cluster's
checkpoint root, uses `availableNow` (process everything present, in one or
more micro-batches, then stop) and returns what the job wrote. On a live log
the same `start_*` functions run with a processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.events import change_events
from orderlake.operators.orders import current_rows
from orderlake.operators.state import deleted_keys
from orderlake.session import fresh_folder
from orderlake.sources.change_log import stream_stored_change_log
from orderlake.sources.lake import read_typed_lake as read_typed
from orderlake.sources.lake_files import Lake
from orderlake.sources.tables import read_bronze, read_change_log, table_path
from orderlake.streaming import assembly
from orderlake.streaming import current_state as cs
from orderlake.streaming import ingest
from orderlake.streaming.erasure import erase_customers
from orderlake.streaming import running, transitions

DRAIN = {"availableNow": True}


def _log_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_stored_change_log(spark, table_path(root, "change_log"), max_files_per_trigger)


def run_ingest(spark: SparkSession, root: str, ingest_date: str | None = None, starting: str = "earliest") -> str:
    """Land the whole log into a fresh lake root and return its path."""
    work = fresh_folder(spark, "ingest")
    checkpoint = f"{work}/checkpoint"
    starts = None
    if starting == "latest":
        starts = ingest.start_positions_latest(spark, read_change_log(spark, root), checkpoint)
    elif starting != "earliest":
        raise ValueError("starting must be 'earliest' or 'latest'")
    q = ingest.start_ingest_stream(_log_stream(spark, root), f"{work}/lake", checkpoint, ingest_date,
                                   DRAIN, start_positions=starts)
    q.awaitTermination()
    return f"{work}/lake"


def ingest_stream(spark: SparkSession, root: str, ingest_date: str | None = None) -> DataFrame:
    """Land the change log as JSON lines per entity and ingest date (rejects beside them), read back."""
    return ingest.read_lake(spark, run_ingest(spark, root, ingest_date))


def lake_rejects(spark: SparkSession, root: str, ingest_date: str | None = None) -> DataFrame:
    """Land the log, then read back the rejected messages with their reason and raw value, for replay."""
    return ingest.read_rejects(spark, run_ingest(spark, root, ingest_date))


def backfill_day(spark: SparkSession, root: str, day: str = "2026-02-15", hour: int = 0) -> DataFrame:
    """Replay one business day into a backfill lake root and return that day's landed records."""
    ingest.validate_day(day)
    ingest.validate_hour(hour)
    lake = f"{fresh_folder(spark, 'backfill')}/lake"
    ingest.backfill_day(read_change_log(spark, root), lake, day, hour)
    return ingest.read_lake_day(spark, lake, day)


def repair_lake_day(spark: SparkSession, root: str, day: str = "2026-02-28", live_start: str = "2026-03-01 00:00:00",
                    live_date: str = "2026-04-01") -> DataFrame:
    """Repair a day that the live job missed, in its own lake, and return the records as one reader sees them.

    The live job starts at the log's end as of `live_start` (UTC) and stamps `live_date`; then `day` is backfilled.
    """
    work = fresh_folder(spark, "repair")
    lake, checkpoint, log = f"{work}/lake", f"{work}/checkpoint", read_change_log(spark, root)
    ended = log.where(F.col("timestamp") < F.lit(live_start).cast("timestamp"))
    starts = ingest.start_positions_latest(spark, ended, checkpoint)
    ingest.start_ingest_stream(_log_stream(spark, root), lake, checkpoint, live_date, DRAIN, start_positions=starts).awaitTermination()
    ingest.backfill_day(log, lake, day)
    return ingest.read_lake(spark, lake)


def compact_lake(lake: Lake) -> DataFrame:
    """Merge the small files that frequent commits leave in a lake; files and records per entity and ingest date."""
    return lake.merge_small_files(f"merge-{uuid.uuid4().hex[:12]}")


def erase_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """Land the log, erase customers deleted at the source from the lake, and list the messages that remain."""
    lake = Lake(spark, run_ingest(spark, root))
    erase_customers(lake, deleted_keys(change_events(read_change_log(spark, root)), "customer"))
    return lake.read().select("topic", "partition", "offset", "entity")


def read_typed_lake(spark: SparkSession, root: str, entity: str = "orders") -> DataFrame:
    """Land the log, then read one entity's records back with declared types."""
    return read_typed(spark, run_ingest(spark, root), entity)


def _run_state(spark: SparkSession, root: str, totals: dict | None = None) -> str:
    work = fresh_folder(spark, "current-state")
    q = cs.start_current_state(_log_stream(spark, root), f"{work}/state", f"{work}/checkpoint", totals, DRAIN)
    q.awaitTermination()
    return f"{work}/state"


def merge_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current tables per entity kept up to date from the change stream; their live rows."""
    state = cs.read_state(spark, _run_state(spark, root))
    return state.select("table_name", "key_value", "lsn", "op", "row")


def running_gmv(spark: SparkSession, root: str) -> DataFrame:
    """Orders and GMV per UTC+7 business day, updated every micro-batch from current orders."""
    out = _run_state(spark, root, {"gmv": running.RUNNING_GMV})
    return cs.read_totals(spark, out, "gmv", running.RUNNING_GMV)


def running_sales_by_city_stream(spark: SparkSession, root: str) -> DataFrame:
    """Orders and GMV per customer city, updated every micro-batch from current orders."""
    customers = current_rows(read_bronze(spark, root, "customer"), "customer", ["customer_id", "city"])
    by_city = running.sales_by_city(customers)
    return cs.read_totals(spark, _run_state(spark, root, {"city": by_city}), "city", by_city)


def sales_by_time_window_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly orders, units and GMV over the change stream, each order counted once."""
    work = fresh_folder(spark, "hourly-sales")
    running.start_hourly_sales(_log_stream(spark, root), f"{work}/out", f"{work}/checkpoint", DRAIN).awaitTermination()
    return cs.read_totals(spark, f"{work}/out", "hourly_sales", running.hourly_sales())


def dedupe_replayed_rows_stream(spark: SparkSession, root: str) -> DataFrame:
    """Change events without redelivered or replayed copies, within a one-day horizon."""
    work = fresh_folder(spark, "dedupe-stream")
    running.start_replay_filter(_log_stream(spark, root), f"{work}/out", f"{work}/checkpoint", DRAIN).awaitTermination()
    return running.read_replay_free(spark, f"{work}/out")


def assemble_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    """Orders brought together with customer, product, shipment and payment as these stream in; what is missing."""
    work = fresh_folder(spark, "assemble-stream")
    assembly.start_order_assembly(_log_stream(spark, root), f"{work}/out", f"{work}/checkpoint", DRAIN).awaitTermination()
    return assembly.read_assembled_orders(spark, f"{work}/out")


def enrich_orders_stream(spark: SparkSession, root: str, ingest_date: str | None = None) -> DataFrame:
    """Landed order records joined in flight with customer city, product category and courier.

    The current customers, products and shipments are reduced to a stored snapshot once, and every micro-batch reads that.
    A live job takes a new snapshot when it is restarted.
    """
    work = fresh_folder(spark, "enrich-stream")
    snapshots = []
    for entity, columns in (("customer", ["customer_id", "city"]), ("product", ["product_id", "category"]), ("shipping", ["shipping_id", "courier"])):
        current_rows(read_bronze(spark, root, entity), entity, columns).write.parquet(f"{work}/{entity}")
        snapshots.append(spark.read.parquet(f"{work}/{entity}"))
    stream = running.enriched_order_records_stream(_log_stream(spark, root), *snapshots, ingest_date)
    q = running.start_to_parquet(stream, f"{work}/out", f"{work}/checkpoint", DRAIN)
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out").select(
        "topic", "partition", "offset", "order_id", "business_date", "city", "category", "courier",
        F.col("total_amount").cast("bigint"))


def order_state_transitions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Order stage changes maintained per order across micro-batches of the change stream."""
    work = fresh_folder(spark, "transitions-stream")
    q = transitions.start_transitions_stream(_log_stream(spark, root), f"{work}/state", f"{work}/checkpoint", DRAIN)
    q.awaitTermination()
    return transitions.read_transitions(spark, f"{work}/state")
