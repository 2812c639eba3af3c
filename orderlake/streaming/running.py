"""Streaming results over the change log: running totals, hourly sales, events without copies, enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.dates import business_date
from orderlake.functions.jsonvalue import variant_text
from orderlake.functions.text import integer_text
from orderlake.operators.envelope import LANDED, classify_messages
from orderlake.operators.events import change_events
from orderlake.schemas import ORDERS
from orderlake.session import checkpoint_root
from orderlake.streaming.buckets import BUCKETS
from orderlake.streaming.current_state import KeyedMerge, Totals, commit_version, latest_committed


def _order_fields(live_state: DataFrame) -> DataFrame:
    v = F.try_parse_json("row")
    return (live_state.where(F.col("table_name") == ORDERS.table)
            .select(F.try_variant_get(v, "$.date", "string").alias("date"),
                    F.try_variant_get(v, "$.customer_id", "string").alias("customer_id"),
                    integer_text(F.try_variant_get(v, "$.total_amount", "string")).alias("gmv")))


def _by_business_date(live_state: DataFrame) -> DataFrame:
    return (_order_fields(live_state).select(business_date("date").alias("business_date"), "gmv")
            .where(F.col("business_date").isNotNull()))


#: Orders and GMV per business day over the current orders (updates and deletes applied).
RUNNING_GMV = Totals(_by_business_date, ("business_date",), ("gmv",))


def sales_by_city(customers_current: DataFrame) -> Totals:
    """Orders and GMV per customer city; `customers_current` is the customer side, which must not change during a run."""
    cities = customers_current.select("customer_id", "city")
    return Totals(lambda live: _order_fields(live).join(cities, "customer_id", "left").select("city", "gmv"), ("city",), ("gmv",))


def _first_orders(events: DataFrame) -> DataFrame:
    """The first creation or snapshot of each order in a batch of change events, with what the hourly totals read."""
    amounts = [variant_text(F.try_element_at("after", F.lit(c))).alias(c) for c in ("quantity", "total_amount")]
    rows = events.where((F.col("table_name") == ORDERS.table) & F.col("op").isin("c", "r")).select(
        "table_name", "key_value", "lsn", "op", F.to_json(F.struct("ts_ms", *amounts)).alias("row"), "timestamp", "partition", "offset")
    first = F.min_by(F.struct("lsn", "op", "row", "timestamp", "partition", "offset"), F.struct("lsn", "timestamp", "partition", "offset"))
    return rows.groupBy("table_name", "key_value").agg(first.alias("s")).select("table_name", "key_value", "s.*")


def hourly_sales(size: str = "1 hour") -> Totals:
    """Orders, units and GMV per epoch-aligned window of the time at which an order was first committed."""
    def rows(first: DataFrame) -> DataFrame:
        r = first.select(F.from_json("row", "ts_ms long, quantity string, total_amount string").alias("r")).select("r.*")
        return r.select(F.window(F.timestamp_millis("ts_ms"), size).alias("w"), integer_text("quantity").alias("units"),
                        integer_text("total_amount").alias("gmv")).select(
                            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "units", "gmv")
    return Totals(rows, ("window_start", "window_end"), ("units", "gmv"))


def start_hourly_sales(log_stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                       lateness: str = "1 day", buckets: int = BUCKETS) -> StreamingQuery:
    """Start hourly sales over the change stream; every batch brings the totals up to date.

    Each order counts once, with its first version, however much later it is read again: its key stays in the stored
    rows. The watermark shows in the query's progress how far the stream is complete; later orders still count.
    """
    events = change_events(log_stream).withWatermark("committed_at", lateness)
    merge = KeyedMerge(root, {"hourly_sales": hourly_sales()}, buckets, _first_orders, keep_first=True)
    return (events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


class ReplayFilter:
    """`foreachBatch` handler that stores each change event once under `root`, by UTC day of its append time.

    A batch is compared with what is stored for its days and the days beside them. So a copy appended within
    24 hours of the first is always dropped, an event is never lost however late its file is read, and the
    work doesn't grow with the log's age. A copy that comes more than a day later can be stored again.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        done = latest_committed(spark, self.root, "events")
        if done is not None and done >= batch_id:
            return
        columns = ["key_value", "op", "timestamp"]
        new = (change_events(batch).groupBy("table_name", "lsn").agg(F.min_by(F.struct(*columns), F.struct("timestamp", "partition", "offset")).alias("e"))
               .select("table_name", "lsn", "e.*").withColumn("day", F.to_date("timestamp")).checkpoint())
        if done is not None:
            near = new.select(F.explode(F.array(*(F.date_add("day", i) for i in (-1, 0, 1)))).alias("day")).distinct()
            days = [r["day"] for r in near.collect()]  # as many as the batch spans
            stored = spark.read.parquet(f"{self.root}/events").where((F.col("batch") <= done) & F.col("day").isin(days))
            new = new.join(stored.select("table_name", "lsn"), ["table_name", "lsn"], "left_anti")
        new.write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/events/batch={batch_id}")
        commit_version(spark, self.root, "events", batch_id)


def start_replay_filter(log_stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start storing change events without redelivered and replayed copies."""
    return (log_stream.writeStream.foreachBatch(ReplayFilter(root)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def read_replay_free(spark: SparkSession, root: str) -> DataFrame:
    """The stored change events of all committed batches."""
    done = latest_committed(spark, root, "events")
    return (spark.read.parquet(f"{root.rstrip('/')}/events").where(F.col("batch") <= done)
            .select("table_name", "lsn", "key_value", "op"))


def enriched_order_records_stream(log_stream: DataFrame, customers_current: DataFrame,
                                  products_current: DataFrame, shipping_current: DataFrame,
                                  ingest_date: str | None = None) -> DataFrame:
    """Each landed orders record joined in flight with its customer city, product category and courier.

    Stream-static left joins: the static sides are stored snapshots of the current
    dimension rows. They are read for every micro-batch, so keep them reduced to one row per id.
    """
    day = F.lit(ingest_date).cast("date") if ingest_date else None
    c = classify_messages(log_stream, ingest_date=day)
    landed = c.where((F.col("outcome") == LANDED) & (F.col("entity") == "orders"))

    def field(name: str) -> F.Column:
        return F.try_variant_get(F.try_element_at("record", F.lit(name)), "$", "string")

    rec = landed.select("topic", "partition", "offset",
                        field("order_id").alias("order_id"), field("date").try_cast("date").alias("business_date"),
                        field("customer_id").alias("customer_id"), field("product_id").alias("product_id"),
                        field("shipping_id").alias("shipping_id"),
                        integer_text(field("total_amount")).alias("total_amount"))
    return (rec.join(customers_current.select("customer_id", "city"), "customer_id", "left")
            .join(products_current.select("product_id", "category"), "product_id", "left")
            .join(shipping_current.select("shipping_id", "courier"), "shipping_id", "left")
            .select("topic", "partition", "offset", "order_id", "business_date", "city", "category", "courier",
                    "total_amount"))


def start_to_parquet(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file commits."""
    return (stream.writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
