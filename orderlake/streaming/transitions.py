"""Order stage changes over the change stream, with keyed state across micro-batches.

Two tables are kept in hash buckets (see `buckets`): compact order, shipment and payment
versions by their key, and links between orders and the shipments and payments that ever belonged to them.
A batch affects an order when it carries a version of the order, of a shipment
the order has pointed at, or of a payment that has pointed at the order. The
links name those orders and all that a walk of them reads, so a batch opens only
the buckets of these keys.

Affected orders are walked again from their full stored history. So versions arriving
out of log order are placed by lsn, copies change nothing, and the result
after any batch equals the batch walk over everything seen so far. Each batch adds, under
`transitions/batch=<id>`, the complete list of stage changes of its orders, plus a marker row so that an
order whose changes disappear (for example after a late earlier version) is superseded too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.events import change_events, versions
from orderlake.operators.lifecycle import (COMPACT_COLUMNS, compact_versions, stage_points_of_versions,
                                           transitions_of_points)
from orderlake.schemas import ORDERS, PAYMENTS, SHIPPING
from orderlake.session import checkpoint_root
from orderlake.streaming.buckets import BUCKETS, BucketedTables

TRANSITION_COLUMNS = ("order_id", "from_stage", "to_stage", "at", "seconds", "valid")
VERSIONS = ("table_name string, key_value string, lsn long, ts_ms long, op string, timestamp timestamp, partition int, offset long, "
            "shipping_id string, shipping_status string, order_id string, payment_status string")
LINKS = "table_name string, key_value string, other_table string, other_key string"
KEYS = ["table_name", "key_value"]


def links_of(new: DataFrame) -> DataFrame:
    """Links between orders and their shipments and payments, in both directions."""
    named = F.when(F.col("table_name") == ORDERS.table, F.struct(F.lit(SHIPPING.table).alias("t"), F.col("shipping_id").alias("k"))).when(
        F.col("table_name") == PAYMENTS.table, F.struct(F.lit(ORDERS.table).alias("t"), F.col("order_id").alias("k")))
    there = new.select(*KEYS, named.alias("o")).where("o.k is not null").select(*KEYS, F.col("o.t").alias("other_table"), F.col("o.k").alias("other_key"))
    back = there.select(F.col("other_table").alias("table_name"), F.col("other_key").alias("key_value"),
                        F.col("table_name").alias("other_table"), F.col("key_value").alias("other_key"))
    return there.unionByName(back).distinct()


class TransitionsMerge:
    """`foreachBatch` handler maintaining per-order stage changes under `root`."""

    def __init__(self, root: str, buckets: int = BUCKETS):
        self.root, self.buckets = root.rstrip("/"), buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        tables = BucketedTables(spark, self.root, self.buckets)
        if tables.last_batch is not None and tables.last_batch >= batch_id:
            return

        def stored(name: str, schema: str, keys: DataFrame) -> DataFrame:
            """The rows of a table that have one of `keys`, from the buckets of these only."""
            return tables.read(name, schema, tables.touched(keys, *KEYS)).join(keys, KEYS, "left_semi")

        new = versions(compact_versions(change_events(batch))).select(*COMPACT_COLUMNS).checkpoint()
        touched = tables.touched(new, *KEYS)
        # Copies across batches collapse here, exactly as in the batch walk.
        known = versions(tables.read("versions", VERSIONS, touched).unionByName(new)).select(*COMPACT_COLUMNS)
        tables.replace("versions", known, KEYS, batch_id, touched)
        links = links_of(new).checkpoint()
        touched = tables.touched(links, *KEYS)
        tables.replace("links", tables.read("links", LINKS, touched).unionByName(links).distinct(), KEYS, batch_id, touched)

        is_order = F.col("table_name") == ORDERS.table
        linked = stored("links", LINKS, new.where(~is_order).select(*KEYS).distinct()).where(F.col("other_table") == ORDERS.table)
        orders = new.where(is_order).select(*KEYS).unionByName(
            linked.select(F.col("other_table").alias("table_name"), F.col("other_key").alias("key_value"))).distinct().checkpoint()
        parts = stored("links", LINKS, orders).select(F.col("other_table").alias("table_name"), F.col("other_key").alias("key_value"))
        relevant = stored("versions", VERSIONS, orders.unionByName(parts).distinct().checkpoint())

        orders = orders.select(F.col("key_value").alias("order_id"))
        rows = (transitions_of_points(stage_points_of_versions(relevant.checkpoint())).join(orders, "order_id", "left_semi")
                .select(*TRANSITION_COLUMNS).withColumn("_marker", F.lit(False)))
        types = dict(rows.dtypes)
        markers = orders.select("order_id", *[F.lit(None).cast(types[c]).alias(c) for c in TRANSITION_COLUMNS[1:]],
                                F.lit(True).alias("_marker"))
        rows.unionByName(markers).write.mode("overwrite").parquet(f"{self.root}/transitions/batch={batch_id}")
        tables.commit(batch_id)


def read_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Current stage changes: per order, the set written by the latest committed batch that affected it."""
    sets = spark.read.parquet(f"{root.rstrip('/')}/transitions").where(F.col("batch") <= BucketedTables(spark, root).last_batch)
    latest = sets.groupBy("order_id").agg(F.max("batch").alias("batch"))
    return (sets.join(latest, ["order_id", "batch"], "left_semi").where(~F.col("_marker"))
            .select(*TRANSITION_COLUMNS))


def start_transitions_stream(log_stream: DataFrame, root: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    return (log_stream.writeStream.foreachBatch(TransitionsMerge(root))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
