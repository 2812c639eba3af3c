"""Current tables kept up to date from the change stream, and totals derived from them.

Each micro-batch is reduced to the newest version per (table, key) and merged
into the stored rows: a version replaces the stored one only if it is newer by
(lsn, timestamp, partition, offset), so older, repeated or replayed messages
change nothing whatever the batch boundaries. Deletes are kept as tombstones
(op `d`), so a replayed older version cannot bring a deleted row back; readers
see only live rows.

Rows are stored in hash buckets (see `buckets`), so a batch reads and rewrites
only the buckets of its own keys. Totals such as running GMV follow the same way: what the batch's
rows counted before is subtracted, what they count now is added. Rows and totals are
committed together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.events import change_events, last_version_per_key
from orderlake.session import checkpoint_root
from orderlake.sources.tables import path_status
from orderlake.streaming.buckets import BUCKETS, BucketedTables

STATE = "table_name string, key_value string, lsn long, op string, row string, timestamp timestamp, partition int, offset long"
KEYS = ("table_name", "key_value")


@dataclass(frozen=True)
class Totals:
    """A count and sums per group, over all live rows.

    `rows` turns live rows into columns `groups` and `sums`, at most one row each; `count` names the number of rows.
    """

    rows: Callable[[DataFrame], DataFrame]
    groups: tuple[str, ...]
    sums: tuple[str, ...]
    count: str = "orders"

    def change(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """What the totals gain when rows change from `before` to `after`."""
        both = self.rows(after).withColumn("_sign", F.lit(1)).unionByName(self.rows(before).withColumn("_sign", F.lit(-1)))
        known = [F.sum(F.when(F.col(c).isNotNull(), F.col("_sign")).otherwise(0)).alias(f"_n_{c}") for c in self.sums]
        return both.groupBy(*self.groups).agg(F.sum("_sign").alias(self.count), *known, *(
            F.coalesce(F.sum(F.col(c) * F.col("_sign")), F.lit(0)).alias(c) for c in self.sums))

    def add(self, stored: DataFrame, change: DataFrame) -> DataFrame:
        columns = [c for c in change.columns if c not in self.groups]
        return (stored.unionByName(change).groupBy(*self.groups).agg(*(F.sum(c).alias(c) for c in columns))
                .where(F.col(self.count) > 0))

    def read(self, stored: DataFrame) -> DataFrame:
        """The totals; a sum without any value is null."""
        return stored.select(*self.groups, self.count, *(F.when(F.col(f"_n_{c}") > 0, F.col(c)).alias(c) for c in self.sums))


def latest_committed(spark: SparkSession, root: str, name: str) -> int | None:
    """The newest committed version, or None before the first commit.

    Only a missing commit table means that there is no state yet. Any other trouble in
    reading it raises, so that a micro-batch fails and is run again instead of starting anew.
    """
    path = f"{root}/commits/{name}"
    if path_status(spark, path) is None:
        return None
    return spark.read.schema("batch_id long").parquet(path).agg(F.max("batch_id")).first()[0]


def commit_version(spark: SparkSession, root: str, name: str, batch_id: int) -> None:
    spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")).write.mode("append") \
        .parquet(f"{root}/commits/{name}")


def newest_versions(batch: DataFrame) -> DataFrame:
    """The newest version of every key of a batch of messages, with its row as JSON text."""
    return last_version_per_key(change_events(batch)).select(
        "table_name", "key_value", "lsn", "op", F.to_json("after").alias("row"), "timestamp", "partition", "offset")


def read_state(spark: SparkSession, root: str, live_only: bool = True) -> DataFrame:
    """The committed current tables (all entities)."""
    df = BucketedTables(spark, root).read("rows", STATE)
    return df.where(F.col("op") != "d") if live_only else df


def read_totals(spark: SparkSession, root: str, name: str, totals: Totals) -> DataFrame:
    """Committed totals under their name; empty before the first commit."""
    schema = totals.change(*[spark.createDataFrame([], STATE)] * 2).schema
    return totals.read(BucketedTables(spark, root).read(f"totals_{name}", schema))


class KeyedMerge:
    """`foreachBatch` handler that keeps one version per (table, key) under `root`, and totals over them.

    `versions` reduces a batch to one row per key in the columns of `STATE`. The newest version stays, or with
    `keep_first` the oldest.
    """

    def __init__(self, root: str, totals: dict[str, Totals] | None = None, buckets: int = BUCKETS,
                 versions: Callable[[DataFrame], DataFrame] = newest_versions, keep_first: bool = False):
        self.root, self.totals, self.buckets = root.rstrip("/"), totals or {}, buckets
        self.versions, self.keep_first = versions, keep_first

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        tables = BucketedTables(spark, self.root, self.buckets)
        if tables.last_batch is not None and tables.last_batch >= batch_id:
            return
        new = self.versions(batch).checkpoint()
        touched = tables.touched(new, *KEYS)
        stored = tables.read("rows", STATE, touched)
        order = F.struct("lsn", "timestamp", "partition", "offset")
        pick = F.min_by if self.keep_first else F.max_by
        rest = [c for c in new.columns if c not in KEYS]
        merged = (stored.unionByName(new).groupBy(*KEYS).agg(pick(F.struct(*rest), order).alias("s")).select(*KEYS, "s.*"))
        tables.replace("rows", merged, KEYS, batch_id, touched)
        for name, totals in self.totals.items():
            before, after = (rows.where(F.col("op") != "d").join(new.select(*KEYS), list(KEYS), "left_semi")
                             for rows in (stored, tables.read("rows", STATE, touched)))
            change = totals.change(before, after).checkpoint()
            at = tables.touched(change, *totals.groups)
            held = tables.read(f"totals_{name}", change.schema, at)
            tables.replace(f"totals_{name}", totals.add(held, change), totals.groups, batch_id, at)
        tables.commit(batch_id)


def start_current_state(log_stream: DataFrame, root: str, checkpoint: str, totals: dict[str, Totals] | None = None,
                        trigger: dict | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Start the merge of the change stream into current tables, and totals over them, under `root`."""
    return (log_stream.writeStream.foreachBatch(KeyedMerge(root, totals, buckets))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
