"""Change events: the versions of every source row, as read from the change log.

A change event is a message on one of the five captured topics whose value is
exactly one JSON object with an object payload, whose `op` is exactly `c`, `u`,
`r` or `d`, whose `source.table` is a captured table, and which names its row's
key: `after.<id>` for `c`, `u`, `r` (with a non-empty `after`), `before.<id>`
for `d`. The date is neither checked nor shifted here.

Versions of a key are ordered by `source.lsn`, the database log position, which
rises with commit order across the whole database. Messages that share table
and lsn are copies of one version (redeliveries, connector replays); the copy
appended last, by `(timestamp, partition, offset)`, stands for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.jsonvalue import fenced, variant_text, with_parsed_object
from orderlake.operators.envelope import entity_of_table, key_field_of_table
from orderlake.schemas import LAKE_TOPICS

CHANGE_OPS = ("c", "u", "r", "d")
EVENT_COLUMNS = ("topic", "partition", "offset", "timestamp", "table_name", "entity", "op",
                 "key_value", "lsn", "ts_ms", "after")


def change_events(log: DataFrame, topics: Sequence[str] = LAKE_TOPICS) -> DataFrame:
    """One row per change message, copies included.

    Columns: topic, partition, offset, timestamp, table_name, entity, op,
    key_value (text), lsn, ts_ms (bigint, commit time in epoch ms), after
    (map<string,variant>, null for deletes), committed_at (timestamp of ts_ms).
    """
    df = with_parsed_object(log.where(F.col("topic").isin(list(topics))), "value", "msg")
    msg = F.col("msg")
    df = df.select(
        "topic", "partition", "offset", "timestamp",
        F.try_variant_get(msg, "$.payload.source.table", "string").alias("table_name"),
        F.try_variant_get(msg, "$.payload.op", "string").alias("op"),
        F.try_variant_get(msg, "$.payload.after", "map<string,variant>").alias("after"),
        F.try_variant_get(msg, "$.payload.before", "map<string,variant>").alias("before"),
        F.try_variant_get(msg, "$.payload.source.lsn", "bigint").alias("lsn"),
        F.try_variant_get(msg, "$.payload.source.ts_ms", "bigint").alias("ts_ms"),
    )
    key_field = key_field_of_table(F.col("table_name"))
    upsert = F.col("op").isin("c", "u", "r") & (F.size("after") > 0)
    key_value = (F.when(upsert, variant_text(F.try_element_at("after", key_field)))
                 .when(F.col("op") == "d", variant_text(F.try_element_at("before", key_field))))
    keyed = fenced(df.withColumn("entity", entity_of_table(F.col("table_name"))).withColumn("key_value", key_value))
    return (keyed
            .where(F.col("entity").isNotNull() & F.col("op").isin(*CHANGE_OPS)
                   & F.col("key_value").isNotNull() & F.col("lsn").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "table_name", "entity", "op", "key_value",
                    "lsn", "ts_ms", F.when(F.col("op") != "d", F.col("after")).alias("after"),
                    F.timestamp_millis("ts_ms").alias("committed_at")))


def arrival_order() -> F.Column:
    """Order of copies of one version: the last appended wins."""
    return F.struct("timestamp", "partition", "offset")


def versions(events: DataFrame, *fields: str | Column) -> DataFrame:
    """One row per (table_name, lsn): the version, carried by its last-appended copy.

    A hash aggregate on (table, lsn); copies are few per version, so groups are
    small and evenly spread whatever the key skew. Only `fields` (by default all
    columns) are shuffled: take what a report reads out of the row image here.
    """
    cols = fields or [c for c in events.columns if c not in ("table_name", "lsn")]
    return (events.groupBy("table_name", "lsn")
            .agg(F.max_by(F.struct(*cols), arrival_order()).alias("v"))
            .select("table_name", "lsn", "v.*"))


def last_version_per_key(events: DataFrame, *fields: str | Column) -> DataFrame:
    """The newest version of every (table_name, key_value), deletes included.

    Ordering by (lsn, timestamp, partition, offset) picks the newest version and,
    within it, its last-appended copy, in one aggregation. `max_by` is a
    partial aggregate, so a hot key (a product repriced all day) is reduced on
    the map side before the shuffle instead of landing whole in one task. Only
    `fields` (by default all columns) are shuffled.
    """
    cols = fields or [c for c in events.columns if c not in ("table_name", "key_value")]
    order = F.struct("lsn", "timestamp", "partition", "offset")
    return (events.groupBy("table_name", "key_value")
            .agg(F.max_by(F.struct(*cols), order).alias("v"))
            .select("table_name", "key_value", "v.*"))
