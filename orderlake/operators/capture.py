"""Change capture re-aimed at tables: a snapshot of one version, then the diff to the next.

Instead of tailing a database log, two versions of a table are compared with
set operations (which treat nulls as equal) and an anti-join on the key:

* snapshot: one `r` event per distinct row of the old version;
* one `u` event per distinct new row whose key existed before, `c` otherwise;
* one `d` event, with a null row image, per old key absent from the new version.

Applying the events to the old version yields the new one for every key with
one distinct row per version. The events can be rendered as Kafka-shaped
messages with the capture envelope, so the same ingest path consumes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ranking import global_row_number
from orderlake.schemas import ENTITIES, LAKE_DATABASE, LAKE_SCHEMA, topic_for

SNAPSHOT_PHASE, CHANGE_PHASE = 0, 1


def row_image(df: DataFrame) -> Column:
    """The whole row as a JSON object: nulls kept, insert time in epoch microseconds, load date in epoch days."""
    cols = []
    for f in df.schema.fields:
        name = f.name
        if f.dataType.typeName() == "timestamp_ntz":
            # Wall time read as UTC, independent of the session time zone.
            cols.append(F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)").alias(name))
        elif f.dataType.typeName() == "timestamp":
            cols.append(F.unix_micros(F.col(name)).alias(name))
        elif f.dataType.typeName() == "date":
            cols.append(F.unix_date(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def snapshot_to_changes(table: DataFrame, entity: str) -> DataFrame:
    """One `r` event per distinct row with a non-null key."""
    key = ENTITIES[entity].key
    rows = table.where(F.col(key).isNotNull()).distinct()
    return rows.select(F.lit("r").alias("op"), F.col(key).alias("key_value"), row_image(rows).alias("after"))


def capture_row_changes(old: DataFrame, new: DataFrame, entity: str) -> DataFrame:
    """`c`, `u` and `d` events turning `old` into `new` (rows with a null key are ignored)."""
    key = ENTITIES[entity].key
    a = old.where(F.col(key).isNotNull()).distinct()
    b = new.where(F.col(key).isNotNull()).select(*a.columns).distinct()
    old_keys = a.select(key).distinct()
    added = b.subtract(a)
    upserts = (added.join(old_keys.withColumn("_existed", F.lit(True)), key, "left")
               .select(F.when(F.col("_existed"), F.lit("u")).otherwise(F.lit("c")).alias("op"),
                       F.col(key).alias("key_value"), row_image(added.select(*a.columns)).alias("after")))
    gone = old_keys.subtract(b.select(key).distinct())
    deletes = gone.select(F.lit("d").alias("op"), F.col(key).alias("key_value"),
                          F.lit(None).cast("string").alias("after"))
    return upserts.unionByName(deletes)


def capture_table(old: DataFrame, new: DataFrame, entity: str, database: str = LAKE_DATABASE,
                  schema: str = LAKE_SCHEMA) -> DataFrame:
    """Snapshot of `old`, then the changes to `new`, with topic and phase (0 snapshot, 1 changes)."""
    topic = topic_for(ENTITIES[entity].table, database, schema)
    snap = snapshot_to_changes(old, entity).withColumn("phase", F.lit(SNAPSHOT_PHASE))
    changes = capture_row_changes(old, new, entity).withColumn("phase", F.lit(CHANGE_PHASE))
    return snap.unionByName(changes).select(F.lit(topic).alias("topic"), "phase", "op", "key_value", "after")


def select_captured_tables(versions: Mapping[str, tuple[DataFrame, DataFrame]], include: Iterable[str],
                           database: str = LAKE_DATABASE, schema: str = LAKE_SCHEMA) -> DataFrame:
    """Capture only allow-listed entities, naming topics `<database>.<schema>.<table>`, as one log."""
    allowed = [e for e in include if e in versions]
    if not allowed:
        raise ValueError("no captured table is in the allow-list")
    out = None
    for e in allowed:
        old, new = versions[e]
        part = capture_table(old, new, e, database, schema)
        out = part if out is None else out.unionByName(part)
    return out


def to_change_messages(events: DataFrame, entity: str, database: str = LAKE_DATABASE, schema: str = LAKE_SCHEMA,
                       partitions: int = 3, base_ts_ms: int = 0) -> DataFrame:
    """Render captured events as Kafka-shaped messages with the capture envelope.

    Events are numbered in (phase, key, op) order by a distributed global
    position; that number is the message offset (gaps within a partition are
    normal), the log position `source.lsn`, and the commit time offset in ms
    from `base_ts_ms`. The partition is a hash of the key, so a key stays in
    one partition.
    """
    e = ENTITIES[entity]
    numbered = global_row_number(events, [F.col("phase"), F.col("key_value"), F.col("op"), F.col("after")], "seq")
    key_json = F.to_json(F.create_map(F.lit(e.key), F.col("key_value")))
    ts_ms = F.lit(base_ts_ms) + F.col("seq")
    source = F.struct(F.lit(database).alias("db"), F.lit(schema).alias("schema"), F.lit(e.table).alias("table"),
                      F.col("seq").alias("lsn"), ts_ms.alias("ts_ms"),
                      F.when(F.col("phase") == SNAPSHOT_PHASE, F.lit("true")).otherwise(F.lit("false")).alias("snapshot"))
    payload = F.struct(
        F.when(F.col("op") == "d", F.try_parse_json(key_json)).alias("before"),
        F.try_parse_json("after").alias("after"),
        source.alias("source"), F.col("op").alias("op"), ts_ms.alias("ts_ms"))
    value = F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})
    return numbered.select(
        key_json.cast("binary").alias("key"), value.cast("binary").alias("value"),
        F.lit(topic_for(e.table, database, schema)).alias("topic"),
        F.pmod(F.xxhash64("key_value"), F.lit(partitions)).cast("int").alias("partition"),
        F.col("seq").cast("long").alias("offset"),
        F.timestamp_millis(ts_ms).alias("timestamp"), F.lit(0).alias("timestampType"))
