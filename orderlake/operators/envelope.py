"""From change messages to lake records: unwrap, filter, normalise, stamp, route.

One pass over the log classifies every message by the first check it fails, in
this order:

1. the value is not exactly one UTF-8 JSON object: rejected `malformed_json`;
2. `payload` is missing, null, not an object or empty: dropped;
3. `op` is not exactly `c`, `u` or `r`, or `after` is missing, null or empty: dropped;
4. `after` has a `date` that is null, fails the ISO guard or is no real date-time:
   rejected `bad_date`; otherwise `date` becomes its UTC+7 calendar date;
5. in a one-day backfill, a shifted date other than the day: dropped;
6. `source` is missing: rejected `no_source`;
7. `source.table` is not one of the five captured tables: kept but not routed.

A kept record is a JSON object: `op`, `db`, `schema`, `table_name`,
`_ingest_date`, then every field of the row image (the row wins a name clash),
with JSON types and nulls kept. All of it is native column expressions, so the
work stays in whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import BUSINESS_OFFSET_HOURS, business_date, business_day_of_instant
from orderlake.functions.jsonvalue import variant_text, with_parsed_object
from orderlake.schemas import BY_TABLE, LAKE_TOPICS

# Outcome of a message, in check order.
MALFORMED_JSON = "rejected_malformed_json"
NO_PAYLOAD = "filtered_no_payload"
NOT_UPSERT = "filtered_not_upsert"
BAD_DATE = "rejected_bad_date"
OTHER_DAY = "filtered_other_day"
NO_SOURCE = "rejected_no_source"
UNROUTED = "unrouted"
LANDED = "landed"
OTHER_TOPIC = "other_topic"

UPSERT_OPS = ("c", "u", "r")
LINEAGE_FIELDS = ("op", "db", "schema", "table_name", "_ingest_date")


def entity_of_table(table: Column) -> Column:
    """Lake folder (`customer`, `product`, ...) of a captured table name, else null."""
    pairs = []
    for t, e in BY_TABLE.items():
        pairs += [F.lit(t), F.lit(e.name)]
    return F.try_element_at(F.create_map(*pairs), table)


def key_field_of_table(table: Column) -> Column:
    pairs = []
    for t, e in BY_TABLE.items():
        pairs += [F.lit(t), F.lit(e.key)]
    return F.try_element_at(F.create_map(*pairs), table)


def _object(msg: Column, path: str) -> Column:
    return F.try_variant_get(msg, path, "map<string,variant>")


def classify_messages(log: DataFrame, ingest_date: Column | None = None, backfill_day: str | None = None,
                      offset_hours: int = BUSINESS_OFFSET_HOURS,
                      lake_topics: Sequence[str] | None = LAKE_TOPICS,
                      accept_bare_envelopes: bool = False) -> DataFrame:
    """Every message with its `outcome`, and for kept ones `entity` and `record`.

    `ingest_date` is a date column stamped as `_ingest_date` (default: the
    business date of the processing time, evaluated per micro-batch on a
    stream). `backfill_day` (YYYY-MM-DD) turns on the one-day filter and also
    becomes the ingest date. Messages on topics outside `lake_topics` get
    outcome `other_topic`; pass None to classify every topic. With
    `accept_bare_envelopes`, a message without a `payload` wrapper whose top
    level carries `op` is read as its own payload (connectors configured for
    schemaless JSON send that shape).

    Output columns: the log's columns, then `outcome`, `entity`, `ingest_date`
    (date), `record` (map<string,variant>), `image` (the row image with its
    date shifted), `lsn`, `ts_ms` (commit time, epoch ms), `table_field` and
    `key_value` (the record's `table_name` and entity id). Unused columns are
    pruned by the optimizer.
    """
    if backfill_day is not None:
        ingest_date = F.lit(backfill_day).cast("date")
    elif ingest_date is None:
        ingest_date = business_day_of_instant(F.current_timestamp(), offset_hours)
    df = with_parsed_object(log, "value", "msg")
    if accept_bare_envelopes:
        bare = (F.try_variant_get("msg", "$.payload", "variant").isNull()
                & F.try_variant_get("msg", "$.op", "variant").isNotNull())
        wrapped = F.to_variant_object(F.create_map(F.lit("payload"), F.col("msg")))
        df = df.withColumn("msg", F.when(bare, wrapped).otherwise(F.col("msg")))
    msg = F.col("msg")
    df = df.select(*log.columns, msg, F.try_variant_get(msg, "$.payload.op", "string").alias("_op"),
                   F.try_variant_get(msg, "$.payload.after", "map<string,variant>").alias("_after"),
                   F.try_variant_get(msg, "$.payload.source.db", "string").alias("_db"),
                   F.try_variant_get(msg, "$.payload.source.schema", "string").alias("_schema"),
                   F.try_variant_get(msg, "$.payload.source.table", "string").alias("_table"))
    op, after, table = F.col("_op"), F.col("_after"), F.col("_table")
    df = df.withColumn("_has_date", F.coalesce(F.map_contains_key(after, "date"), F.lit(False)))
    has_date = F.col("_has_date")
    df = df.withColumn("_date_text", F.when(has_date, variant_text(F.try_element_at(after, F.lit("date")))))
    df = df.withColumn("_bdate", business_date(F.col("_date_text"), offset_hours))

    # An object that holds a field is there and not empty; only without the field is the object itself looked at.
    has_payload = F.when(op.isNotNull(), F.lit(True)).otherwise(F.coalesce(F.size(_object(msg, "$.payload")), F.lit(0)) > 0)
    has_source = F.when(table.isNotNull(), F.lit(True)).otherwise(_object(msg, "$.payload.source").isNotNull())
    outcome = F.when(msg.isNull(), F.lit(MALFORMED_JSON))
    if lake_topics is not None:
        outcome = F.when(~F.col("topic").isin(list(lake_topics)), F.lit(OTHER_TOPIC)).when(
            msg.isNull(), F.lit(MALFORMED_JSON))
    outcome = (outcome
               .when(~has_payload, F.lit(NO_PAYLOAD))
               .when(~F.coalesce(op.isin(*UPSERT_OPS), F.lit(False))
                     | after.isNull() | (F.size(after) == 0), F.lit(NOT_UPSERT))
               .when(has_date & F.col("_bdate").isNull(), F.lit(BAD_DATE)))
    if backfill_day is not None:
        outcome = outcome.when(has_date & (F.col("_bdate") != F.lit(backfill_day).cast("date")), F.lit(OTHER_DAY))
    outcome = (outcome
               .when(~has_source, F.lit(NO_SOURCE))
               .when(entity_of_table(table).isNull(), F.lit(UNROUTED))
               .otherwise(F.lit(LANDED)))
    # Filters on the outcome stay above this one-element `explode`, so the checks run once; what follows
    # is only computed for the messages and columns that are asked for.
    df = df.select("*", F.explode(F.array(outcome)).alias("outcome"))

    ingest_text = F.date_format(ingest_date, "yyyy-MM-dd")
    lineage = F.create_map(
        F.lit("op"), op.cast("variant"),
        F.lit("db"), F.col("_db").cast("variant"),
        F.lit("schema"), F.col("_schema").cast("variant"),
        F.lit("table_name"), table.cast("variant"),
        F.lit("_ingest_date"), ingest_text.cast("variant"),
    )
    kept = F.col("outcome").isin(LANDED, UNROUTED)
    shifted_date = F.date_format(F.col("_bdate"), "yyyy-MM-dd").cast("variant")
    image = F.when(has_date, F.transform_values(after, lambda k, v: F.when(k == F.lit("date"), shifted_date).otherwise(v))).otherwise(after)
    clash = F.arrays_overlap(F.map_keys(after), F.array(*map(F.lit, LINEAGE_FIELDS)))
    lineage = F.when(clash, F.map_filter(lineage, lambda k, v: ~F.map_contains_key(after, k))).otherwise(lineage)
    out = df.withColumn("image", F.when(kept, image)).withColumn("record", F.when(kept, F.map_concat(lineage, F.col("image"))))
    # Fields of the landed record itself: its table_name (a row field of that
    # name wins) and its entity id.
    return out.select(
        *log.columns,
        "outcome",
        F.when(F.col("outcome") == LANDED, entity_of_table(table)).alias("entity"),
        ingest_date.alias("ingest_date"),
        "record",
        "image",
        F.try_variant_get(msg, "$.payload.source.lsn", "bigint").alias("lsn"),
        F.try_variant_get(msg, "$.payload.source.ts_ms", "bigint").alias("ts_ms"),
        variant_text(F.try_element_at("record", F.lit("table_name"))).alias("table_field"),
        variant_text(F.try_element_at("record", key_field_of_table(table))).alias("key_value"))


def reject_record(df: DataFrame) -> Column:
    """Record of a rejected message: its reason, append time and the raw value and key in base64."""
    return F.create_map(
        F.lit("reason"), F.regexp_replace("outcome", "^rejected_", "").cast("variant"),
        F.lit("timestamp"), F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").cast("variant"),
        F.lit("value_base64"), F.base64("value").cast("variant"),
        F.lit("key_base64"), F.base64("key").cast("variant"),
    )


def lake_rows(classified: DataFrame, with_rejects: bool = True) -> DataFrame:
    """Rows for the lake sink: landed records per entity, rejected messages as entity `rejects`.

    Columns `topic, partition, offset, record, entity, ingest_date`; the sink
    partitions by the last two. One projection over one read of the log, so a
    stream writes both kinds through a single sink.
    """
    landed = F.col("outcome") == LANDED
    keep = landed | F.col("outcome").startswith("rejected_") if with_rejects else landed
    return classified.where(keep).select(
        "topic", "partition", "offset",
        F.when(landed, F.col("record")).otherwise(reject_record(classified)).alias("record"),
        F.when(landed, F.col("entity")).otherwise(F.lit("rejects")).alias("entity"),
        "ingest_date")


def tap_rows(classified: DataFrame) -> DataFrame:
    """Every kept record before routing, unknown tables included, as JSON text."""
    return classified.where(F.col("outcome").isin(LANDED, UNROUTED)).select(
        "topic", "partition", "offset", F.to_json("record").alias("record"))
