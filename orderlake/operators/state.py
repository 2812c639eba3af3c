"""Row state and row history rebuilt from change events.

All functions take the output of `events.change_events` (copies included)
unless they say otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.jsonvalue import fenced, variant_text
from orderlake.functions.text import integer_text
from orderlake.operators.events import last_version_per_key, versions
from orderlake.operators.ranking import top_k_per_group
from orderlake.operators.sequence import with_neighbor
from orderlake.schemas import AUDIT_COLUMNS, BY_TABLE, PRODUCT
from orderlake.session import checkpoint_root

UPSERTS = ("c", "u", "r")
_PLACED = ("table_name", "key_value", "lsn", "ts_ms", "op", "timestamp", "partition", "offset")
# Pairs of row images that one task compares.
PAIRS_PER_TASK = 50_000


def canonical_json(m: Column) -> Column:
    """JSON text of a map<string,variant> with keys sorted: equal text means equal parsed JSON."""
    return F.to_json(F.to_variant_object(m))


def image_digest(m: Column) -> Column:
    """SHA-256 of the canonical JSON: compares images at a fixed, small size."""
    return F.sha2(canonical_json(m), 256)


def _state_rows(last: DataFrame) -> DataFrame:
    return (last.where(F.col("op") != "d")
            .select("table_name", "key_value", "lsn", "op", F.to_json("after").alias("row")))


def latest_row_state(events: DataFrame) -> DataFrame:
    """Current row per (table, key): the newest version, unless it is a delete."""
    return _state_rows(last_version_per_key(events))


def point_in_time_state(events: DataFrame, instant: str = "2026-02-15 00:00:00") -> DataFrame:
    """Rows as they stood at `instant` (UTC): only versions committed at or before it count."""
    t = dt.datetime.fromisoformat(instant)
    t = t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t
    cutoff = F.lit(int(t.timestamp() * 1000))
    return _state_rows(last_version_per_key(events.where(F.col("ts_ms") <= cutoff)))


def hot_keys_top_k(events: DataFrame, k: int = 10) -> DataFrame:
    """The k keys per table with the most versions (copies once), ties by key."""

    counts = (versions(events, "key_value").groupBy("table_name", "key_value")
              .agg(F.count(F.lit(1)).alias("versions")))
    ranked = top_k_per_group(counts, ["table_name"], [F.col("versions").desc(), F.col("key_value").asc()], k)
    return ranked.select("table_name", F.col("rank").cast("int"), "key_value", "versions")


def product_price_history(events: DataFrame) -> DataFrame:
    """Every change of a product's `base_price` text, first version included (old price null)."""
    price = variant_text(F.try_element_at("after", F.lit("base_price")))
    v = (versions(events, "key_value", "ts_ms", "op", price.alias("price_text"))
         .where((F.col("table_name") == PRODUCT.table) & F.col("op").isin(*UPSERTS)))
    v = with_neighbor(v, ["key_value"], ["lsn"], F.col("price_text"), "prev")
    changed = F.col("prev").isNull() | ~F.col("prev.v").eqNullSafe(F.col("price_text"))
    return v.where(changed).select(
        F.col("key_value").alias("product_id"), "lsn", F.timestamp_millis("ts_ms").alias("changed_at"),
        integer_text(F.col("prev.v")).alias("old_price"), integer_text(F.col("price_text")).alias("new_price"))


def _stored(events: DataFrame) -> DataFrame:
    """The events, stored once, each with a number `at`.

    Whole row images are too large to be sorted with every step of a history. So the steps sort only
    what they compare, and fetch the images for their results by number.
    """
    checkpoint_root(events.sparkSession)
    return fenced(events).withColumn("at", F.monotonically_increasing_id()).checkpoint()


def _fetched(stored: DataFrame, wanted: DataFrame, image: str) -> DataFrame:
    """Adds `image` of the event numbered `at` to `wanted`. Only the narrow side is held; the images stream past it unsorted."""
    return stored.select("at", image).join(wanted.hint("shuffle_hash"), "at")


def scd2_history(events: DataFrame) -> DataFrame:
    """One validity interval per distinct version of every row.

    An upsert opens an interval unless its image equals the open one; the next
    opening version or a delete closes it.
    """
    digest = F.when(F.col("op") != "d", F.unhex(image_digest(F.col("after"))))
    stored = _stored(events.select(*_PLACED, digest.alias("digest"), F.to_json("after").alias("row")))
    v = versions(stored, "key_value", "ts_ms", "op", "digest", "at")
    v = with_neighbor(v, ["table_name", "key_value"], ["lsn"], F.struct("op", "digest"), "_prev")
    opens = (F.col("op") != "d") & (F.col("_prev").isNull() | (F.col("_prev.v.op") == "d")
                                    | ~F.col("_prev.v.digest").eqNullSafe(F.col("digest")))
    bounds = v.where(opens | (F.col("op") == "d")).select("table_name", "key_value", "lsn", "ts_ms", "at", opens.alias("_opens"))
    bounds = with_neighbor(bounds, ["table_name", "key_value"], ["lsn"], F.col("ts_ms"), "_next", "next")
    return _fetched(stored, bounds.where("_opens"), "row").select(
        "table_name", "key_value", "lsn",
        F.timestamp_millis("ts_ms").alias("valid_from"),
        F.timestamp_millis(F.col("_next.v")).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        "row")


def delete_audit(events: DataFrame) -> DataFrame:
    """Every delete with its time, the first creation before it and whether an update came between.

    The earliest `c`/`r` version before a delete is the key's earliest one
    when that precedes the delete, and an update lies between them exactly
    when the key's first update after that creation precedes the delete. Both
    are per-key aggregates joined to the deletes, so the work stays linear
    however often a hot key is deleted.
    """
    checkpoint_root(events.sparkSession)
    # Four aggregates read the versions: materialise their narrow projection once.
    v = versions(events, "key_value", "ts_ms", "op").checkpoint(eager=True)
    keys = ["table_name", "key_value"]
    deletes = v.where(F.col("op") == "d").select(*keys, F.col("lsn").alias("d_lsn"), F.col("ts_ms").alias("d_ts"))
    first_cr = (v.where(F.col("op").isin("c", "r")).groupBy(*keys)
                .agg(F.min_by(F.struct("lsn", "ts_ms"), "lsn").alias("cr")))
    first_u = (v.where(F.col("op") == "u").select(*keys, "lsn").join(first_cr, keys)
               .where(F.col("lsn") > F.col("cr.lsn")).groupBy(*keys).agg(F.min("lsn").alias("u_lsn")))
    any_u = v.where(F.col("op") == "u").groupBy(*keys).agg(F.min("lsn").alias("first_any_u"))
    j = (deletes.join(first_cr, keys, "left").join(first_u, keys, "left").join(any_u, keys, "left")
         .withColumn("cr", F.when(F.col("cr.lsn") < F.col("d_lsn"), F.col("cr"))))
    was_updated = F.when(F.col("cr").isNotNull(), F.coalesce(F.col("u_lsn") < F.col("d_lsn"), F.lit(False))) \
        .otherwise(F.coalesce(F.col("first_any_u") < F.col("d_lsn"), F.lit(False)))
    return j.select(
        *keys, F.col("d_lsn").alias("lsn"),
        F.timestamp_millis("d_ts").alias("deleted_at"),
        F.timestamp_millis(F.col("cr.ts_ms")).alias("created_at"),
        was_updated.alias("was_updated"))


def declared_fields() -> Column:
    pairs = []
    for t, e in BY_TABLE.items():
        pairs += [F.lit(t), F.array(*[F.lit(c) for c in AUDIT_COLUMNS + e.business_columns])]
    return F.create_map(*pairs)


def schema_drift(events: DataFrame) -> DataFrame:
    """Fields in row images the declared schema lacks (extra), and declared fields images omit (missing)."""
    declared = F.try_element_at(declared_fields(), F.col("table_name"))
    keys = F.map_keys("after")
    differing = F.concat(
        F.transform(F.array_except(keys, declared), lambda f: F.struct(f.alias("field"), F.lit("extra").alias("kind"))),
        F.transform(F.array_except(declared, keys), lambda f: F.struct(f.alias("field"), F.lit("missing").alias("kind"))))
    v = versions(events, "op", "timestamp", differing.alias("differing")).where(F.col("op").isin(*UPSERTS))
    drift = v.select("table_name", "timestamp", F.explode("differing").alias("d"))
    return (drift.groupBy("table_name", F.col("d.field").alias("field"), F.col("d.kind").alias("kind"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def field_changes(events: DataFrame) -> DataFrame:
    """Every field whose value a version changed: one row per field, with the old and the new value.

    All fields of the row image count but the audit columns, undeclared ones included. An absent field equals a null one.
    Values are text as it is, or JSON text for numbers, booleans, lists and objects. The first version of a key and
    one that follows a delete change nothing.
    """
    business = F.map_filter("after", lambda name, _: ~name.isin(list(AUDIT_COLUMNS)))
    fields = F.map_filter(F.transform_values(business, lambda _, value: F.to_json(value)), lambda _, value: value != "null")
    stored = _stored(events.select(*_PLACED, fields.alias("fields")))
    v = versions(stored, "key_value", "ts_ms", "op", "at")
    v = with_neighbor(v, ["table_name", "key_value"], ["lsn"], F.struct("op", "at"), "prev")
    pairs = (v.where((F.col("op") != "d") & (F.col("prev.v.op") != "d"))
             .select(F.struct("table_name", "key_value", "lsn", "ts_ms").alias("version"), "at", F.col("prev.v.at").alias("before")).checkpoint())
    both = pairs.select("at", F.col("at").alias("pair"), "version").unionByName(
        pairs.select(F.col("before").alias("at"), F.col("at").alias("pair")), allowMissingColumns=True)
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, -(-pairs.count() // PAIRS_PER_TASK))
    later = F.col("version").isNotNull()
    changed = (_fetched(stored, both, "fields").repartition(tasks, "pair").groupBy("pair")
               .agg(F.first("version", ignorenulls=True).alias("version"), F.first(F.when(~later, F.col("fields")), ignorenulls=True).alias("old"),
                    F.first(F.when(later, F.col("fields")), ignorenulls=True).alias("new"))
               .select("version.*", "old", "new"))
    rows = (changed.select("*", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new"))).alias("field"))
            .select("table_name", "key_value", "lsn", "field", F.timestamp_millis("ts_ms").alias("changed_at"),
                    F.try_element_at("old", F.col("field")).alias("old"), F.try_element_at("new", F.col("field")).alias("new"))
            .where(~F.col("old").eqNullSafe(F.col("new"))))

    def shown(value: str) -> Column:
        return F.when(F.col(value).startswith('"'), F.try_variant_get(F.parse_json(value), "$", "string")).otherwise(F.col(value))

    return rows.select("table_name", "key_value", "lsn", "field", "changed_at", shown("old").alias("old_value"), shown("new").alias("new_value"))


def deleted_keys(events: DataFrame, entity: str) -> DataFrame:
    """Keys (key_value) of an entity whose last version is a delete."""
    return last_version_per_key(events.where(F.col("entity") == entity), "op").where(F.col("op") == "d").select("key_value")


def dedupe_replayed_records(landed: DataFrame) -> DataFrame:
    """Keep a landed record unless its row fields equal the previous record's of the same key.

    `landed` is classified messages with outcome landed (see
    `envelope.classify_messages`), carrying `lsn`, `table_field`, `key_value`
    and the shifted image. Records are ordered per (table_name, key) by
    (lsn, timestamp, partition, offset); a row that returns to an earlier value
    after a change is kept, and records without a key are always kept.
    """
    img = image_digest(F.col("image"))
    # A record without a key is always kept: it gets a key of its own, so it is
    # the first (and only) record of that key, in the same single pass.
    own_key = F.concat_ws("\u0000", F.lit(""), "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    keyed = (landed.withColumn("_img", img)
             .withColumn("_key", F.coalesce(F.col("key_value"), own_key))
             .withColumn("_ord_ts", F.unix_micros("timestamp"))
             .select("topic", "partition", "offset", "table_field", "key_value", "lsn", "_img", "_key", "_ord_ts"))
    n = with_neighbor(keyed, ["table_field", "_key"], ["lsn", "_ord_ts", "partition", "offset"], F.col("_img"), "_prev")
    kept = n.where(F.col("_prev").isNull() | ~F.col("_prev.v").eqNullSafe(F.col("_img")))
    return kept.select("topic", "partition", "offset", F.col("table_field").alias("table_name"), "key_value", "lsn")
