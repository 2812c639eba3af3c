"""Landing the change log as a JSON lake: the continuous job and the one-day backfill.

One JSON line per message, by entity and ingest date: `{"topic", "partition",
"offset", "record": {...}}`. `record` is the lake record (lineage fields, then
the row image); the Kafka coordinates beside it let a record be traced to its
message and ordered. Rejected messages land as entity `rejects` with their
reason and raw value.

Each micro-batch is one commit of the lake (see `sources.lake_files`), named
after the stream's checkpoint and the batch, so a batch that is run again
neither loses nor repeats rows. A backfill lands in the same lake. What it
lands replaces the same messages wherever they lay before, so readers see each message once.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.config import IngestConfig
from orderlake.functions.dates import BUSINESS_OFFSET_HOURS
from orderlake.operators.envelope import classify_messages, lake_rows, tap_rows
from orderlake.schemas import ENTITIES, LAKE_TOPICS
from orderlake.sources.lake_files import REJECTS, Lake
from orderlake.sources.tables import path_status
from orderlake.sources.change_log import after_positions, log_end_positions, positions_from_instant

_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def validate_day(day: str) -> dt.date:
    """A zero-padded YYYY-MM-DD calendar date, or ValueError before anything is read."""
    if not isinstance(day, str) or not _DAY.match(day):
        raise ValueError(f"day must be zero-padded YYYY-MM-DD, got {day!r}")
    return dt.date.fromisoformat(day)


def validate_hour(hour: int) -> int:
    if not isinstance(hour, int) or isinstance(hour, bool) or not 0 <= hour <= 23:
        raise ValueError(f"hour must be an integer 0..23, got {hour!r}")
    return hour


def start_positions_latest(spark: SparkSession, log_snapshot: DataFrame, checkpoint: str) -> DataFrame:
    """Where a `latest` start begins: the log end seen at the first start, kept beside the checkpoint.

    Recomputing the end at each restart would skip what arrived while the job
    was down, so the positions are written once and read back afterwards.
    """
    path = f"{checkpoint.rstrip('/')}/start_positions"
    if path_status(spark, f"{path}/_SUCCESS") is None:
        log_end_positions(log_snapshot).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def start_ingest_stream(log_stream: DataFrame, lake_path: str, checkpoint: str, ingest_date: str | None = None,
                        trigger: dict | None = None, start_positions: DataFrame | None = None,
                        query_name: str | None = None, offset_hours: int = BUSINESS_OFFSET_HOURS,
                        lake_topics: tuple[str, ...] = LAKE_TOPICS,
                        accept_bare_envelopes: bool = False) -> StreamingQuery:
    """Start the continuous landing job.

    `log_stream` is the five topics as one stream (Kafka or a file stream).
    `ingest_date` (YYYY-MM-DD) is stamped on every record; without it each
    micro-batch stamps its own business date. `trigger` defaults to a commit
    every 5 seconds; pass `{"availableNow": True}` to drain a backlog and stop.
    `start_positions` (topic, partition, end_offset) keeps only later offsets.
    """
    if ingest_date is not None:
        validate_day(ingest_date)
    stream = log_stream
    if start_positions is not None:
        starts = start_positions.withColumnRenamed("end_offset", "_start")
        stream = (stream.join(F.broadcast(starts), ["topic", "partition"], "left")
                  .where(F.col("_start").isNull() | (F.col("offset") > F.col("_start"))).drop("_start"))
    day = F.lit(ingest_date).cast("date") if ingest_date else None
    rows = lake_rows(classify_messages(stream, ingest_date=day, offset_hours=offset_hours, lake_topics=lake_topics,
                                       accept_bare_envelopes=accept_bare_envelopes))

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream_id = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
        lake, name = Lake(spark, lake_path), f"live-{stream_id}-{batch_id:012d}"
        if not lake.has(name):
            lake.write(batch, name)
            lake.commit(name, [name])

    writer = (rows.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "5 seconds"})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_from_config(log_stream: DataFrame, lake_path: str, checkpoint: str, config: IngestConfig,
                      log_snapshot: DataFrame | None = None, positioned: bool = False) -> StreamingQuery:
    """Start the continuous landing job with validated parameters (normal mode).

    A Kafka stream chooses its start itself: open it with `starting=config.starting` and pass `positioned`. For a log
    of files pass `log_snapshot`, a bounded read of the same files: a `latest` start skips what it holds at the first
    start, and a restart goes on where the job stopped. Without either, a `latest` start would land the whole log, so it raises.
    """
    if config.mode != "normal":
        raise ValueError("a backfill is a bounded batch run: use backfill_from_config")
    if config.starting == "latest" and log_snapshot is None and not positioned:
        raise ValueError("a latest start needs log_snapshot, or a stream that is positioned already")
    starts = None
    if log_snapshot is not None and config.starting == "latest":
        starts = start_positions_latest(log_stream.sparkSession, log_snapshot, checkpoint)
    return start_ingest_stream(log_stream.where(F.col("topic").isin(list(config.topics))), lake_path, checkpoint,
                               config.ingest_date, config.trigger, starts,
                               offset_hours=config.offset_hours, lake_topics=config.topics,
                               accept_bare_envelopes=config.accept_bare_envelopes)


def backfill_from_config(log: DataFrame, lake_path: str, config: IngestConfig) -> None:
    """Run the one-day backfill described by a validated config."""
    if config.mode != "backfill":
        raise ValueError("the config is not a backfill")
    backfill_day(log.where(F.col("topic").isin(list(config.topics))), lake_path, config.backfill_day,
                 config.backfill_hour, config.offset_hours, config.topics, config.accept_bare_envelopes)


def start_console_tap(log_stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Optional second query printing every kept record before routing, unknown tables included."""
    return (tap_rows(classify_messages(log_stream)).writeStream.format("console")
            .option("truncate", "false").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def read_lake(spark: SparkSession, lake_path: str, entities: tuple[str, ...] = tuple(ENTITIES),
              days: Sequence[str] | None = None) -> DataFrame:
    """Landed records of a lake (rejects excluded by default); files of other entities and days aren't opened."""
    return Lake(spark, lake_path).read(entities=entities, days=days)


REJECT_RECORD = T.StructType([T.StructField("reason", T.StringType()), T.StructField("timestamp", T.StringType()),
                              T.StructField("value_base64", T.StringType())])


def read_rejects(spark: SparkSession, lake_path: str) -> DataFrame:
    """Rejected messages landed in a lake root, with the reason and the raw value (text when valid UTF-8)."""
    raw = F.unbase64(F.col("record.value_base64"))
    text = raw.cast("string")
    return (Lake(spark, lake_path).read(REJECT_RECORD, [REJECTS])
            .select("topic", "partition", "offset", "ingest_date", F.col("record.reason").alias("reason"),
                    F.to_timestamp(F.col("record.timestamp")).alias("timestamp"),
                    F.when(F.is_valid_utf8(text), text).alias("value_text"), raw.alias("value")))


def backfill_start_instant(day: str, hour: int = 0, offset_hours: int = BUSINESS_OFFSET_HOURS) -> dt.datetime:
    """UTC instant of `day hour:00` in the business zone."""
    d = validate_day(day)
    validate_hour(hour)
    return dt.datetime(d.year, d.month, d.day, hour) - dt.timedelta(hours=offset_hours)


def backfill_day(log: DataFrame, lake_path: str, day: str, hour: int = 0,
                 offset_hours: int = BUSINESS_OFFSET_HOURS, lake_topics: tuple[str, ...] = LAKE_TOPICS,
                 accept_bare_envelopes: bool = False) -> None:
    """Replay the log from `day hour:00` (business zone) and land that business day, idempotently.

    `log` is a bounded read of the five topics (for Kafka, from the start
    instant to the end offsets seen when the read is planned). Per topic
    partition the replay starts at the first message appended at or after the
    instant. Records whose shifted date is `day`, and records without a date,
    are written with ingest date `day`; rejects of the run land beside them.

    One commit replaces everything that an earlier backfill of the day landed, and takes the same messages out of
    the files of other runs. Only files whose offsets overlap with the backfill's are searched.
    """
    start = backfill_start_instant(day, hour, offset_hours)
    start_ms = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    instant: Column = F.timestamp_millis(F.lit(start_ms))
    replay = after_positions(log, positions_from_instant(log, instant))
    rows = lake_rows(classify_messages(replay, backfill_day=day, offset_hours=offset_hours, lake_topics=lake_topics,
                                       accept_bare_envelopes=accept_bare_envelopes))
    spark = log.sparkSession
    lake, name = Lake(spark, lake_path), f"backfill-{day}-{uuid.uuid4().hex[:12]}"
    lake.write(rows, name)
    landed = lake.written(name).where(F.col("entity") != REJECTS).select("topic", "partition", "offset")
    earlier = F.col("path").startswith(f"data/backfill-{day}-")
    valid = lake.files()
    rest = f"beside-{name}"  # what other runs landed stays theirs when the day is replaced again
    moved = lake.rewrite_without_messages(valid.where(~earlier & (F.col("entity") != REJECTS)), landed, rest)
    lake.commit(name, [name, rest], moved.unionByName(valid.where(earlier).select("path")))


def read_lake_day(spark: SparkSession, lake_path: str, day: str) -> DataFrame:
    return read_lake(spark, lake_path, days=[day])
