"""Streaming jobs: several micro-batches, restart from the checkpoint, reruns, equality with batch forms."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake.operators.envelope import classify_messages
from orderlake.operators.state import latest_row_state
from orderlake.schemas import CHANGE_LOG_SCHEMA
from orderlake.streaming import current_state as cs
from orderlake.streaming import ingest, running
from tests.logdata import build_log, log_frame

DRAIN = {"availableNow": True}


@pytest.fixture(scope="module")
def made_up(spark):
    rows, _ = build_log(seed=11)
    return log_frame(spark, rows)


def _write_files(log, folder, parts, seed=1):
    """Split the log into `parts` Parquet files in random order (so versions arrive out of lsn order)."""
    log.withColumn("_f", F.pmod(F.xxhash64("offset", "partition", F.lit(seed)), F.lit(parts))) \
        .repartition(parts, "_f").drop("_f").write.mode("append").parquet(folder)


def test_backfill_rerun_is_idempotent_and_bounded(spark, made_up):
    lake = tempfile.mkdtemp(prefix="backfill-") + "/lake"
    ingest.backfill_day(made_up, lake, "2026-01-03")
    first = sorted(ingest.read_lake_day(spark, lake, "2026-01-03").collect())
    ingest.backfill_day(made_up, lake, "2026-01-03")
    ingest.backfill_day(made_up, lake, "2026-01-02")
    again = sorted(ingest.read_lake_day(spark, lake, "2026-01-03").collect())
    assert first == again and first
    start = ingest.backfill_start_instant("2026-01-03")
    firsts = {(r.topic, r.partition): r.o for r in made_up.where(F.col("timestamp") >= F.lit(start))
              .groupBy("topic", "partition").agg(F.min("offset").alias("o")).collect()}
    for r in first:
        rec = json.loads(r["record"])
        assert rec.get("date", "2026-01-03") == "2026-01-03" and rec["_ingest_date"] == "2026-01-03"
        assert r["offset"] >= firsts[(r["topic"], r["partition"])]
    expected = (classify_messages(made_up, backfill_day="2026-01-03").join(
        made_up.where(F.col("timestamp") >= F.lit(start)).groupBy("topic", "partition")
        .agg(F.min("offset").alias("o")), ["topic", "partition"]).where("offset >= o and outcome = 'landed'"))
    assert len(first) == expected.count()
    with pytest.raises(ValueError):
        ingest.backfill_day(made_up, lake, "2026-1-3")
    with pytest.raises(ValueError):
        ingest.backfill_day(made_up, lake, "2026-01-03", hour=24)


def _order(key, lsn, day, total="10", op="c"):
    """A made-up order message: committed and appended on a day of January 2026."""
    at = dt.datetime(2026, 1, day, 12, tzinfo=dt.timezone.utc)
    payload = {"op": op, "after": {"order_id": key, "quantity": "2", "total_amount": total, "date": "2026-01-03"},
               "source": {"table": "bronze_orders_raw", "lsn": lsn, "ts_ms": int(dt.datetime(
                   2026, 1, 1, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)}}
    return None, json.dumps({"payload": payload}).encode(), "data_lake.public.bronze_orders_raw", 0, lsn * 100 + day, at, 0


def _files(spark, folder, *parts):
    """One log file per part, read in this order."""
    for part in parts:
        spark.createDataFrame(list(part), CHANGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_small_batch_writes_only_its_own_buckets(spark):
    root = tempfile.mkdtemp(prefix="buckets-")
    merge = cs.KeyedMerge(root, {"gmv": running.RUNNING_GMV}, buckets=8)
    merge(spark.createDataFrame([_order(f"o{i}", i, 1) for i in range(60)], CHANGE_LOG_SCHEMA), 0)
    merge(spark.createDataFrame([_order("o7", 100, 2, "15")], CHANGE_LOG_SCHEMA), 1)
    merge(spark.createDataFrame([_order("o8", 101, 2, op="c")], CHANGE_LOG_SCHEMA), 1)  # the batch is done already
    assert len(list(Path(root, "rows", f"{0:012d}").glob("bucket=*"))) == 8
    assert len(list(Path(root, "rows", f"{1:012d}").glob("bucket=*"))) == 1
    got = cs.read_totals(spark, root, "gmv", running.RUNNING_GMV).collect()
    assert [(r.orders, r.gmv) for r in got] == [(60, 605)]


def test_tap_shows_kept_records_of_unknown_tables(spark, made_up):
    from orderlake.operators.envelope import tap_rows
    odd = spark.createDataFrame([(None, b'{"payload": {"op": "c", "after": {"x": 1}, "source": {"table": "other"}}}',
                                  "data_lake.public.bronze_orders_raw", 0, 1, None, 0)], made_up.schema)
    rows = tap_rows(classify_messages(odd.unionByName(made_up.limit(5)))).collect()
    assert any(json.loads(r.record).get("table_name") == "other" for r in rows)


def test_rejects_read_back_with_reason_and_raw_value(spark):
    from orderlake.schemas import CHANGE_LOG_SCHEMA
    # Made-up damaged messages.
    rows = [(None, b"{bad", "data_lake.public.bronze_orders_raw", 0, 1, None, 0),
            (None, b"\xff\xfe{}", "data_lake.public.bronze_orders_raw", 0, 2, None, 0),
            (None, b'{"payload": {"op": "c", "after": {"order_id": "O1"}}}', "data_lake.public.bronze_orders_raw",
             0, 3, None, 0)]
    log = spark.createDataFrame(rows, CHANGE_LOG_SCHEMA).withColumn("timestamp", F.current_timestamp())
    lake = tempfile.mkdtemp(prefix="rejects-") + "/lake"
    ingest.backfill_day(log, lake, "2020-01-01")
    got = {r.offset: r for r in ingest.read_rejects(spark, lake).collect()}
    assert got[1].reason == "malformed_json" and got[1].value_text == "{bad"
    assert got[2].value == bytearray(b"\xff\xfe{}") and got[2].value_text is None
    assert got[3].reason == "no_source"
