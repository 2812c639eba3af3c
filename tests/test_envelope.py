"""Classification of change messages: every edge case of the ingest checks, and the plan shape."""

from __future__ import annotations

import copy
import json

import pytest
from pyspark.sql import functions as F

from orderlake.operators.envelope import classify_messages, lake_rows
from orderlake.schemas import CHANGE_LOG_SCHEMA

# A made-up capture message for the tests, shortened to two row fields.
BASE = {"payload": {"op": "c",
                    "source": {"db": "data_lake", "schema": "public", "table": "bronze_orders_raw"},
                    "after": {"order_id": "O1", "date": "2026-01-15"}}}


def _with(path, value=None, delete=False):
    m = copy.deepcopy(BASE)
    node = m
    for k in path[:-1]:
        node = node[k]
    if delete:
        del node[path[-1]]
    else:
        node[path[-1]] = value
    return json.dumps(m)


# (case, value text, normal outcome, shifted date or None, backfill outcome)
CASES = [
    (1, json.dumps(BASE), "landed", "2026-01-15", "landed"),
    (2, _with(["payload", "op"], "u"), "landed", "2026-01-15", "landed"),
    (3, _with(["payload", "op"], "r"), "landed", "2026-01-15", "landed"),
    (4, json.dumps({"payload": {"op": "d", "source": BASE["payload"]["source"], "after": None}}),
     "filtered_not_upsert", None, "filtered_not_upsert"),
    (5, _with(["payload", "op"], "t"), "filtered_not_upsert", None, "filtered_not_upsert"),
    (6, _with(["payload", "after"], {}), "filtered_not_upsert", None, "filtered_not_upsert"),
    (7, '{"payload":null}', "filtered_no_payload", None, "filtered_no_payload"),
    (8, json.dumps(BASE["payload"]), "filtered_no_payload", None, "filtered_no_payload"),
    (9, "{bad", "rejected_malformed_json", None, "rejected_malformed_json"),
    (10, "[1]", "rejected_malformed_json", None, "rejected_malformed_json"),
    (11, _with(["payload", "after", "date"], "2026-01-15T16:59:59"), "landed", "2026-01-15", "landed"),
    (12, _with(["payload", "after", "date"], "2026-01-15 17:00:00"), "landed", "2026-01-16", "filtered_other_day"),
    (13, _with(["payload", "after", "date"], "2026-01-15T20:00:00+07:00"), "landed", "2026-01-16",
     "filtered_other_day"),
    (14, _with(["payload", "after", "date"], None), "rejected_bad_date", None, "rejected_bad_date"),
    (15, _with(["payload", "after", "date"], "15/01/2026"), "rejected_bad_date", None, "rejected_bad_date"),
    (16, _with(["payload", "after", "date"], "2026-1-5"), "rejected_bad_date", None, "rejected_bad_date"),
    (17, _with(["payload", "after", "date"], "2026-02-30"), "rejected_bad_date", None, "rejected_bad_date"),
    (18, _with(["payload", "after", "date"], delete=True), "landed", None, "landed"),
    (19, _with(["payload", "source"], delete=True), "rejected_no_source", None, "rejected_no_source"),
    (20, _with(["payload", "source", "table"], "other"), "unrouted", None, "unrouted"),
    (21, _with(["payload", "after", "table_name"], "x"), "landed", "2026-01-15", "landed"),
    (22, json.dumps({"payload": {**BASE["payload"], "after": {
        "order_id": "O1", "date": "2026-01-15", "note": None, "_is_deleted": True, "_load_date": 20468,
        "_ingestion_time": 1768471200000000}}}), "landed", "2026-01-15", "landed"),
    (23, json.dumps(BASE) + " trailing", "rejected_malformed_json", None, "rejected_malformed_json"),
    (24, _with(["payload"], {}), "filtered_no_payload", None, "filtered_no_payload"),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(None, v.encode("utf-8"), "data_lake.public.bronze_orders_raw", 0, n, None, 0) for n, v, *_ in CASES]
    rows.append((None, b"\xff\xfe{}", "data_lake.public.bronze_orders_raw", 0, 100, None, 0))
    rows.append((None, json.dumps(BASE).encode(), "data_staging.public.bronze_orders_raw", 0, 101, None, 0))
    return spark.createDataFrame(rows, CHANGE_LOG_SCHEMA).withColumn("timestamp", F.current_timestamp())


def _by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_normal_mode_outcomes_and_dates(log):
    got = _by_offset(classify_messages(log, ingest_date=F.lit("2026-01-15").cast("date")))
    for n, _, outcome, day, _ in CASES:
        r = got[n]
        assert r["outcome"] == outcome, n
        if outcome == "landed":
            rec = json.loads(json.dumps({k: json.loads(v.toJson()) if hasattr(v, "toJson") else v
                                         for k, v in r["record"].items()}))
            assert rec.get("date") == day, n
            assert rec["_ingest_date"] == "2026-01-15"
            assert r["entity"] == "orders"
    assert got[100]["outcome"] == "rejected_malformed_json"
    assert got[101]["outcome"] == "other_topic"


def test_backfill_mode_outcomes(log):
    got = _by_offset(classify_messages(log, backfill_day="2026-01-15"))
    for n, _, _, _, backfill in CASES:
        assert got[n]["outcome"] == backfill, n


def test_record_shape(spark, log):
    rows = lake_rows(classify_messages(log, ingest_date=F.lit("2026-01-15").cast("date")))
    recs = {r["offset"]: (r["entity"], json.loads(r["j"])) for r in rows.select(
        "offset", "entity", F.to_json("record").alias("j")).collect()}
    assert recs[1] == ("orders", {"op": "c", "db": "data_lake", "schema": "public", "table_name": "bronze_orders_raw",
                                  "_ingest_date": "2026-01-15", "order_id": "O1", "date": "2026-01-15"})
    assert recs[21][1]["table_name"] == "x"
    assert recs[22][1] == {"op": "c", "db": "data_lake", "schema": "public", "table_name": "bronze_orders_raw",
                           "_ingest_date": "2026-01-15", "order_id": "O1", "date": "2026-01-15", "note": None,
                           "_is_deleted": True, "_load_date": 20468, "_ingestion_time": 1768471200000000}
    assert recs[18][1].get("date", "absent") == "absent"
    assert recs[9][0] == "rejects" and recs[9][1]["reason"] == "malformed_json"
    assert recs[14][1]["reason"] == "bad_date" and recs[19][1]["reason"] == "no_source"
    assert 20 not in recs and 5 not in recs


def test_only_the_columns_asked_for_are_computed(log):
    classified = classify_messages(log)
    plan = lake_rows(classified)._jdf.queryExecution().optimizedPlan().toString()
    assert "map_concat" in plan and "payload.source.lsn" not in plan and "payload.source.ts_ms" not in plan
    # Records are only made for messages that pass the filter, which stands below them.
    assert plan.index("map_concat") < plan.index("Filter (")
    counted = classified.groupBy("outcome").count()._jdf.queryExecution().optimizedPlan().toString()
    assert "map_concat" not in counted and "transform_values" not in counted


def test_plan_parses_once_without_python_or_shuffle(log):
    plan = lake_rows(classify_messages(log))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson(") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "Exchange" not in plan


def test_bare_envelopes_only_on_request(spark, log):
    got = _by_offset(classify_messages(log, ingest_date=F.lit("2026-01-15").cast("date"), accept_bare_envelopes=True))
    assert got[8]["outcome"] == "landed"
    assert got[7]["outcome"] == "filtered_no_payload" and got[1]["outcome"] == "landed"
    assert _by_offset(classify_messages(log))[8]["outcome"] == "filtered_no_payload"
