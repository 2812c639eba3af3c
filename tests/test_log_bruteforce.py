"""The message checks and row state on the real sf0.01 log, against a plain-Python walk of every message."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from orderlake.plans import log_reports, quality_jobs

TABLES = {"bronze_customer_raw": "customer_id", "bronze_product_raw": "product_id",
          "bronze_shipping_raw": "shipping_id", "bronze_payments_raw": "payment_id", "bronze_orders_raw": "order_id"}
TOPICS = {f"data_lake.public.{t}" for t in TABLES}
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?")


def real_date(text):
    if not isinstance(text, str) or not DATE.fullmatch(text):
        return False
    try:
        dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return False
    rest = re.sub(r"(Z|[+-][0-9]{2}:[0-9]{2})$", "", text[10:])
    zone = text[10 + len(rest):]
    parts = [int(x) for x in re.split(r"[:.]", rest[1:])[:3]] if rest else []
    limits = [23, 59, 59]
    if any(v > lim for v, lim in zip(parts, limits)):
        return False
    if len(zone) == 6 and int(zone[1:3]) * 60 + int(zone[4:6]) >= 24 * 60:
        return False
    return True


def parse(value):
    if value is None:
        return None
    try:
        j = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return j if isinstance(j, dict) else None


def outcome(topic, value):
    if topic not in TOPICS:
        return "other_topic"
    j = parse(value)
    if j is None:
        return "rejected_malformed_json"
    p = j.get("payload")
    if not isinstance(p, dict) or not p:
        return "filtered_no_payload"
    after = p.get("after")
    if p.get("op") not in ("c", "u", "r") or not isinstance(after, dict) or not after:
        return "filtered_not_upsert"
    if "date" in after and not real_date(after["date"]):
        return "rejected_bad_date"
    src = p.get("source")
    if not isinstance(src, dict):
        return "rejected_no_source"
    return "landed" if src.get("table") in TABLES else "unrouted"


@pytest.fixture(scope="module")
def log(sf001):
    return pd.read_parquet(f"{sf001}/change_log.parquet")


def test_reject_summary_matches_message_walk(spark, sf001, log):
    expected = Counter((t, outcome(t, v)) for t, v in zip(log.topic, log.value))
    got = {(r.topic, r.outcome): r.messages for r in log_reports.reject_summary(spark, sf001).collect()}
    assert got == dict(expected)
    assert sum(got.values()) == len(log)


def test_latest_row_state_matches_message_walk(spark, sf001, log):
    best = {}
    for r in log.itertuples():
        if r.topic not in TOPICS:
            continue
        j = parse(r.value)
        p = j.get("payload") if j else None
        if not isinstance(p, dict) or p.get("op") not in ("c", "u", "r", "d"):
            continue
        src = p.get("source")
        table = src.get("table") if isinstance(src, dict) else None
        if table not in TABLES:
            continue
        img = p.get("after") if p["op"] != "d" else p.get("before")
        if not isinstance(img, dict) or (p["op"] != "d" and not img):
            continue
        key = img.get(TABLES[table])
        lsn = src.get("lsn")
        if key is None or not isinstance(lsn, int):
            continue
        order = (lsn, r.timestamp, r.partition, r.offset)
        k = (table, str(key))
        if k not in best or order > best[k][0]:
            best[k] = (order, p["op"], p.get("after"))
    expected = {k: (o[0], op, after) for k, (o, op, after) in best.items() if op != "d"}
    got = {(r.table_name, r.key_value): (r.lsn, r.op, json.loads(r.row))
           for r in log_reports.latest_row_state(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    diffs = [k for k in got if got[k] != expected[k]]
    assert not diffs, diffs[:3]


def _versions(log):
    """(table, lsn) → (order, key, op, after, timestamp) of the last-appended copy, from the message walk."""
    best = {}
    for r in log.itertuples():
        if r.topic not in TOPICS:
            continue
        j = parse(r.value)
        p = j.get("payload") if j else None
        if not isinstance(p, dict) or p.get("op") not in ("c", "u", "r", "d"):
            continue
        src = p.get("source")
        table = src.get("table") if isinstance(src, dict) else None
        if table not in TABLES:
            continue
        img = p.get("after") if p["op"] != "d" else p.get("before")
        if not isinstance(img, dict) or (p["op"] != "d" and not img):
            continue
        key, lsn = img.get(TABLES[table]), src.get("lsn")
        if key is None or not isinstance(lsn, int):
            continue
        order = (r.timestamp, r.partition, r.offset)
        if (table, lsn) not in best or order > best[(table, lsn)][0]:
            best[(table, lsn)] = (order, str(key), p["op"], p.get("after"), r.timestamp)
    return best


DECLARED = {
    "bronze_customer_raw": ["customer_id", "date", "full_name", "name_id", "place_of_birth", "date_of_birth", "gender",
                            "email", "phone", "address", "city", "postal_code", "registration"],
    "bronze_product_raw": ["product_id", "date", "product_name", "category", "brand", "base_price"],
    "bronze_shipping_raw": ["shipping_id", "date", "courier", "pick_up", "delivery", "shipping_status", "shipping_cost"],
    "bronze_payments_raw": ["payment_id", "date", "order_id", "payment_method", "payment_status", "amount"],
    "bronze_orders_raw": ["order_id", "date", "customer_id", "shipping_id", "payment_id", "product_id", "quantity",
                          "item_price", "subtotal", "discount", "total_amount"],
}
AUDIT = ["_op_type", "_is_deleted", "_source_system", "_topic_name", "_ingestion_time", "_load_date", "_row_hash"]


def test_schema_drift_matches_message_walk(spark, sf001, log):
    agg = {}
    for (table, _), (_, _, op, after, ts) in _versions(log).items():
        if op == "d":
            continue
        declared = set(AUDIT + DECLARED[table])
        for field, kind in [(f, "extra") for f in after if f not in declared] + \
                           [(f, "missing") for f in declared if f not in after]:
            n, lo, hi = agg.get((table, field, kind), (0, ts, ts))
            agg[(table, field, kind)] = (n + 1, min(lo, ts), max(hi, ts))
    got = {(r.table_name, r.field, r.kind): r.messages for r in log_reports.schema_drift(spark, sf001).collect()}
    assert got == {k: v[0] for k, v in agg.items()}
    assert ("bronze_orders_raw", "voucher_code", "extra") in got


def test_reconcile_matches_walk_and_source(spark, sf001, log):
    last = {}
    for (table, lsn), (_, key, op, after, _) in _versions(log).items():
        if (table, key) not in last or lsn > last[(table, key)][0]:
            last[(table, key)] = (lsn, op, after)
    expected = Counter()
    for table, cols in DECLARED.items():
        src = pd.read_parquet(f"{sf001}/{table}.parquet")
        src = src[src[cols[0]].notna()]
        src = src.sort_values(["_ingestion_time", "_row_hash"], na_position="first").drop_duplicates(cols[0], keep="last")
        source = {r[cols[0]]: tuple(None if pd.isna(r[c]) else r[c] for c in cols) for _, r in src.iterrows()}
        logged = {k: tuple(None if a.get(c) is None else (a[c] if isinstance(a[c], str) else json.dumps(a[c]))
                           for c in cols)
                  for (t, k), (_, op, a) in last.items() if t == table and op != "d"}
        for k in set(source) | set(logged):
            if k not in source:
                expected[(table, "only_in_log")] += 1
            elif k not in logged:
                expected[(table, "only_in_source")] += 1
            else:
                expected[(table, "equal" if source[k] == logged[k] else "different")] += 1
    got = {(r.table_name, r.status): r.keys for r in quality_jobs.reconcile_log_with_source(spark, sf001).collect()}
    assert got == dict(expected)
