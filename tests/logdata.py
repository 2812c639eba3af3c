"""A made-up change log for tests: versions, copies, deletes, a hot key and arrival out of order."""

from __future__ import annotations

import datetime as dt
import json
import random

from orderlake.schemas import CHANGE_LOG_SCHEMA

BASE_MS = 1_767_225_600_000  # 2026-01-01 00:00:00 UTC


def _message(table, op, key_field, key, after, lsn, ts_ms):
    payload = {"before": {key_field: key} if op == "d" else None, "after": after,
               "source": {"db": "data_lake", "schema": "public", "table": table, "lsn": lsn, "ts_ms": ts_ms},
               "op": op, "ts_ms": ts_ms + 5}
    return json.dumps({"payload": payload})


def build_log(seed: int = 3, products: int = 6, hot_versions: int = 300):
    """Rows of a Kafka-shaped log and the list of logical messages behind them.

    Each message dict has table, op, key, after, lsn, ts_ms, topic, partition,
    offset, timestamp (ms). Copies repeat a message with a later offset.
    """
    rnd = random.Random(seed)
    msgs = []
    lsn = 1000
    t = BASE_MS

    def emit(table, key_field, op, key, after):
        nonlocal lsn, t
        lsn += rnd.randint(1, 50) * 1000
        t += rnd.randint(1, 3_600_000)
        msgs.append({"table": table, "key_field": key_field, "op": op, "key": key, "after": after,
                     "lsn": lsn, "ts_ms": t})

    for i in range(products):
        key = f"P{i}"
        price = 1000 + i
        emit("bronze_product_raw", "product_id", "r", key, {"product_id": key, "date": "2026-01-01", "base_price": str(price)})
        for _ in range(rnd.randint(0, 4)):
            if rnd.random() < 0.4:
                price = price  # same image again: a replay
            else:
                price = rnd.choice([price + 10, price - 10, 1000])
            emit("bronze_product_raw", "product_id", "u", key, {"product_id": key, "date": "2026-01-01", "base_price": str(price)})
        if i % 3 == 2:
            emit("bronze_product_raw", "product_id", "d", key, None)
            if i % 2 == 0:
                emit("bronze_product_raw", "product_id", "c", key, {"product_id": key, "date": "2026-02-01", "base_price": "5"})
    hot_price = 100
    for j in range(hot_versions):
        hot_price = rnd.choice([hot_price, hot_price + 1, 100])
        emit("bronze_product_raw", "product_id", "u" if j else "c", "PHOT",
             {"product_id": "PHOT", "date": "2026-01-02 18:00:00", "base_price": str(hot_price)})
    for i in range(8):
        key = f"O{i}"
        emit("bronze_orders_raw", "order_id", "c", key, {"order_id": key, "date": "2026-01-03", "total_amount": "10"})
        if i % 2:
            emit("bronze_orders_raw", "order_id", "u", key, {"order_id": key, "date": "2026-01-03", "total_amount": "11"})
        if i % 4 == 3:
            emit("bronze_orders_raw", "order_id", "d", key, None)

    # Arrival: partition by key hash, offsets per partition in a shuffled order, some copies later.
    arrivals = []
    for m in msgs:
        arrivals.append(m)
        if rnd.random() < 0.15:
            arrivals.append(dict(m, copy=True))
    rnd.shuffle(arrivals)
    offsets = {0: 0, 1: 0, 2: 0}
    rows, out = [], []
    for n, m in enumerate(arrivals):
        part = sum(map(ord, m["key"])) % 3
        offsets[part] += rnd.randint(1, 3)
        ts = BASE_MS + n * 600_000
        m = dict(m, topic=f"data_lake.public.{m['table']}", partition=part, offset=offsets[part], timestamp=ts)
        out.append(m)
        value = _message(m["table"], m["op"], m["key_field"], m["key"], m["after"], m["lsn"], m["ts_ms"])
        rows.append((json.dumps({m["key_field"]: m["key"]}).encode(), value.encode(), m["topic"], part,
                     m["offset"], dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc), 0))
    return rows, out


def log_frame(spark, rows):
    return spark.createDataFrame(rows, CHANGE_LOG_SCHEMA)


def versions(messages):
    """(table, lsn) → the last-appended copy."""
    best = {}
    for m in messages:
        k = (m["table"], m["lsn"])
        if k not in best or (m["timestamp"], m["partition"], m["offset"]) > (
                best[k]["timestamp"], best[k]["partition"], best[k]["offset"]):
            best[k] = m
    return sorted(best.values(), key=lambda m: m["lsn"])
