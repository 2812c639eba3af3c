"""Row state and history from the change log, against brute-force walks of a made-up log."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.operators import state
from orderlake.operators.envelope import LANDED, classify_messages
from orderlake.operators.events import change_events
from tests.conftest import assert_same_rows
from tests.logdata import build_log, log_frame, versions


@pytest.fixture(scope="module")
def made_up(spark):
    rows, messages = build_log()
    return log_frame(spark, rows), messages


def _by_key(vs):
    keyed = defaultdict(list)
    for v in vs:
        keyed[(v["table"], v["key"])].append(v)
    return keyed


def _ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)


def test_latest_row_state(made_up):
    log, messages = made_up
    expected = []
    for (table, key), vs in _by_key(versions(messages)).items():
        last = vs[-1]
        if last["op"] != "d":
            expected.append((table, key, last["lsn"], last["op"], last["after"]))
    got = [(r.table_name, r.key_value, r.lsn, r.op, json.loads(r.row))
           for r in state.latest_row_state(change_events(log)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_point_in_time_state(made_up):
    log, messages = made_up
    cut_ms = sorted(m["ts_ms"] for m in messages)[len(messages) // 2]
    instant = _ts(cut_ms).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]
    expected = []
    for (table, key), vs in _by_key([v for v in versions(messages) if v["ts_ms"] <= cut_ms]).items():
        if vs[-1]["op"] != "d":
            expected.append((table, key, vs[-1]["lsn"]))
    got = [(r.table_name, r.key_value, r.lsn) for r in state.point_in_time_state(change_events(log), instant).collect()]
    assert sorted(got) == sorted(expected)


def test_product_price_history_across_buckets(made_up):
    log, messages = made_up
    expected = []
    for (table, key), vs in _by_key(versions(messages)).items():
        if table != "bronze_product_raw":
            continue
        prev = None
        first = True
        for v in vs:
            if v["op"] == "d":
                continue
            price = v["after"]["base_price"]
            if first or price != prev:
                expected.append((key, v["lsn"], _ts(v["ts_ms"]), None if first else int(prev), int(price)))
            prev, first = price, False
    got = state.product_price_history(change_events(log)).collect()
    assert_same_rows(got, expected)
    assert sum(1 for r in expected if r[0] == "PHOT") > 20


def test_scd2_history(made_up):
    log, messages = made_up
    expected = []
    for (table, key), vs in _by_key(versions(messages)).items():
        open_ = None
        for v in vs:
            if v["op"] == "d":
                if open_:
                    expected.append(open_ + (_ts(v["ts_ms"]), False))
                open_ = None
                continue
            if open_ is not None and json.dumps(v["after"], sort_keys=True) == open_[-1]:
                continue
            if open_:
                expected.append(open_ + (_ts(v["ts_ms"]), False))
            open_ = (table, key, v["lsn"], _ts(v["ts_ms"]), json.dumps(v["after"], sort_keys=True))
        if open_:
            expected.append(open_ + (None, True))
    got = [(r.table_name, r.key_value, r.lsn, r.valid_from, json.dumps(json.loads(r.row), sort_keys=True),
            r.valid_to, r.is_current) for r in state.scd2_history(change_events(log)).collect()]
    assert_same_rows(got, expected)


def test_delete_audit(made_up):
    log, messages = made_up
    expected = []
    for (table, key), vs in _by_key(versions(messages)).items():
        for i, v in enumerate(vs):
            if v["op"] != "d":
                continue
            before = vs[:i]
            creates = [b for b in before if b["op"] in ("c", "r")]
            created = creates[0] if creates else None
            updated = any(b["op"] == "u" and (created is None or b["lsn"] > created["lsn"]) for b in before)
            expected.append((table, key, v["lsn"], _ts(v["ts_ms"]), _ts(created["ts_ms"]) if created else None, updated))
    got = state.delete_audit(change_events(log)).collect()
    assert_same_rows(got, expected)
    assert expected


def test_hot_keys_top_k(made_up):
    log, messages = made_up
    counts = defaultdict(int)
    for v in versions(messages):
        counts[(v["table"], v["key"])] += 1
    expected = []
    for table in {t for t, _ in counts}:
        ranked = sorted(((k, n) for (t, k), n in counts.items() if t == table), key=lambda x: (-x[1], x[0]))[:3]
        expected += [(table, i + 1, k, n) for i, (k, n) in enumerate(ranked)]
    assert_same_rows(state.hot_keys_top_k(change_events(log), 3).collect(), expected)


def test_dedupe_replayed_records(made_up):
    log, messages = made_up
    landed = classify_messages(log).where(F.col("outcome") == LANDED)
    expected = []
    keyed = defaultdict(list)
    for m in messages:
        if m["op"] != "d":
            keyed[(m["table"], m["key"])].append(m)
    for (table, key), ms in keyed.items():
        ms.sort(key=lambda m: (m["lsn"], m["timestamp"], m["partition"], m["offset"]))
        prev = None
        for m in ms:
            image = dict(m["after"])
            if image["date"].endswith("18:00:00"):
                image["date"] = "2026-01-03"
            img = json.dumps(image, sort_keys=True)
            if img != prev:
                expected.append((m["topic"], m["partition"], m["offset"], table, key, m["lsn"]))
            prev = img
    assert_same_rows(state.dedupe_replayed_records(landed).collect(), expected)
