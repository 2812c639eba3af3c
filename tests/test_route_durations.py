"""Durations per route against a plain walk over the stored log."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.functions.jsonvalue import variant_text
from orderlake.operators.events import change_events
from orderlake.plans import log_reports
from orderlake.sources.tables import read_change_log


def test_durations_equal_a_plain_walk(spark, sf001):
    fields = [variant_text(F.try_element_at("after", F.lit(c))).alias(c) for c in ("courier", "pick_up", "delivery", "shipping_status")]
    events = change_events(read_change_log(spark, sf001)).where("entity = 'shipping' and op <> 'd'").select("key_value", "lsn", "ts_ms", *fields)
    last, reached = {}, defaultdict(dict)
    for e in sorted(events.collect(), key=lambda e: e["lsn"]):
        last[e["key_value"]] = (e["courier"], e["pick_up"], e["delivery"])
        reached[e["key_value"]].setdefault(e["shipping_status"], e["ts_ms"])
    want = defaultdict(lambda: (0, [], []))
    for key, route in last.items():
        n, transit, delivery = want[route]
        at = reached[key]
        for hours, a, b in ((transit, "CREATED", "IN_TRANSIT"), (delivery, "IN_TRANSIT", "DELIVERED")):
            if a in at and b in at:
                hours.append((at[b] - at[a]) / 3_600_000)
        want[route] = n + 1, transit, delivery
    rows = log_reports.shipment_route_durations(spark, sf001).collect()
    assert len(rows) == len(want) > 20
    for r in rows:
        n, *steps = want[tuple(r[:3])]
        assert r["shipments"] == n
        for hours, count, mean, median in zip(steps, (r[4], r[7]), (r[5], r[8]), (r[6], r[9]), strict=True):
            assert count == len(hours)
            if hours:
                assert mean == pytest.approx(sum(hours) / count) and median == sorted(hours)[math.ceil(count / 2) - 1]
            else:
                assert mean is None and median is None
