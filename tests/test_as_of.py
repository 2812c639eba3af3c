"""Looking up what held at a log position, and how hot keys are split, against plain Python."""

from __future__ import annotations

import random
from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from orderlake.functions.jsonvalue import variant_text
from orderlake.operators.events import change_events
from orderlake.plans import log_reports
from orderlake.sources.tables import read_change_log


def test_orders_keep_the_facts_of_their_time(spark, sf001):
    def text(name):
        return variant_text(F.try_element_at("after", F.lit(name))).alias(name)

    events = change_events(read_change_log(spark, sf001)).select(
        "entity", "op", "key_value", "lsn", *map(text, ("customer_id", "product_id", "city", "product_name", "category", "total_amount")))
    orders, history = {}, {}
    for e in events.collect():
        if e["entity"] == "orders" and e["op"] in "cr" and (e["key_value"] not in orders or e["lsn"] < orders[e["key_value"]]["lsn"]):
            orders[e["key_value"]] = e
        history.setdefault((e["entity"], e["key_value"]), {})[e["lsn"]] = e
    timelines = {k: sorted(v) for k, v in history.items()}

    def held(entity, key, lsn):
        at = bisect_left(timelines.get((entity, key), []), lsn)
        return history[entity, key][timelines[entity, key][at - 1]] if at else None

    got = log_reports.enrich_orders_as_of(spark, sf001).collect()
    assert len(got) == len(orders) > 100
    for r in got:
        o = orders[r["order_id"]]
        customer, product = held("customer", o["customer_id"], o["lsn"]), held("product", o["product_id"], o["lsn"])
        assert (r["lsn"], r["customer_id"], r["product_id"]) == (o["lsn"], o["customer_id"], o["product_id"])
        assert r["city"] == (customer and customer["city"])
        assert (r["product_name"], r["category"]) == ((product["product_name"], product["category"]) if product else (None, None))
