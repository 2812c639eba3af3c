"""Trusted and quarantined orders against a plain check. All messages are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from orderlake.operators import curation
from orderlake.operators.events import change_events
from orderlake.schemas import CHANGE_LOG_SCHEMA

GOOD = {"date": "2026-01-03", "customer_id": "C", "product_id": "P", "shipping_id": "S", "quantity": "2", "item_price": "50",
        "subtotal": "100", "discount": "20", "total_amount": "80"}
CASES = {
    "good": ({}, []), "late": ({"date": "2026-01-03T18:00:00"}, []), "date": ({"date": "3 Jan"}, ["bad_date"]),
    "text": ({"quantity": "x", "customer_id": None}, ["non_integer", "no_customer"]), "many": ({"quantity": "6"}, ["bad_quantity", "bad_subtotal"]),
    "deep": ({"discount": "21", "total_amount": "79"}, ["bad_discount"]), "sum": ({"total_amount": "81", "product_id": "p"}, ["bad_total", "no_product"]),
    "huge": ({"quantity": "5", "item_price": str(2**63 - 1)}, ["bad_subtotal"]), "lost": ({"shipping_id": "gone", "date": None}, ["bad_date", "no_shipping"]),
}


def message(i, table, op, row):
    payload = {"op": op, "after": None if op == "d" else row, "before": row, "source": {"table": table, "lsn": i, "ts_ms": i}}
    return None, json.dumps({"payload": payload}).encode(), f"data_lake.public.{table}", 0, i, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), 0


@pytest.fixture(scope="module")
def judged(spark):
    rows = [("bronze_customer_raw", "c", {"customer_id": "C"}), ("bronze_customer_raw", "d", {"customer_id": "C"}),
            ("bronze_product_raw", "r", {"product_id": "P"}), ("bronze_shipping_raw", "u", {"shipping_id": "S"}),
            ("bronze_shipping_raw", "d", {"shipping_id": "gone"}), ("bronze_orders_raw", "c", GOOD | {"order_id": "deleted"}),
            ("bronze_orders_raw", "d", {"order_id": "deleted"}), ("bronze_orders_raw", "c", {"order_id": "good"})]
    rows += [("bronze_orders_raw", "u", GOOD | {"order_id": name} | change) for name, (change, _) in CASES.items()]
    log = [message(i, *r) for i, r in enumerate(rows, 1)]
    return curation.judged_orders(change_events(spark.createDataFrame(log, CHANGE_LOG_SCHEMA)))


def test_every_fault_is_named(judged):
    got = {r["order_id"]: r for r in judged.collect()}
    assert {o: r["reasons"] for o, r in got.items()} == {o: reasons for o, (_, reasons) in CASES.items()}
    assert got["late"]["business_date"] == dt.date(2026, 1, 4) and json.loads(got["text"]["row"])["quantity"] == "x"
