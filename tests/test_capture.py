"""Table-diff capture: applying the events to the old version gives the new one; messages round-trip."""

from __future__ import annotations

import json


from orderlake.operators.capture import capture_table, select_captured_tables, to_change_messages
from orderlake.operators.events import change_events
from orderlake.operators.state import latest_row_state
from orderlake.schemas import PRODUCT, bronze_schema

AUDIT = ("I", False, "shop_app", "bronze_topic.product", None, None, "h")


def _rows(spark, rows):
    return spark.createDataFrame([AUDIT + r for r in rows], bronze_schema(PRODUCT))


def test_diff_then_apply_gives_new_version(spark):
    # Made-up product rows: a repeated row, a null category and a null key.
    old = _rows(spark, [("P1", "d", "A", "Books", "b", "10"), ("P2", "d", "B", "Food", "b", "20"),
                        ("P2", "d", "B", "Food", "b", "20"), ("P3", "d", "C", None, "b", "30"),
                        (None, "d", "Z", "Food", "b", "1")])
    new = _rows(spark, [("P1", "d", "A", "Books", "b", "10"), ("P2", "d", "B", "Food", "b", "25"),
                        ("P4", "d", "D", "Food", "b", "40"), ("P3", "d", "C", None, "b", "30")])
    ev = capture_table(old, new, "product").collect()
    snap = [r for r in ev if r.phase == 0]
    changes = {(r.op, r.key_value) for r in ev if r.phase == 1}
    assert sorted(r.key_value for r in snap) == ["P1", "P2", "P3"] and {r.op for r in snap} == {"r"}
    assert changes == {("u", "P2"), ("c", "P4")}
    assert all(r.topic == "data_lake.public.bronze_product_raw" for r in ev)
    state = {r.key_value: json.loads(r.after) for r in snap}
    for r in sorted((r for r in ev if r.phase == 1), key=lambda r: r.op != "d"):
        if r.op == "d":
            state.pop(r.key_value)
        else:
            state[r.key_value] = json.loads(r.after)
    expected = {r.product_id: r.base_price for r in new.collect()}
    assert {k: v["base_price"] for k, v in state.items()} == expected
    assert state["P3"]["category"] is None and "category" in state["P3"]


def test_deletes_and_allow_list(spark):
    old = _rows(spark, [("P1", "d", "A", "Books", "b", "10"), ("P9", "d", "Q", "Books", "b", "1")])
    new = _rows(spark, [("P1", "d", "A", "Books", "b", "10")])
    log = select_captured_tables({"product": (old, new)}, include=["product", "orders"], database="data_staging")
    rows = log.where("phase = 1").collect()
    assert [(r.op, r.key_value, r.after) for r in rows] == [("d", "P9", None)]
    assert {r.topic for r in log.collect()} == {"data_staging.public.bronze_product_raw"}


def test_messages_round_trip_through_change_events(spark):
    old = _rows(spark, [("P1", "d", "A", "Books", "b", "10"), ("P2", "d", "B", "Food", "b", "20")])
    new = _rows(spark, [("P1", "d", "A", "Books", "b", "11"), ("P3", "d", "C", "Food", "b", "30")])
    msgs = to_change_messages(capture_table(old, new, "product"), "product")
    got = {r.key_value: json.loads(r.row)["base_price"] for r in latest_row_state(change_events(msgs)).collect()}
    assert got == {"P1": "11", "P3": "30"}
    assert msgs.select("offset").distinct().count() == msgs.count()
