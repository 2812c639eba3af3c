"""Table → capture messages → landed lake → typed read gives the table back."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from orderlake.operators.capture import snapshot_to_changes, to_change_messages
from orderlake.operators.envelope import classify_messages, lake_rows
from orderlake.schemas import ORDERS, bronze_schema
from orderlake.sources.lake import read_typed_lake
from orderlake.sources.lake_files import Lake


def test_orders_round_trip_through_the_lake(spark):
    t = dt.datetime(2026, 1, 15, 10, 30, 0, 123456)
    # Made-up order rows, including text that is not an integer and a null amount.
    rows = [("I", False, "shop_app", "bronze_topic.orders", t, dt.date(2026, 1, 15), "h1",
             "O1", "2026-01-15", "C1", "S1", "X1", "P1", "2", "100", "200", "40", "160"),
            ("U", True, "shop_app", "bronze_topic.orders", t, dt.date(2026, 1, 16), None,
             "O2", "2026-01-15 18:00:00", "C2", None, "X2", "P2", "x", "007", "1,000", None, "-5")]
    table = spark.createDataFrame(rows, bronze_schema(ORDERS))
    msgs = to_change_messages(snapshot_to_changes(table, "orders").withColumn("phase", F.lit(0)), "orders")
    lake = tempfile.mkdtemp(prefix="round-trip-") + "/lake"
    files = Lake(spark, lake)
    files.write(lake_rows(classify_messages(msgs, ingest_date=F.lit("2026-01-20").cast("date"))), "made-up")
    files.commit("made-up", ["made-up"])
    got = {r.order_id: r for r in read_typed_lake(spark, lake, "orders").collect()}
    assert set(got) == {"O1", "O2"}
    a, b = got["O1"], got["O2"]
    assert (a.op, a.db, a.schema, a.table_name, a._ingest_date) == ("r", "data_lake", "public", "bronze_orders_raw",
                                                                    dt.date(2026, 1, 20))
    assert (a._op_type, a._is_deleted, a._source_system, a._topic_name, a._row_hash) == (
        "I", False, "shop_app", "bronze_topic.orders", "h1")
    assert a._ingestion_time == t and a._load_date == dt.date(2026, 1, 15)
    assert (a.date, a.quantity, a.item_price, a.subtotal, a.discount, a.total_amount) == (
        dt.date(2026, 1, 15), 2, 100, 200, 40, 160)
    assert b.date == dt.date(2026, 1, 16) and b._is_deleted and b._row_hash is None and b.shipping_id is None
    assert (b.quantity, b.item_price, b.subtotal, b.discount, b.total_amount) == (None, 7, None, None, -5)
