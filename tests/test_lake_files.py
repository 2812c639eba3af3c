"""One lake for live and backfilled records: swaps of files, merges and repairs. All messages are made up."""

from __future__ import annotations

import base64
import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest
from orderlake.sources.lake_files import Lake
from orderlake.plans import stream_jobs
from orderlake.streaming.erasure import erase_customers

PLACE = ["topic", "partition", "offset"]


def contents(lake):
    return lake.read(entities=["customer", "product", "shipping", "payments", "orders", "rejects"]).collect()


def test_erasing_rewrites_only_files_with_deleted_customers(spark):
    place = "data_lake.public.bronze_{}_raw"
    # Made-up customers A and B; B's data also lies in broken messages.
    def line(topic, offset, entity, record):
        return place.format(topic), 0, offset, record, entity, dt.date(2026, 1, 1)

    def reject(key, value):
        return {"reason": "bad_date", "key_base64": base64.b64encode(key).decode(), "value_base64": base64.b64encode(value).decode()}

    row = json.dumps({"payload": {"after": {"customer_id": "B"}}}).encode()
    runs = {"one": [line("customer", 1, "customer", {"customer_id": "A"}), line("orders", 1, "orders", {"customer_id": "B"})],
            "two": [line("customer", 2, "customer", {"customer_id": "B"}), line("customer", 3, "customer", {"customer_id": "A"}),
                    line("customer", 4, "rejects", reject(b'{"customer_id": "B"}', b"{broken")), line("customer", 5, "rejects", reject(b"", row)),
                    line("customer", 6, "rejects", reject(b"", row + b" more")), line("orders", 7, "rejects", reject(b"", row))]}
    lake = Lake(spark, tempfile.mkdtemp(prefix="erase-"))
    for name, rows in runs.items():
        schema = "topic string, partition int, offset long, record map<string,string>, entity string, ingest_date date"
        lake.write(spark.createDataFrame(rows, schema).coalesce(1), name)
        lake.commit(name, [name])
    untouched = {r["path"] for r in lake.files().collect() if "/two/" not in r["path"]}
    deleted = spark.createDataFrame([("B",), ("gone",)], "key_value string")
    for _ in range(2):
        erase_customers(lake, deleted)
        assert sorted((r["entity"], r["offset"]) for r in lake.read().collect()) == [
            ("customer", 1), ("customer", 3), ("orders", 1), ("rejects", 6), ("rejects", 7)]
        files = {r["path"] for r in lake.files().collect()}
        assert untouched <= files
        assert len(list(Path(lake.root, "commits").glob("erase-*"))) == 1
