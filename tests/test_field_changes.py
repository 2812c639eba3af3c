"""Field-by-field changes of row images against a plain walk. All messages are made up."""

from __future__ import annotations

import datetime as dt
import json

from orderlake.operators.events import change_events
from orderlake.operators.state import field_changes
from orderlake.schemas import AUDIT_COLUMNS, CHANGE_LOG_SCHEMA

IMAGES = [("P", "c", {"base_price": "5", "brand": None}), ("P", "u", {"base_price": 5, "extra": [1, {"b": 2, "a": 1}]}),
          ("P", "u", {"base_price": 5, "extra": [1, {"a": 1, "b": 2}], "_row_hash": "x"}), ("P", "u", {"base_price": "5 ", "brand": "Ü\n\"q"}),
          ("P", "d", None), ("P", "c", {"base_price": "7"}), ("P", "r", {"base_price": "7", "brand": None, "on": True}),
          ("Q", "c", {"brand": "a"}), ("Q", "u", {"brand": "A"})]


def test_changes_equal_a_plain_walk(spark):
    rows, last, want = [], {}, []
    for lsn, (key, op, after) in enumerate(IMAGES, 1):
        image = None if after is None else {"product_id": key} | after
        payload = {"op": op, "after": image, "before": {"product_id": key}, "source": {"table": "bronze_product_raw", "lsn": lsn, "ts_ms": lsn}}
        rows += [(None, json.dumps({"payload": payload}).encode(), "data_lake.public.bronze_product_raw", 0, lsn * 10 + i,
                  dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), 0) for i in range(1 + lsn % 2)]
        before, last[key] = last.get(key), image
        if before and image:
            for field in {*before, *image} - set(AUDIT_COLUMNS):
                if (old := before.get(field)) != (new := image.get(field)) or type(old) is not type(new):
                    want.append((key, lsn, field, old, new))
    rows.reverse()
    got = [(r["key_value"], r["lsn"], r["field"], r["old_value"], r["new_value"])
           for r in field_changes(change_events(spark.createDataFrame(rows, CHANGE_LOG_SCHEMA))).collect()]
    assert len(got) == len(want) == 7
    read = {(k, n, f): (old, new) for k, n, f, old, new in got}
    for key, lsn, field, old, new in want:
        for value, shown in zip((old, new), read[key, lsn, field], strict=True):
            assert shown == value if value is None or isinstance(value, str) else json.loads(shown) == value
