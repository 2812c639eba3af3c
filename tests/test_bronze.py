"""Bronze tables: pricing, audit stamps and hashes, DDL with enforced lengths, purchase split."""

from __future__ import annotations

import uuid

import pytest
from orderlake.functions.text import largest_discount


def test_largest_discount_is_exact(spark):
    values = [0, 4, 5, -1, -5, -7, 2**53 + 1, 2**63 - 1, -(2**62)]
    got = spark.createDataFrame([(v,) for v in values], "v long").select("v", largest_discount("v")).collect()
    assert [tuple(r) for r in got] == [(v, v // 5) for v in values]
