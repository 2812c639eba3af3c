"""Distributed exact ranks and nearest-rank percentiles against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from orderlake.operators.ranking import global_row_number, top_k_per_group


def test_global_row_number(spark):
    rnd = random.Random(1)
    rows = [(f"k{i}", rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r.k: r.rank for r in global_row_number(df, [F.col("v").desc(), F.col("k").asc()], partitions=7).collect()}
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_top_k_per_group(spark):
    rows = [("a", i, f"x{i}") for i in range(50)] + [("b", 1, "y")]
    got = top_k_per_group(spark.createDataFrame(rows, "g string, v int, k string"), ["g"],
                          [F.col("v").desc(), F.col("k")], 3).collect()
    assert sorted((r.g, r.rank, r.v) for r in got) == [("a", 1, 49), ("a", 2, 48), ("a", 3, 47), ("b", 1, 1)]
