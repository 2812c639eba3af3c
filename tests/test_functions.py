"""Column expressions: integer text, business dates, row hashes, strict JSON parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.functions import business_date, integer_text, with_parsed_object


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


INTEGERS = [("123", 123), ("-5", -5), ("007", 7), ("0", 0), ("+5", None), (" 5", None), ("5 ", None),
            ("1,000", None), ("12.5", None), ("", None), ("5\n", None), ("99999999999999999999", None),
            ("abc", None), (None, None), ("--1", None)]


def test_integer_text(spark):
    assert _one(spark, integer_text, [v for v, _ in INTEGERS]) == [e for _, e in INTEGERS]


DATES = [
    ("2026-01-15", dt.date(2026, 1, 15)),
    ("2026-01-15T16:59:59", dt.date(2026, 1, 15)),
    ("2026-01-15 17:00:00", dt.date(2026, 1, 16)),
    ("2026-01-15T20:00:00+07:00", dt.date(2026, 1, 16)),
    ("2026-01-15T10:00:00.123456Z", dt.date(2026, 1, 15)),
    ("2026-01-15T17", dt.date(2026, 1, 16)),
    ("2026-01-15 16:59", dt.date(2026, 1, 15)),
    ("2026-12-31T23:00:00-05:00", dt.date(2027, 1, 1)),
    ("15/01/2026", None), ("2026-1-5", None), ("2026-02-30", None), ("yesterday", None),
    ("2026-01-15T23:59:60", None), ("2026-01-15 24:00:00", None), ("", None), ("2026-01-15\n", None),
    ("2026-01-15T10:00:00.1234567", None), ("0000-01-01", None), (None, None),
]


def test_business_date(spark):
    assert _one(spark, business_date, [v for v, _ in DATES]) == [e for _, e in DATES]


# Made-up message values for the tests, several deliberately corrupted.
PARSE = [
    (b'{"a":1}', True), (b'  {"a":1}\n', True), (b'{\n "a": 1\n}', True), (b'{"a":1} trailing', False),
    (b'{"a":1}{"b":2}', False), (b'{"a":1},{"b":2}', False), (b'[1]', False), (b'"x"', False), (b'{bad', False),
    (b'\xff\xfe{}', False), (None, False), (b'{"a":1,"a":2}', False), (b'{"a":"\\u0000"}', True),
    (b'{"a":1},"\\u0000"', False), (b'', False), (b'null', False),
]


def test_strict_single_object_parse(spark):
    df = spark.createDataFrame([(v,) for v, _ in PARSE], "value binary")
    got = [r[0] for r in with_parsed_object(df).select(F.col("msg").isNotNull()).collect()]
    assert got == [ok for _, ok in PARSE]


def test_variant_integer_accepts_only_json_integers(spark):
    from orderlake.functions.jsonvalue import variant_integer
    texts = ['{"a": 17}', '{"a": "17"}', '{"a": 1.5}', '{"a": -3}', '{"a": null}', '{"b": 1}', '{"a": 12345678901234}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(variant_integer(F.parse_json("t"), "$.a")).collect()]
    assert got == [17, None, None, -3, None, None, 12345678901234]
