"""Approximate reports stay within their stated error of the exact answers (sf0.01 tables)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderlake.functions.dates import utc_day_of_timestamp
from orderlake.operators.events import change_events
from orderlake.plans import log_reports, source_reports
from orderlake.sources.tables import read_change_log


def _close(est, exact):
    return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= 0.05 * exact


def test_approx_daily_active_customers(spark, sf001):
    exact = {r.business_date: (r.orders, r.customers) for r in source_reports.daily_active_customers(spark, sf001).collect()}
    approx = {r.business_date: (r.orders, r.approx_customers)
              for r in source_reports.approx_daily_active_customers(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for d, (orders, customers) in exact.items():
        assert approx[d][0] == orders and _close(approx[d][1], customers)


def test_approx_distinct_keys_per_topic(spark, sf001):
    ev = change_events(read_change_log(spark, sf001))
    exact = {(r[0], r[1]): (r[2], r[3]) for r in ev.groupBy("topic", utc_day_of_timestamp("timestamp"))
             .agg(F.countDistinct("lsn"), F.countDistinct("key_value")).collect()}
    got = {(r.topic, r.day): (r.versions, r.approx_keys)
           for r in log_reports.approx_distinct_keys_per_topic(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (versions, keys) in exact.items():
        assert got[k][0] == versions and _close(got[k][1], keys)


def _rank_ok(values, v, p):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(p * n))
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    tol = max(1, 0.01 * n)
    return lo - tol <= target <= hi + tol


def test_approx_order_total_quantiles(spark, sf001):
    totals = {}
    for r in source_reports.enrich_orders(spark, sf001).where("total_amount is not null").collect():
        totals.setdefault(r.category, []).append(r.total_amount)
    got = source_reports.approx_order_total_quantiles(spark, sf001).collect()
    assert {r.category for r in got} == set(totals)
    for r in got:
        assert r.orders == len(totals[r.category])
        for v, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            assert _rank_ok(totals[r.category], v, p)
