"""Forecast and payment model checked on held-out data."""

from __future__ import annotations

import datetime as dt
import math
import random

from orderlake.operators.anomaly import forecast_daily_gmv, gmv_anomaly_flags
from orderlake.operators.prediction import holdout_auc, predict_payment_completion


def _series(days, start=dt.date(2026, 1, 1)):
    """A made-up daily GMV series: linear trend plus a weekend lift."""
    out = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        out.append((d, int(1_000_000 + 5_000 * i + (300_000 if d.weekday() >= 5 else 0))))
    return out


def test_forecast_beats_flat_on_held_out_days(spark):
    hist = _series(84)
    future = dict(_series(98)[84:])
    df = spark.createDataFrame(hist, "business_date date, gmv bigint")
    fc = {r.business_date: r.forecast_gmv for r in forecast_daily_gmv(df, 14).collect()}
    assert sorted(fc) == sorted(future)
    mape = sum(abs(fc[d] - future[d]) / future[d] for d in future) / len(future)
    flat = sum(abs(hist[-1][1] - future[d]) / future[d] for d in future) / len(future)
    assert mape < 0.02 and mape < flat


def test_anomaly_flags(spark):
    rows = _series(30)
    rows[20] = (rows[20][0], rows[20][1] * 5)
    flags = {r.business_date: r.flagged for r in gmv_anomaly_flags(
        spark.createDataFrame(rows, "business_date date, gmv bigint")).collect()}
    assert len(flags) == 23 and flags[rows[20][0]] and sum(flags.values()) == 1


def test_payment_model_learns_a_signal(spark):
    # Made-up payments whose outcome depends on the method.
    rnd = random.Random(4)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(1500):
        method = rnd.choice(["COD", "QRIS", "TRANSFER", "EWALLET"])
        p = 0.9 if method in ("QRIS", "EWALLET") else 0.2
        age_days = rnd.uniform(0, 30)
        status = "PAID" if rnd.random() < p else "PENDING"
        t = base - dt.timedelta(days=age_days)
        rows.append((f"PAY{i}", f"O{i}", status, t, method, "Books", math.log1p(1000.0), math.log1p(2000.0),
                     1.0, 0.1, float(t.hour), float(t.isoweekday() % 7 + 1), 1.0))
    schema = ("payment_id string, order_id string, payment_status string, _ingestion_time timestamp_ntz, "
              "payment_method string, category string, log_amount double, log_total double, quantity double, "
              "discount_rate double, hour double, weekday double, order_payments double")
    feats = spark.createDataFrame(rows, schema)
    assert holdout_auc(feats) > 0.75
    scored = predict_payment_completion(feats).collect()
    assert {r.payment_id for r in scored} == {r[0] for r in rows if r[2] == "PENDING"}
    assert all(0.0 <= r.p_paid <= 1.0 for r in scored)
