"""Stream jobs over the stored log agree with plain batch computations."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.functions.text import integer_text
from orderlake.operators.orders import current_rows
from orderlake.plans import log_reports, stream_jobs
from orderlake.sources.tables import read_bronze
from tests.conftest import assert_same_rows


def test_transitions(spark, sf001):
    assert_same_rows(stream_jobs.order_state_transitions_stream(spark, sf001).collect(), log_reports.order_state_transitions(spark, sf001).collect())


def test_sales_by_city(spark, sf001):
    v = F.parse_json("row")
    orders = log_reports.latest_row_state(spark, sf001).where("table_name = 'bronze_orders_raw'").select(
        F.variant_get(v, "$.customer_id", "string").alias("customer_id"), integer_text(F.variant_get(v, "$.total_amount", "string")).alias("t"))
    cities = current_rows(read_bronze(spark, sf001, "customer"), "customer", ["customer_id", "city"])
    want = orders.join(cities.select("customer_id", "city"), "customer_id", "left").groupBy("city").agg(F.count("*"), F.sum("t"))
    assert_same_rows(stream_jobs.running_sales_by_city_stream(spark, sf001).collect(), want.collect())


def test_enriched_records(spark, sf001):
    got = stream_jobs.enrich_orders_stream(spark, sf001, "2026-04-01")
    landed = stream_jobs.ingest_stream(spark, sf001, "2026-04-01").where("entity = 'orders'")
    v = F.parse_json("record")
    want = landed.select("topic", "partition", "offset", *(F.variant_get(v, f"$.{c}", "string").alias(c) for c in ("order_id", "customer_id", "product_id", "shipping_id")))
    for entity, key, column in (("customer", "customer_id", "city"), ("product", "product_id", "category"), ("shipping", "shipping_id", "courier")):
        want = want.join(current_rows(read_bronze(spark, sf001, entity), entity, [key, column]).select(key, column), key, "left")
    columns = ["topic", "partition", "offset", "order_id", "city", "category", "courier"]
    assert_same_rows(got.select(*columns).collect(), want.select(*columns).collect())
