"""Jobs over the source tables and the change log agree with independent DuckDB SQL."""

from __future__ import annotations

import pytest

from orderlake.plans import log_reports, quality_jobs, source_reports, stream_jobs
from orderlake.plans.reference_sql import reference_sql
from tests.conftest import assert_same_rows

JOBS = {
    "enrich_orders": source_reports.enrich_orders,
    "order_lifecycle_status": source_reports.order_lifecycle_status,
    "order_funnel_daily": source_reports.order_funnel_daily,
    "payment_reconciliation": source_reports.payment_reconciliation,
    "sales_by_category": source_reports.sales_by_category,
    "sales_by_city": source_reports.sales_by_city,
    "sales_by_product": source_reports.sales_by_product,
    "sales_by_day_and_category": source_reports.sales_by_day_and_category,
    "customer_lifetime_value": source_reports.customer_lifetime_value,
    "daily_active_customers": source_reports.daily_active_customers,
    "discount_depth_by_category": source_reports.discount_depth_by_category,
    "top_products_per_category": source_reports.top_products_per_category,
    "top_customers_by_gmv": source_reports.top_customers_by_gmv,
    "cohort_retention": source_reports.cohort_retention,
    "rfm_segments": source_reports.rfm_segments,
    "gmv_anomaly_flags": quality_jobs.gmv_anomaly_flags,
    "payment_method_mix": source_reports.payment_method_mix,
    "route_matrix": source_reports.route_matrix,
    "pending_payment_aging": source_reports.pending_payment_aging,
    "sales_by_time_window": source_reports.sales_by_time_window,
    "verify_row_hashes": quality_jobs.verify_row_hashes,
    "check_order_quality": quality_jobs.check_order_quality,
    "column_profile": quality_jobs.column_profile,
    "partition_load": log_reports.partition_load,
    "change_volume_hourly": log_reports.change_volume_hourly,
    "ingestion_lag_stats": log_reports.ingestion_lag_stats,
    "duplicate_messages": log_reports.duplicate_messages,
    "reject_summary": log_reports.reject_summary,
    "gmv_by_business_day": log_reports.gmv_by_business_day,
    "hot_keys_top_k": log_reports.hot_keys_top_k,
    "product_price_history": log_reports.product_price_history,
    "delete_audit": log_reports.delete_audit,
    "courier_performance": log_reports.courier_performance,
    "payment_settlement_times": log_reports.payment_settlement_times,
    "backdated_orders": log_reports.backdated_orders,
    "running_gmv": stream_jobs.running_gmv,
}


def test_every_reference_query_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(name, spark, sf001, duck):
    df = JOBS[name](spark, sf001)
    expected = duck.sql(reference_sql()[name])
    assert list(df.columns) == list(expected.columns)
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)
