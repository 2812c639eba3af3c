"""Reports over the current rows of the five source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import customers as cust
from orderlake.operators import orders as ords
from orderlake.operators import payments as pay
from orderlake.operators import recommendation, sales
from orderlake.operators.orders import ENRICHED_COLUMNS, current_rows
from orderlake.sources.tables import read_bronze


ALL_DIMENSIONS = ("customer", "product", "shipping", "payments")


def _enriched(spark: SparkSession, root: str, dims: tuple[str, ...] = ALL_DIMENSIONS) -> DataFrame:
    """Current orders joined to only the dimensions in `dims`."""
    tables = {d: read_bronze(spark, root, d) if d in dims else None for d in ALL_DIMENSIONS}
    return ords.enriched_orders(read_bronze(spark, root, "orders"), tables["customer"], tables["product"],
                                tables["shipping"], tables["payments"])


def enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every current order with its customer, product, shipment and payment facts."""
    return _enriched(spark, root).select(*ENRICHED_COLUMNS)


def order_lifecycle_status(spark: SparkSession, root: str) -> DataFrame:
    """Current lifecycle stage (NEW, PAID, SHIPPED, COMPLETED) of every current order."""
    return ords.order_lifecycle_status(_enriched(spark, root, ("shipping", "payments")))


def order_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per business day: orders, and how many reached payment, shipping and completion."""
    return ords.order_funnel_daily(_enriched(spark, root, ("shipping", "payments")))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per current order: its payments and the paid amount against the order total."""
    return ords.payment_reconciliation(_enriched(spark, root, ("payments",)))


def sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and GMV per product."""
    return sales.sales_by_product(_enriched(spark, root, ("product",)))


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and GMV per product category."""
    return sales.sales_by(_enriched(spark, root, ("product",)), ["category"])


def sales_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and GMV per customer city."""
    return sales.sales_by(_enriched(spark, root, ("customer",)), ["city"])


def sales_by_day_and_category(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and GMV per business day and product category."""
    return sales.sales_by(_enriched(spark, root, ("product",)), ["business_date", "category"])


def sales_by_time_window(spark: SparkSession, root: str, size: str = "1 hour",
                         slide: str | None = None) -> DataFrame:
    """Orders, units and GMV per tumbling (or sliding) window of order insert time."""
    return sales.sales_by_time_window(_enriched(spark, root, ()), size, slide)


def top_products_per_category(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k best-selling products by GMV within each category."""
    return sales.top_products_per_category(_enriched(spark, root, ("product",)), k)


def discount_depth_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean discount rate per category and orders at or over the 20% cap."""
    return sales.discount_depth_by_category(_enriched(spark, root, ("product",)))


def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of order totals per category."""
    return sales.approx_order_total_quantiles(_enriched(spark, root, ("product",)))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, GMV, average order value, first and last order day, distinct products."""
    return cust.customer_lifetime_value(_enriched(spark, root, ()))


def top_customers_by_gmv(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k customers with the highest GMV."""
    customers = current_rows(read_bronze(spark, root, "customer"), "customer", ["customer_id", "full_name"])
    return cust.top_customers_by_gmv(cust.customer_lifetime_value(_enriched(spark, root, ())), customers, k)


def rfm_segments(spark: SparkSession, root: str, reference_date: str = "2026-04-01") -> DataFrame:
    """Recency, frequency and monetary scores of 1 to 5 for every ordering customer."""
    return cust.rfm_segments(cust.customer_lifetime_value(_enriched(spark, root, ())), reference_date)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-order month who order again in each later month."""
    return cust.cohort_retention(_enriched(spark, root, ()))


def daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ordering customers and orders per business day."""
    return cust.daily_active_customers(_enriched(spark, root, ()))


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct ordering customers per business day."""
    return cust.approx_daily_active_customers(_enriched(spark, root, ()))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payments and amounts per business day, method and status."""
    cols = ["payment_id", "date", "payment_method", "payment_status", "amount"]
    return pay.payment_method_mix(current_rows(read_bronze(spark, root, "payments"), "payments", cols))


def pending_payment_aging(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Payments still pending at the end of the data, by method and age bucket."""
    cols = ["payment_id", "payment_method", "payment_status", "amount", "_ingestion_time"]
    return pay.pending_payment_aging(current_rows(read_bronze(spark, root, "payments"), "payments", cols), as_of)


def route_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Shipments and shipping cost per pick-up and delivery city pair."""
    cols = ["shipping_id", "pick_up", "delivery", "shipping_cost"]
    return pay.route_matrix(current_rows(read_bronze(spark, root, "shipping"), "shipping", cols))


def _orders_and_products(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    products = current_rows(read_bronze(spark, root, "product"), "product", ["product_id", "category"])
    return recommendation.known_orders(read_bronze(spark, root, "orders"), read_bronze(spark, root, "customer"), products), products


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten new products for every customer who has ordered, learned from all customers' orders."""
    orders, products = _orders_and_products(spark, root)
    return recommendation.recommended_products(orders.select("customer_id", "product_id"), products)


def recommendation_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often the recommendations hold each customer's latest order, learned without it, beside random products."""
    return recommendation.hit_rates(*_orders_and_products(spark, root))
