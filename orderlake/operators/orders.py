"""Current source rows and the enriched order fact.

The bronze tables have no key and may repeat rows, so each is first reduced to
its current row per id. Orders are then typed (integers from text, business
date from the date text) and joined to the current customer, product, shipment
and a per-order payment summary. Payments join on their own `order_id`; the
order's `payment_id` matches nothing and is never used to join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import business_date
from orderlake.functions.jsonvalue import variant_text
from orderlake.functions.text import integer_text
from orderlake.operators.sequence import as_of
from orderlake.schemas import ENTITIES, ORDERS

ORDER_FACT_COLUMNS = ("order_id", "date", "customer_id", "shipping_id", "product_id", "quantity", "item_price",
                      "subtotal", "discount", "total_amount", "_ingestion_time")

PAID = "PAID"
DELIVERED = "DELIVERED"
IN_TRANSIT = "IN_TRANSIT"


def current_rows(df: DataFrame, entity: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per non-null id, the row with the latest `_ingestion_time`, then greatest `_row_hash`.

    Nulls in either rank last. Only `columns` (default: all) are returned, and
    they also break full ties, so the returned values are deterministic while
    the scan reads just the id, the two ordering columns and `columns`.
    `max_by` aggregates partially before the shuffle, so many copies of one id
    are reduced on the map side.
    """
    key = ENTITIES[entity].key
    cols = list(dict.fromkeys([key, *(columns or df.columns)]))
    rest = [c for c in cols if c not in ("_ingestion_time", "_row_hash")]
    order = F.struct("_ingestion_time", "_row_hash", *rest)
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(F.struct(*cols), order).alias("r"))
            .select("r.*"))


def typed_orders(orders_current: DataFrame) -> DataFrame:
    """Current orders with integer amounts (null unless plain decimal text) and `business_date`."""
    cols = [F.col(c) for c in orders_current.columns if c not in ORDERS.integer_columns]
    ints = [integer_text(c).alias(c) for c in ORDERS.integer_columns]
    return orders_current.select(*cols, *ints, business_date("date").alias("business_date"))


def payment_summary(payments_current: DataFrame) -> DataFrame:
    """Per `order_id`: payments, paid flag, paid payments and their summed integer amount."""
    is_paid = F.coalesce(F.col("payment_status") == PAID, F.lit(False))
    return (payments_current.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.max(is_paid).alias("paid"),
                 F.count(F.when(is_paid, 1)).alias("paid_payments"),
                 F.sum(F.when(is_paid, integer_text("amount"))).alias("paid_amount")))


def enriched_orders(orders: DataFrame, customers: DataFrame | None = None, products: DataFrame | None = None,
                    shipping: DataFrame | None = None, payments: DataFrame | None = None) -> DataFrame:
    """One row per current order with its customer, product, shipment and payment facts.

    Inputs are the raw bronze tables; each is reduced to current rows here.
    Pass only the dimensions a report needs: a dimension left out is neither
    read nor joined, and its columns are null. All joins are left equi-joins
    on ids, so adaptive execution picks broadcast or shuffle joins from
    measured sizes and splits skewed keys.
    """
    out = typed_orders(current_rows(orders, "orders", ORDER_FACT_COLUMNS))
    dims = [
        (customers, "customer", "customer_id", ["city", "full_name"]),
        (products, "product", "product_id", ["product_name", "category", "brand"]),
        (shipping, "shipping", "shipping_id", ["courier", "shipping_status"]),
    ]
    for table, entity, key, cols in dims:
        if table is None:
            out = out.select("*", *[F.lit(None).cast("string").alias(c) for c in cols])
        else:
            out = out.join(current_rows(table, entity, [key, *cols]), key, "left")
    if payments is None:
        out = out.select("*", F.lit(None).cast("bigint").alias("payments"), F.lit(None).cast("boolean").alias("paid"),
                         F.lit(None).cast("bigint").alias("paid_payments"), F.lit(None).cast("bigint").alias("paid_amount"))
    else:
        cols = ["payment_id", "order_id", "payment_status", "amount"]
        out = out.join(payment_summary(current_rows(payments, "payments", cols)), "order_id", "left")
    return out.select(
        "order_id", "business_date", "customer_id", "city", "full_name", "product_id", "product_name",
        "category", "brand", "shipping_id", "courier", "shipping_status",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("paid", F.lit(False)).alias("paid"),
        F.coalesce("paid_payments", F.lit(0)).cast("bigint").alias("paid_payments"),
        "paid_amount", "quantity", "item_price", "subtotal", "discount", "total_amount",
        "_ingestion_time")


ENRICHED_COLUMNS = ("order_id", "business_date", "customer_id", "city", "product_id", "product_name",
                    "category", "brand", "shipping_id", "courier", "shipping_status", "payments", "paid",
                    "quantity", "item_price", "discount", "total_amount")


def lifecycle_stage(shipping_status: Column, paid: Column) -> Column:
    """NEW, PAID, SHIPPED or COMPLETED; first match wins, so delivered-but-unpaid is COMPLETED."""
    return (F.when(shipping_status == DELIVERED, F.lit("COMPLETED"))
            .when(shipping_status == IN_TRANSIT, F.lit("SHIPPED"))
            .when(F.coalesce(paid, F.lit(False)), F.lit("PAID"))
            .otherwise(F.lit("NEW")))


def order_lifecycle_status(enriched: DataFrame) -> DataFrame:
    return enriched.select("order_id", lifecycle_stage(F.col("shipping_status"), F.col("paid")).alias("status"))


def order_funnel_daily(enriched: DataFrame) -> DataFrame:
    """Per business day (null days together): orders, and how many were paid, shipped, completed."""
    st = F.col("shipping_status")
    return enriched.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("paid"), 1)).alias("paid"),
        F.count(F.when(st.isin(IN_TRANSIT, DELIVERED), 1)).alias("shipped"),
        F.count(F.when(st == DELIVERED, 1)).alias("completed"))


def payment_reconciliation(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        "order_id", "payments", "paid_payments", "paid_amount", "total_amount",
        (F.col("paid_amount") - F.col("total_amount")).alias("difference"))


def enriched_orders_as_of(events: DataFrame) -> DataFrame:
    """Each order of the change log with the customer and product facts that held when it was placed.

    `events` is the output of `events.change_events`. An order is placed with its first creation or snapshot; orders
    deleted later stay in. Its customer's city and its product's name, category and price come from the last version
    committed before it, and are null if there was none or it was a delete. Later changes never alter a row.
    """
    def text(name: str) -> Column:
        return variant_text(F.try_element_at("after", F.lit(name))).alias(name)

    placed = (events.where((F.col("entity") == ORDERS.name) & F.col("op").isin("c", "r"))
              .select(F.col("key_value").alias("order_id"), "lsn", "ts_ms", text("customer_id"), text("product_id"), text("total_amount"))
              .groupBy("order_id").agg(F.min_by(F.struct("lsn", "ts_ms", "customer_id", "product_id", "total_amount"), "lsn").alias("o"))
              .select("order_id", "o.*"))

    def history(entity: str, key: str) -> DataFrame:
        return events.where(F.col("entity") == entity).select(F.col("key_value").alias(key), "lsn", "after")

    facts = F.struct(text("product_name"), text("category"), text("base_price"))
    rows = as_of(placed, history("customer", "customer_id"), "customer_id", "lsn", text("city"), "city")
    rows = as_of(rows, history("product", "product_id"), "product_id", "lsn", facts, "product")
    return rows.select("order_id", "lsn", F.timestamp_millis("ts_ms").alias("ordered_at"), "customer_id", "city", "product_id",
                       "product.product_name", "product.category", integer_text(F.col("product.base_price")).alias("base_price"),
                       integer_text("total_amount").alias("total_amount"))
