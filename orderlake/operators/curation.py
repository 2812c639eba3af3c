"""Trusted orders from the change log, and the others with what is wrong with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import business_date
from orderlake.functions.jsonvalue import variant_text
from orderlake.functions.text import integer_text, largest_discount
from orderlake.operators.events import last_version_per_key
from orderlake.schemas import CUSTOMER, ORDERS, PRODUCT, SHIPPING
from orderlake.session import checkpoint_root
from orderlake.streaming.buckets import BucketedTables

REFERENCES = (CUSTOMER, PRODUCT, SHIPPING)
TYPED = ("order_id string, business_date date, customer_id string, product_id string, shipping_id string, quantity long, "
         "item_price long, subtotal long, discount long, total_amount long")


def judged_orders(events: DataFrame) -> DataFrame:
    """Every current order, typed, with `reasons`, all faults in a fixed order, and `row`, its image as captured.

    `events` is the output of `events.change_events`. An order without faults has no reasons. Its customer, product and
    shipment must have been captured at some time; they may have been deleted later. Sums are checked
    only if all five numbers are integers.
    """
    def text(name: str) -> Column:
        return variant_text(F.try_element_at("after", F.lit(name)))

    checkpoint_root(events.sparkSession)
    parts = [e.name for e in REFERENCES]
    known = (events.where(F.col("entity").isin(parts) & (F.col("op") != "d")).select("entity", "key_value").distinct().checkpoint())
    last = last_version_per_key(events.where(F.col("entity") == ORDERS.name), "op", "after").where(F.col("op") != "d")
    numbers = ("quantity", "item_price", "subtotal", "discount", "total_amount")
    orders = last.select(F.col("key_value").alias("order_id"), business_date(text("date")).alias("business_date"),
                         *(text(e.key).alias(e.key) for e in REFERENCES), *(integer_text(text(c)).alias(c) for c in numbers),
                         F.to_json("after").alias("row"))
    for e in REFERENCES:
        ids = known.where(F.col("entity") == e.name).select(F.col("key_value").alias(e.key), F.lit(True).alias(f"_{e.name}"))
        orders = orders.join(ids, e.key, "left")
    q, p, s, d, t = map(F.col, numbers)
    whole = q.isNotNull() & p.isNotNull() & s.isNotNull() & d.isNotNull() & t.isNotNull()
    faults = {"bad_date": F.col("business_date").isNull(), "non_integer": ~whole, "bad_quantity": (q < 1) | (q > 5),
              "bad_subtotal": whole & ~F.coalesce(F.try_multiply(q, p) == s, F.lit(False)),
              "bad_discount": whole & ((d < 0) | (d > largest_discount(s))),
              "bad_total": whole & ~F.coalesce(F.try_subtract(s, d) == t, F.lit(False)),
              **{f"no_{e.name}": F.col(f"_{e.name}").isNull() for e in REFERENCES}}
    reasons = F.array_compact(F.array(*(F.when(found, F.lit(name)) for name, found in faults.items())))
    return orders.select("order_id", "business_date", *(e.key for e in REFERENCES), *numbers, reasons.alias("reasons"), "row")


def publish_orders(spark: SparkSession, judged: DataFrame, root: str) -> None:
    """Stores accepted orders as a typed table and the others apart, both made valid by one commit.

    Until then, and if the run fails, readers see both tables as they were.
    """
    checkpoint_root(spark)
    judged = judged.checkpoint()
    tables = BucketedTables(spark, root, 16)
    run = 0 if tables.last_batch is None else tables.last_batch + 1
    accepted = F.size("reasons") == 0
    tables.replace("accepted", judged.where(accepted).drop("reasons", "row"), ["order_id"], run, range(16))
    tables.replace("quarantined", judged.where(~accepted), ["order_id"], run, range(16))
    tables.commit(run)


def read_accepted_orders(spark: SparkSession, root: str) -> DataFrame:
    return BucketedTables(spark, root).read("accepted", TYPED)


def read_quarantined_orders(spark: SparkSession, root: str) -> DataFrame:
    return BucketedTables(spark, root).read("quarantined", f"{TYPED}, reasons array<string>, row string")
