"""Entity registry and fixed schemas of the order lake.

Every source ("bronze") table starts with the same seven audit columns and then
its business columns, all held as text. The business column order is also the
order in which the row hash is computed, so it must not change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Audit columns, first in every bronze table.
AUDIT_COLUMNS = (
    "_op_type",
    "_is_deleted",
    "_source_system",
    "_topic_name",
    "_ingestion_time",
    "_load_date",
    "_row_hash",
)

AUDIT_TYPES = {
    "_op_type": T.StringType(),
    "_is_deleted": T.BooleanType(),
    "_source_system": T.StringType(),
    "_topic_name": T.StringType(),
    "_ingestion_time": T.TimestampNTZType(),
    "_load_date": T.DateType(),
    "_row_hash": T.StringType(),
}


@dataclass(frozen=True)
class Entity:
    """One captured source table: its lake folder name, table, key and columns."""

    name: str
    table: str
    key: str
    business_columns: tuple[str, ...]
    integer_columns: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = ("date",)
    timestamp_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return AUDIT_COLUMNS + self.business_columns

    @property
    def topic_name(self) -> str:
        """Value of the `_topic_name` audit column for rows of this entity."""
        return f"bronze_topic.{self.name}"


# The five captured tables. Business columns are in table order (the hash order).
CUSTOMER = Entity(
    "customer",
    "bronze_customer_raw",
    "customer_id",
    ("customer_id", "date", "full_name", "name_id", "place_of_birth", "date_of_birth",
     "gender", "email", "phone", "address", "city", "postal_code", "registration"),
    date_columns=("date", "date_of_birth"),
    timestamp_columns=("registration",),
)
PRODUCT = Entity(
    "product",
    "bronze_product_raw",
    "product_id",
    ("product_id", "date", "product_name", "category", "brand", "base_price"),
    integer_columns=("base_price",),
)
SHIPPING = Entity(
    "shipping",
    "bronze_shipping_raw",
    "shipping_id",
    ("shipping_id", "date", "courier", "pick_up", "delivery", "shipping_status", "shipping_cost"),
    integer_columns=("shipping_cost",),
)
PAYMENTS = Entity(
    "payments",
    "bronze_payments_raw",
    "payment_id",
    ("payment_id", "date", "order_id", "payment_method", "payment_status", "amount"),
    integer_columns=("amount",),
)
ORDERS = Entity(
    "orders",
    "bronze_orders_raw",
    "order_id",
    ("order_id", "date", "customer_id", "shipping_id", "payment_id", "product_id",
     "quantity", "item_price", "subtotal", "discount", "total_amount"),
    integer_columns=("quantity", "item_price", "subtotal", "discount", "total_amount"),
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (CUSTOMER, PRODUCT, SHIPPING, PAYMENTS, ORDERS)}
BY_TABLE: dict[str, Entity] = {e.table: e for e in ENTITIES.values()}

# Database and schema whose tables are captured, giving topics <db>.<schema>.<table>.
LAKE_DATABASE = "data_lake"
LAKE_SCHEMA = "public"


def topic_for(table: str, database: str = LAKE_DATABASE, schema: str = LAKE_SCHEMA) -> str:
    return f"{database}.{schema}.{table}"


LAKE_TOPICS: tuple[str, ...] = tuple(topic_for(e.table) for e in ENTITIES.values())

# The change log in the shape Spark's Kafka source returns.
CHANGE_LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def bronze_schema(entity: Entity) -> T.StructType:
    """Declared schema of a bronze table: typed audit columns, then text columns."""
    fields = [T.StructField(c, AUDIT_TYPES[c]) for c in AUDIT_COLUMNS]
    fields += [T.StructField(c, T.StringType()) for c in entity.business_columns]
    return T.StructType(fields)


# Lifecycle stages of an order, in their legal order.
STAGES = ("NEW", "PAID", "SHIPPED", "COMPLETED")
