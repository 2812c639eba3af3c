"""Erasing the personal data of deleted customers from the landed lake."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.jsonvalue import with_parsed_object
from orderlake.schemas import CUSTOMER, ORDERS
from orderlake.session import checkpoint_root
from orderlake.sources.lake_files import REJECTS, Lake

_REJECT = T.StructType([T.StructField("value_base64", T.StringType()), T.StructField("key_base64", T.StringType())])
_CUSTOMER = T.StructType([T.StructField(CUSTOMER.key, T.StringType())])


def customer_messages(lake: Lake) -> DataFrame:
    """(topic, partition, offset, customer_id) of every landed or rejected message that holds a customer's data.

    A rejected message can name customers in its key and in its row. Orders hold no personal data, so their topic is left out.
    """
    place = ["topic", "partition", "offset"]
    landed = lake.read(_CUSTOMER, [CUSTOMER.name]).select(*place, f"record.{CUSTOMER.key}")
    rejected = lake.read(_REJECT, [REJECTS]).where(~F.col("topic").endswith(f".{ORDERS.table}")).select(
        *place, F.unbase64("record.key_base64").alias("key"), F.unbase64("record.value_base64").alias("value"))
    parsed = with_parsed_object(with_parsed_object(rejected, "key", "k"), "value", "v")
    ids = F.array(F.try_variant_get("k", f"$.{CUSTOMER.key}", "string"), F.try_variant_get("v", f"$.payload.after.{CUSTOMER.key}", "string"))
    return landed.unionByName(parsed.select(*place, F.explode(ids).alias(CUSTOMER.key))).where(F.col(CUSTOMER.key).isNotNull())


def erase_customers(lake: Lake, deleted: DataFrame) -> None:
    """Removes all messages with data of the `deleted` customers (key_value) from the lake, in one commit.

    Only files that hold such messages are written again; a second run finds none and changes nothing.
    """
    checkpoint_root(lake.spark)
    found = customer_messages(lake).join(deleted, F.col(CUSTOMER.key) == F.col("key_value"), "left_semi")
    places = found.select("topic", "partition", "offset").distinct().checkpoint()
    if places.isEmpty():
        return
    name = f"erase-{uuid.uuid4().hex[:12]}"
    personal = lake.files().where(F.col("entity").isin(CUSTOMER.name, REJECTS))
    lake.commit(name, [name], lake.rewrite_without_messages(personal, places, name))
