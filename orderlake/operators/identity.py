"""Customer identity clusters: records linked through a shared email or phone, transitively.

Links are never materialised as pairs. Each customer is a member of at most
two groups (its normalised email and phone); a cluster is a connected
component of the graph that links each member to the least member of its
groups. A huge group costs one aggregate row and one link per member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components

# Characters removed from both ends of an email: whitespace, including Unicode spaces.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
MIN_PHONE_DIGITS = 8


def normalized_email(c: Column) -> Column:
    e = F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))
    return F.when(F.length(e) > 0, e)


def normalized_phone(c: Column) -> Column:
    digits = F.regexp_replace(c, r"[^0-9]", "")
    local = F.when(digits.startswith("62"), F.concat(F.lit("0"), F.substring(digits, 3, 1 << 20))).otherwise(digits)
    return F.when(F.length(local) >= MIN_PHONE_DIGITS, local)


def customer_identity_clusters(customers_current: DataFrame) -> DataFrame:
    """One row per current customer: cluster_id (least customer_id in its cluster) and cluster_size."""
    nodes = customers_current.select("customer_id").distinct()
    members = (customers_current.select(
        "customer_id",
        F.explode(F.array(
            F.when(normalized_email(F.col("email")).isNotNull(), F.concat(F.lit("e:"), normalized_email(F.col("email")))),
            F.when(normalized_phone(F.col("phone")).isNotNull(), F.concat(F.lit("p:"), normalized_phone(F.col("phone")))),
        )).alias("grp"))
        .where(F.col("grp").isNotNull()).distinct())
    least = members.groupBy("grp").agg(F.min("customer_id").alias("least"))
    labels = connected_components(members.join(least, "grp"), "customer_id", "least").select(
        F.col("node").alias("customer_id"), F.col("component").alias("label"))
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    linked = labels.join(sized, "label").select("customer_id", F.col("label").alias("cluster_id"), "cluster_size")
    return (nodes.join(linked, "customer_id", "left")
            .select("customer_id", F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
                    F.coalesce("cluster_size", F.lit(1)).cast("bigint").alias("cluster_size")))
