"""Exact ranks without funnelling a group into one task.

A window ranked over a whole table, or over a group holding a large share of
it, runs in a single task. These helpers split the work instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderlake.session import checkpoint_root


def global_row_number(df: DataFrame, order: Sequence[Column], out_col: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the total order `order` (which must be strict).

    Rows are range-partitioned on the order and sorted within partitions; each
    row's position is its partition's starting offset plus its index inside
    the partition (from `monotonically_increasing_id`, which numbers rows in
    partition order). Only one number per partition (its row count) reaches the
    driver, so the work scales with the cluster, not with one task.
    """
    spark = SparkSession.active()
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    staged = ranged.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_mid"))
    # Range bounds come from sampling, so the partitioning is materialised once
    # (a reliable checkpoint in the shared checkpoint folder) and both the
    # count and the final positions read the same rows in the same places.
    checkpoint_root(spark)
    staged = staged.checkpoint(eager=True)
    counts = {r["_pid"]: r["count"] for r in staged.groupBy("_pid").count().collect()}
    offsets, total = {}, 0
    for pid in sorted(counts):
        offsets[pid] = total
        total += counts[pid]
    pairs = []
    for pid, off in offsets.items():
        pairs += [F.lit(pid), F.lit(off)]
    start = F.try_element_at(F.create_map(*pairs), F.col("_pid")) if pairs else F.lit(0)
    local = F.col("_mid") - (F.col("_pid").cast("bigint") * F.lit(1 << 33))
    return staged.withColumn(out_col, start + local + 1).drop("_pid", "_mid")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    out_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by the strict order `order`.

    Spark plans a partial per-partition limit (WindowGroupLimit) before the
    shuffle, so each group's shuffle holds at most k rows per map task even when
    one group is huge.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out_col, F.row_number().over(w)).where(F.col(out_col) <= k)
