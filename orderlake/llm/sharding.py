"""A uniform random order of a corpus, in shards of exact sizes.

Rows lie in blocks, by a hash of their id. How many rows each block sends to
each shard is drawn first, from the distribution that a uniform shuffle of all
rows would give (multivariate hypergeometric). Then blocks order their rows at
random and deal them out by those numbers, shards receive exactly their size,
and each shard orders what it received at random again. No task sorts more than
a block or a bucket of a shard, and the matrix of counts, blocks times shards,
is the only thing that the driver sees.

All choices follow from the rows and the seed, so a task that is run again
places its rows as before, also those that share an id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.columns import others

BLOCK_ROWS = 20_000
#: Counts, blocks times shards, that the driver may hold.
MAX_COUNTS = 1 << 22


def draw(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of `sample` rows drawn from `good` + `bad` rows are good, for totals of any size.

    Inverts the distribution over the values within twelve standard deviations of the mode.
    """
    total = good + bad
    least, most = max(0, sample - bad), min(sample, good)
    if least == most:
        return least
    mode = min(most, max(least, (sample + 1) * (good + 1) // (total + 2)))
    share = good / total
    reach = int(12 * np.sqrt(sample * share * (1 - share) * (total - sample) / max(1, total - 1))) + 12
    low, high = max(least, mode - reach), min(most, mode + reach)
    k = np.arange(low, high, dtype=np.float64)
    # log of P(k + 1) / P(k)
    steps = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard: rows add up to the blocks' sizes, columns to the shards'."""
    rng, left, matrix = np.random.default_rng(seed), list(shards), []
    for size in blocks:
        row, rest, open_ = [], size, sum(left)
        for s, room in enumerate(left):
            open_ -= room
            take = draw(rng, room, open_, rest)
            row.append(take)
            rest -= take
            left[s] -= take
        matrix.append(row)
    return matrix


def _random(salt: int, key: Column) -> Column:
    return F.xxhash64(F.lit(salt), key)


def shuffle_into_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", seed: int = 17,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The documents and `shard` (0 to shards - 1) and `slot` (from 0, without gaps, within the shard).

    Shard sizes differ by one row at most. Rows may repeat an id or lack one: such rows are dealt out like
    all others, but lie in one block, so ids should be nearly unique. An empty table gives no rows.
    """
    key = F.col(id_col)
    rows = docs.count()
    n = max(1, min(MAX_COUNTS // shards, -(-rows // block_rows)))
    block = F.pmod(_random(seed, key), F.lit(n))
    sizes = dict(docs.groupBy(block.alias("b")).count().collect())
    targets = [rows // shards + (s < rows % shards) for s in range(shards)]
    matrix = communication_matrix([sizes.get(b, 0) for b in range(n)], targets, seed)
    # For each block, the rank at which each shard's rows end.
    ends = docs.sparkSession.createDataFrame(
        [(b, [int(x) for x in np.cumsum(row)]) for b, row in enumerate(matrix)], "__block long, __ends array<long>")

    whole = F.xxhash64(*(F.col(f"`{f.name}`").cast("string") for f in docs.schema))  # orders rows with one id
    within = Window.partitionBy("__block").orderBy(_random(seed + 1, key), key, "__whole")
    dealt = (docs.select(*others(docs, "shard", "slot"), block.alias("__block"), whole.alias("__whole"))
             .withColumn("__rank", F.row_number().over(within))
             .join(F.broadcast(ends), "__block")  # one row per block, at most MAX_COUNTS with their shards
             .withColumn("shard", F.size(F.filter("__ends", lambda e: e < F.col("__rank"))).cast("int")))
    # A shard's random order is the order of a random number whose first part is the bucket.
    bucket = F.pmod(_random(seed + 2, key), F.lit(max(1, -(-n // shards))))
    placed = dealt.drop("__block", "__rank", "__ends").withColumn("__bucket", bucket)
    counts = placed.groupBy("shard", "__bucket").count()
    before = Window.partitionBy("shard").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    order = Window.partitionBy("shard", "__bucket").orderBy(_random(seed + 3, key), key, "__whole")
    return (placed.withColumn("__place", F.row_number().over(order))
            .join(F.broadcast(offsets), ["shard", "__bucket"])  # as few rows as blocks and shards
            .select(*others(docs, "shard", "slot"), "shard", (F.col("__offset") + F.col("__place") - 1).alias("slot")))
