"""Near-duplicate groups by SimHash.

A fingerprint has one bit for each of 64 majority votes over the hashes of a
text's word shingles. Fingerprints link when they differ in few bits. At most
three differing bits touch at most three of the eight bytes, so linked
fingerprints share at least five bytes in place.

The index posts each distinct fingerprint under four of its bytes at a time.
Fourteen such choices (all sets of four positions whose numbers cancel under
exclusive-or) suffice: any three bytes lie in one of them together, so its
complement, another of them, is shared whole. Single bytes would give 2,048
lists, and pairs that grow with the square of the corpus. Per candidate pair,
the shared bytes are tallied, pairs with fewer than the guaranteed number go,
and the rest are verified by their differing bits.

Equal fingerprints are one node of the link graph, so exact copies make no
pairs at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import others
from orderlake.operators.components import connected_components
from orderlake.session import fresh_folder

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    `bytes.lower` and `bytes.split` treat exactly A-Z and the six ASCII white-space characters.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(r), SEED) for r in rows], np.uint64)
    votes = np.zeros((8, 8), np.int64)
    for at in range(0, len(hashes), _CHUNK):  # bounded memory for texts of any length
        part = hashes[at:at + _CHUNK]
        votes += np.unpackbits(part.view(np.uint8)).reshape(len(part), 8, 8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The documents and `fingerprint` (bigint). A null text has no words."""

    @F.pandas_udf("bigint")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(*others(docs, "fingerprint"), column(F.col(text_col)).alias("fingerprint"))


def _posting_masks() -> list[int]:
    """Masks of the fourteen choices of four bytes."""
    chosen = [c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
    masks = [sum(0xFF << (8 * b) for b in c) for c in chosen]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _shared_bytes(a: Column, b: Column) -> Column:
    """How many of the eight bytes two fingerprints share in place."""
    x = a.bitwiseXOR(b)
    return sum((F.when(x.bitwiseAND(F.lit((0xFF << (8 * i)) - (1 << 64 if i == 7 else 0))) == 0, 1).otherwise(0)
                for i in range(8)), F.lit(0))


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in `max_bits` (0 to 3) bits or fewer."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: the postings find every pair only up to three differing bytes")
    postings = fingerprints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("list"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(_posting_masks())))).alias("p")).select("fingerprint", "p.list", "p.bytes")
    a = postings.withColumnRenamed("fingerprint", "a")
    b = postings.withColumnRenamed("fingerprint", "b")
    near = (F.col("a") < F.col("b")) & (_shared_bytes(F.col("a"), F.col("b")) >= 8 - max_bits) & (
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return a.join(b.hint("merge"), ["list", "bytes"]).where(near).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: its id, `fingerprint` (bigint) and `component_id`, the smallest id of its group.

    Texts without words have fingerprint 0 and form groups like all others. Rows without an id get a
    group like others; a group of such rows alone has a null component_id.
    Fingerprints are written once to the shared checkpoint folder, since several steps read them.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "simhash")
    with_fingerprints(docs.select(F.col(id_col), F.col(text_col)), text_col, shingle).select(
        F.col(id_col), "fingerprint").write.parquet(path)
    marked = spark.read.parquet(path)
    nodes = marked.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    parts = connected_components(links(nodes.select("fingerprint"), max_bits), "a", "b")
    # Only linked fingerprints change their group.
    least = parts.join(nodes, F.col("node") == F.col("fingerprint")).groupBy("component").agg(F.min("least").alias("joint"))
    moved = parts.join(least, "component").select(F.col("node").alias("fingerprint"), "joint")
    groups = nodes.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("joint", "least").alias("component_id"))
    return marked.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each group, the document with the smallest id stays.

    Rows without an id stay, since nothing tells them apart; repeated rows of a staying id all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, max_bits)
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("__gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["__gone"], "left_anti")
