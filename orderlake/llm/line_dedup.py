"""Removing lines that repeat across documents.

Lines are exploded to narrow rows (key hash, document, position), written once,
distinct documents are counted per key, and only the positions that go are
brought back to their document. Texts travel once, in the last join, and only if the caller
reads them. Counting is a partial aggregate, so a line that a third of all
documents share costs one row per task; the join on such a line has one row
on its other side, so adaptive execution can split it.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import others
from orderlake.session import fresh_folder

MIN_KEY_CHARS = 10
MIN_DOCUMENTS = 2


def line_key(line: bytes) -> bytes:
    """A UTF-8 line without ASCII white space at its ends, A-Z in lower case."""
    return line.strip().lower()


def line_hashes(text: str | None, min_key_chars: int = MIN_KEY_CHARS) -> list[bytes | None]:
    """For every line the 128-bit hash of its key, or None if the key is too short to count."""
    keys = map(line_key, (text or "").encode("utf-8", "surrogatepass").split(b"\n"))
    return [xxhash.xxh3_128_digest(k) if len(k) >= min_key_chars and len(k.decode("utf-8", "replace")) >= min_key_chars
            else None for k in keys]


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_key_chars: int = MIN_KEY_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents with shared lines removed, and `n_lines` (before) and `n_dropped`.

    Lines whose key has `min_key_chars` code points or more and occurs in `min_documents`
    documents or more stay only in the document with the smallest id. All others stay, in order.
    A null text is one empty line and becomes empty. Rows that share an id count as one document:
    each loses the lines that the id loses. Rows without an id keep all lines and count as no document.
    Keys are compared by 128-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spark = docs.sparkSession

    @F.pandas_udf("array<binary>")
    def hashes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: line_hashes(t, min_key_chars))

    path = fresh_folder(spark, "line-dedup")
    (docs.where(F.col(id_col).isNotNull())
     .select(F.col(id_col).alias("id"), F.posexplode(hashes(F.col(text_col))).alias("pos", "key"))
     .where("key is not null").write.parquet(path))
    lines = spark.read.parquet(path)
    if min_documents == 2:  # two documents share a key exactly if its least and greatest ids differ
        counted = lines.groupBy("key").agg(F.min("id").alias("keeper"), F.max("id").alias("last")).where("keeper <> last")
    else:
        counted = (lines.select("key", "id").distinct().groupBy("key")
                   .agg(F.min("id").alias("keeper"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents))
    gone = (lines.join(counted.select("key", "keeper"), "key").where("id <> keeper")
            .groupBy("id").agg(F.collect_set("pos").alias("__gone")))
    joined = docs.join(gone, docs[id_col] == gone["id"], "left").drop(gone["id"])
    return (joined.withColumn("__lines", F.split(text, "\n"))
            .withColumn("__kept", F.when(F.col("__gone").isNull(), F.col("__lines")).otherwise(_without("__lines", "__gone")))
            .select(*others(docs, text_col, "n_lines", "n_dropped"), F.array_join("__kept", "\n").alias(text_col),
                    F.size("__lines").cast("long").alias("n_lines"),
                    (F.size("__lines") - F.size("__kept")).cast("long").alias("n_dropped")))


def _without(lines: str, gone: str) -> Column:
    """Lines at positions that are not in `gone`, by a set difference of positions (linear in the text's lines)."""
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    return F.transform(stay, lambda i: F.get(lines, i))
