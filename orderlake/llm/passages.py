"""Removing passages that an earlier document holds, found by super-k-mers of words.

A window is a number of consecutive words. Each window is filed under its
minimiser, the least hash among its short word runs. Equal windows have equal
minimisers, and neighbouring windows mostly share theirs, so such a stretch of
windows travels as one packed string to the bucket of its minimiser, where
sorting the windows shows which of them several documents hold.

Three measures keep this cheap and even. Only stretches whose minimiser occurs
in several documents travel at all. Their texts are cut from one shuffle of the
documents, which the last step reads again. And a minimiser with very many windows
isn't dealt to one bucket: its windows are counted by their own digests, first
where they lie and then spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.batches import map_rows
from orderlake.llm.columns import others
from orderlake.session import fresh_folder

WINDOW_WORDS = 50
#: Words in the short runs whose hashes compete for the minimiser.
RUN_WORDS = 8
#: Windows per minimiser that one bucket takes; those of more frequent minimisers are spread by their own digests.
BUCKET_WINDOWS = 200_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; `bytes.split` splits at exactly the six ASCII white-space characters."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def stretches(words: list[bytes], window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(minimiser, first window, number of windows) of each stretch of windows that share their minimiser."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    run = min(RUN_WORDS, window)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - run + 1, np.uint64)
    for i in range(run):
        mixed = mixed * _ODD + hashes[i:len(hashes) - run + 1 + i]
    least = (mixed ^ (mixed >> np.uint64(32))) * _ODD
    span, reach = window - run + 1, 1
    while reach < span:  # the least of `reach` neighbours, doubled until it covers the window
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first].view(np.int64), first, np.diff(np.append(first, len(least)))


def window_digests(packed: bytes, window: int = WINDOW_WORDS) -> list[bytes]:
    """128-bit digests of all windows of a packed string, whose words are joined by single spaces."""
    gaps = np.flatnonzero(np.frombuffer(packed, np.uint8) == 0x20)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(packed)]
    return [xxhash.xxh3_128_digest(packed[s:e]) for s, e in zip(starts, ends[window - 1:])]


def _held_earlier(pieces: list[tuple], window: int) -> Iterator[tuple]:
    """(document, version, first word, words) for every stretch of windows that a lesser document holds, too.

    `pieces` are (document, version, first window, packed string). All windows are sorted by digest and document;
    the first of each run of equal digests names the least document.
    """
    digests = [window_digests(p[3], window) for p in pieces]
    sizes = np.fromiter(map(len, digests), np.int64, len(digests))
    keys = np.frombuffer(b"".join(d for ds in digests for d in ds), np.uint64).reshape(-1, 2)
    ids = sorted({p[0] for p in pieces})
    rank = dict(zip(ids, range(len(ids))))
    document = np.repeat([rank[p[0]] for p in pieces], sizes)
    order = np.lexsort((document, keys[:, 1], keys[:, 0]))
    ordered = keys[order]
    starts = np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(1)])
    least = np.empty(len(order), np.int64)
    least[order] = document[order][starts][np.cumsum(starts) - 1]
    gone = least < document
    at = 0
    for (doc, version, first, _), size in zip(pieces, sizes.tolist()):
        own = np.concatenate([[False], gone[at:at + size], [False]])
        edges = np.flatnonzero(own[1:] != own[:-1]).tolist()
        for a, b in zip(edges[::2], edges[1::2]):
            yield doc, version, first + a, b - a + window - 1
        at += size


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS,
                           bucket_windows: int = BUCKET_WINDOWS) -> DataFrame:
    """The documents with `text` reduced to the words that stay, joined by single spaces, `n_words` (before) and `n_removed`.

    A word goes if a window of `window` words covers it whose words also occur in a row in a document with a smaller id.
    Windows are judged on the texts as given. A null or short text has no window and keeps its words. Rows that share an id
    count as one document, so they don't take windows from each other. Rows without an id keep all words and
    count as no document. Columns named like the new ones are replaced. Windows are compared by 128-bit digests.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType
    # A hash of the text tells rows with one id but different texts apart.
    marked = docs.withColumns({"__id": F.col(id_col), "__version": F.xxhash64(text_col), "__text": F.col(text_col)}).drop(id_col, text_col)
    # Both joins of texts read this selection, so Spark shuffles them once.
    known = marked.where("__id is not null")
    texts = known.select("__id", "__version", "__text")

    @F.pandas_udf("array<struct<minimiser: bigint, first: int, windows: int>>")
    def stretch(column: pd.Series) -> pd.Series:
        return column.map(lambda t: list(zip(*(a.tolist() for a in stretches(words_of(t), window)))))

    path = fresh_folder(spark, "passages")
    texts.select(F.col("__id").alias("id"), F.col("__version").alias("version"), F.inline(stretch("__text"))).write.parquet(path)
    found = spark.read.parquet(path)
    shared = (found.groupBy("minimiser").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.sum("windows").alias("n"))
              .where("a <> b").select("minimiser", (F.col("n") > bucket_windows).alias("hot")))
    wanted = (found.join(shared, "minimiser").groupBy("id", "version", "hot")
              .agg(F.collect_set(F.struct("first", "windows", "minimiser")).alias("stretches")))

    @F.pandas_udf("array<struct<minimiser: bigint, first: int, packed: binary>>")
    def pack(column: pd.Series, lists: pd.Series) -> pd.Series:
        def cut(text: str, rows: np.ndarray) -> list[tuple]:
            words = words_of(text)
            return [(r["minimiser"], r["first"], b" ".join(words[r["first"]:r["first"] + r["windows"] + window - 1])) for r in rows]
        return pd.Series(list(map(cut, column, lists)))

    def packed(hot: bool) -> DataFrame:
        return (texts.join(wanted.where(F.col("hot") == hot), (F.col("__id") == F.col("id")) & (F.col("__version") == F.col("version")))
                .select("id", "version", F.inline(pack("__text", "stretches"))))

    spans = T.StructType([T.StructField("id", id_type), T.StructField("version", T.LongType()),
                          T.StructField("first", T.LongType()), T.StructField("words", T.LongType())])

    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Whole minimisers at a time, as many as make a bucketful."""
        held, size, last = [], 0, None
        for minimiser, doc, text_version, first, piece in rows:
            if minimiser != last and size > bucket_windows:
                yield from _held_earlier(held, window)
                held, size = [], 0
            held.append((doc, text_version, first, piece))
            size, last = size + piece.count(b" ") + 2 - window, minimiser
        if held:
            yield from _held_earlier(held, window)

    dealt = (packed(False).select("minimiser", "id", "version", "first", "packed")
             .repartition("minimiser").sortWithinPartitions("minimiser"))

    @F.pandas_udf("array<binary>")
    def digests(column: pd.Series) -> pd.Series:
        return column.map(lambda p: window_digests(p, window))

    single = packed(True).select("id", "version", "first", F.posexplode(digests("packed")).alias("at", "digest"))
    least = single.groupBy("digest").agg(F.min("id").alias("least"), F.max("id").alias("b")).where("least <> b").drop("b")
    spread = (single.join(least, "digest").where("id > least")
              .select("id", "version", (F.col("first") + F.col("at")).cast("long").alias("first"), F.lit(window).cast("long").alias("words")))
    gone = (map_rows(dealt, judge, spans).unionByName(spread).groupBy("id", "version")
            .agg(F.collect_list(F.struct("first", "words")).alias("__gone")))

    @F.pandas_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def keep(column: pd.Series, lists: pd.Series) -> pd.DataFrame:
        def rest(text: str | None, gone: np.ndarray | None) -> tuple[str, int, int]:
            words = words_of(text)
            stay = np.ones(len(words), bool)
            for span in () if gone is None else gone:
                stay[span["first"]:span["first"] + span["words"]] = False
            kept = [words[i] for i in np.flatnonzero(stay)] if gone is not None else words
            return b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)
        return pd.DataFrame(list(map(rest, column, lists)), columns=["text", "n_words", "n_removed"])

    joined = known.join(gone, (F.col("__id") == gone["id"]) & (F.col("__version") == gone["version"]), "left").drop(gone["id"], gone["version"])
    every = joined.unionByName(marked.where("__id is null").withColumn("__gone", F.lit(None).cast(gone.schema["__gone"].dataType)))
    kept = every.withColumn("__kept", keep("__text", "__gone"))
    return kept.select(F.col("__id").alias(id_col), *others(docs, id_col, text_col, "n_words", "n_removed"),
                       F.col("__kept.text").alias(text_col), "__kept.n_words", "__kept.n_removed")
