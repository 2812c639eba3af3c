"""Phrases whose words keep each other's company, per language.

Phrases of two, three and four words are counted level by level: a phrase is a
pair of a shorter frequent phrase and the word after it. Both sides carry a
frequency rank, which splits the table of all pairs into square tiles. In a tile
with many pairs each pair has an address of its own, and `numpy.bincount` counts
them without sorting; pairs of all other tiles are sorted and counted as
coordinates. The frequent pairs of one level get ranks and serve as left sides of
the next.

Texts are split into words once and stored as 64-bit codes, from which all levels are counted.

Only what is bounded is sent to the workers: the ranks of the most frequent phrases,
and one bit per hash value for the rest, which lets through a few phrases too many but none
too few. Counts are merged where the texts lie before they travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ranking import top_k_per_group
from orderlake.session import fresh_folder

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
#: Phrases with a rank of their own, per level, and bits that stand for the others (a power of two, 8 MB).
RANKED = 1 << 16
FILTER_BITS = 1 << 26
#: A tile has this many ranks on each side. It is counted densely if it has a pair for every eighth address at least.
TILE = 1 << 9
#: Pairs that a worker holds before it counts them.
HELD_PAIRS = 1 << 19
#: What a worker takes at a time of texts, runs and rows of counts.
TEXTS_AT_ONCE, RUNS_AT_ONCE, ROWS_AT_ONCE = 1 << 10, 1 << 11, 1 << 17
#: Texts are stored in runs of about so many words, cut at breaks. A worker remembers so many words that it has spelt.
RUN, SPELT_WORDS = 128, 1 << 20
#: A run: its language, number of words, their codes (64 bits each), and new words with their codes.
CODED = "lang string, n long, codes binary, new_codes array<long>, new_words array<string>"
NO_LANGUAGE = "und"

_TURN = 21
#: What each byte is: 0 between words, 1 in a word, 2 a break between pieces. And its lower case.
_KIND = np.ones(256, np.uint8)
_KIND[list(b" \t")] = 0
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Codes of phrases from those of their beginnings and last words: the former turned by some bits, under exclusive-or."""
    return (left << np.uint64(_TURN) | left >> np.uint64(64 - _TURN)) ^ right


def join_codes(left: Column, right: Column) -> Column:
    """`_join` on columns."""
    return F.shiftleft(left, _TURN).bitwiseOR(F.shiftrightunsigned(left, 64 - _TURN)).bitwiseXOR(right)


@dataclass(frozen=True)
class Frequent:
    """What workers know of the frequent phrases of one length: codes of the top ones in order, their ranks, and a bit filter."""

    codes: np.ndarray
    ranks: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame, ranked: int = RANKED, filter_bits: int = FILTER_BITS) -> Frequent:
        """From columns (code, n). At most `ranked` codes and `filter_bits` bits reach the driver."""
        top = np.array([r["code"] for r in phrases.orderBy(F.desc("n"), "code").limit(ranked).select("code").collect()], np.int64)
        place = F.col("code").bitwiseAND(F.lit(filter_bits - 1)) + 1
        bits = np.zeros(filter_bits // 8, np.uint8)
        for r in (phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator()):
            part = np.frombuffer(r["bits"], np.uint8)
            start = (r["bucket"] - 1) * len(part)
            bits[start:start + len(part)] = part[:len(bits) - start]
        order = np.argsort(top).astype(np.int32)
        return cls(top[order], order, bits)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        """Whether phrases may be frequent; true for all that are."""
        place = codes & np.uint64(len(self.bits) * 8 - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def ranks_of(self, codes: np.ndarray) -> np.ndarray:
        """Frequency ranks from 0; -1 beyond the ranked ones."""
        if not len(self.codes):
            return np.full(len(codes), -1, np.int32)
        signed = codes.view(np.int64)
        at = np.minimum(np.searchsorted(self.codes, signed), len(self.codes) - 1)
        return np.where(self.codes[at] == signed, self.ranks[at], np.int32(-1))


def count_pairs(left: np.ndarray, right: np.ndarray, lefts: Frequent, rights: Frequent,
                tile: int = TILE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(left codes, right codes, counts) of distinct pairs: crowded tiles by address, all others by sorting."""
    a, b = lefts.ranks_of(left), rights.ranks_of(right)
    across = len(rights.codes) // tile + 1
    tiles = np.where((a >= 0) & (b >= 0), a // tile * across + b // tile, -1)
    crowd = np.bincount(tiles + 1)
    dense = np.flatnonzero(crowd >= tile * tile // 8) - 1
    by_rank = [f.codes[np.argsort(f.ranks)].view(np.uint64) for f in (lefts, rights)]
    for t in dense[dense >= 0]:
        inside = tiles == t
        counts = np.bincount(a[inside] % tile * tile + b[inside] % tile, minlength=tile * tile)
        hit = np.flatnonzero(counts)
        yield by_rank[0][t // across * tile + hit // tile], by_rank[1][t % across * tile + hit % tile], counts[hit]
    rest = ~np.isin(tiles, dense[dense >= 0])
    if rest.any():
        left, right = left[rest], right[rest]
        codes = _join(left, right)
        order = np.argsort(codes)
        codes = codes[order]
        start = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        first = order[start]
        yield left[first], right[first], np.diff(start, append=len(codes))


def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The lower-case words of texts, and whether each token is a word or a break.

    Breaks in a row count as one, and every text ends with a break.
    """
    lines = pc.binary_join_element_wise(texts.cast(pa.large_string()), *(pa.scalar(end, pa.large_string()) for end in ("", "\n")))
    size = np.frombuffer(lines.buffers()[1], np.int64)[len(lines)]
    data = np.frombuffer(lines.buffers()[2], np.uint8)[:size]
    kind = _KIND[data]
    inside = kind == 1
    edge = np.flatnonzero(np.diff(inside, prepend=False))  # starts and ends of words in turn
    offsets = np.concatenate([[0], np.cumsum(edge[1::2] - edge[::2])])
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])])
    token = kind == 2
    token[edge[::2]] = True
    is_word = inside[token]
    return words.dictionary_encode(), is_word[is_word | np.concatenate([[True], is_word[:-1]])]


def _code_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (lang, text) as runs of word codes, 0 for a break. Each word is also spelt, where a worker meets it first or again after long."""
    spelt = np.zeros(SPELT_WORDS, np.uint64)
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            for language in part["lang"].unique().to_pylist():
                found, is_word = _split(part["text"].filter(pc.equal(part["lang"], language)).fill_null(""))
                seed = crc32(language.encode())
                known = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in found.dictionary.to_pylist()], np.uint64)
                codes = np.zeros(len(is_word), np.uint64)
                codes[is_word] = known[found.indices.to_numpy()]
                place = known % np.uint64(SPELT_WORDS)
                new = spelt[place] != known
                spelt[place] = known
                breaks = np.flatnonzero(~is_word)
                cuts = np.append(breaks[:-1][np.diff(breaks[:-1] // RUN, prepend=0) > 0], breaks[-1]) + 1
                rows, offsets = len(cuts), np.concatenate([[0], cuts])
                first = pa.array([0] + [int(new.sum())] * rows, pa.int32())  # all new words go with the first run
                yield pa.RecordBatch.from_arrays([
                    pa.array([language] * rows, pa.string()), pa.array(np.add.reduceat(is_word, offsets[:-1], dtype=np.int64)),
                    pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer((offsets * 8).astype(np.int32)), pa.py_buffer(codes)]),
                    pa.ListArray.from_arrays(first, pa.array(known.view(np.int64)[new])),
                    pa.ListArray.from_arrays(first, found.dictionary.filter(pa.array(new)).cast(pa.binary()).cast(pa.string()))],
                    ["lang", "n", "codes", "new_codes", "new_words"])


def _stored_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The codes of some whole runs at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, RUNS_AT_ONCE):
            yield np.frombuffer(b"".join(batch["codes"].slice(start, RUNS_AT_ONCE).to_pylist()), np.uint64)


def _rows(columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Columns of numbers as batches of bounded size."""
    batch = pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns.values()], list(columns))
    yield from (batch.slice(start, ROWS_AT_ONCE) for start in range(0, batch.num_rows, ROWS_AT_ONCE))


def _held(parts: Iterator[tuple[np.ndarray, ...]], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays side by side, joined until they have `size` entries."""
    held, entries = [], 0
    for part in parts:
        held.append(part)
        entries += len(part[0])
        if entries >= size:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, entries = [], 0
    if entries:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for codes, in _held(((codes[codes != 0],) for codes in _stored_codes(batches)), HELD_PAIRS):
        found, counts = np.unique(codes, return_counts=True)
        yield from _rows({"code": found, "n": counts})


def _pair_counter(levels: list[Broadcast]):
    """Counts phrases one word longer than the last of `levels`, whose first are the frequent words."""
    def pairs(words: np.ndarray, known: list[Frequent]) -> tuple[np.ndarray, np.ndarray]:
        common = (words != 0) & known[0].holds(words)
        phrases, good = words, common
        for level in known[1:]:
            phrases, good = _join(phrases[:-1], words[len(words) - len(phrases) + 1:]), good[:-1] & common[len(words) - len(good) + 1:]
            good &= level.holds(phrases)
        # The phrase from the second word on must be frequent, too.
        both = good[:-1] & (good[1:] if len(known) > 1 else common[1:])
        return phrases[:-1][both], words[len(words) - len(phrases) + 1:][both]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [level.value for level in levels]
        for left, right in _held((pairs(words, known) for words in _stored_codes(batches)), HELD_PAIRS):
            for a, b, n in count_pairs(left, right, known[-1], known[0]):
                yield from _rows({"left": a, "right": b, "n": n})

    return run


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                     max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): phrases of up to `max_words` words that occur `min_count` times or more, and all words per language.

    `phrases` has lang, phrase (space-joined), code, n, and `words`, the codes of its words. Both are stored once.
    Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    texts.mapInArrow(_code_texts, CODED).write.parquet(f"{folder}/texts")
    coded = spark.read.schema(CODED).parquet(f"{folder}/texts")
    totals = coded.groupBy("lang").agg(F.sum("n").alias("total"))
    codes = coded.select("codes")
    (codes.mapInArrow(_count_words, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
     .write.parquet(f"{folder}/counts"))
    spelt = (coded.select("lang", F.explode(F.arrays_zip("new_codes", "new_words")).alias("new"))
             .select("lang", F.col("new.new_words").alias("word"), F.col("new.new_codes").alias("code")))
    spelt.join(spark.read.parquet(f"{folder}/counts"), "code").distinct().write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    found = words.select("lang", F.col("word").alias("phrase"), "code", "n", F.array("code").alias("words"))
    known, levels, every = [], found, found
    for length in range(2, max_words + 1):
        known.append(spark.sparkContext.broadcast(Frequent.of(levels)))
        pairs = (codes.mapInArrow(_pair_counter(known), "left bigint, right bigint, n bigint").groupBy("left", "right")
                 .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
        last = words.select(F.col("code").alias("right"), "word")
        (levels.select("lang", "phrase", "words", F.col("code").alias("left")).join(pairs, "left").join(last, "right")
         .select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), join_codes(F.col("left"), F.col("right")).alias("code"),
                 "n", F.concat("words", F.array("right")).alias("words")).write.parquet(f"{folder}/{length}"))
        levels = spark.read.parquet(f"{folder}/{length}")
        every = every.unionByName(levels)
    return every, totals


def _code_of(words: Column) -> Column:
    """The code of a run of word codes."""
    return F.aggregate(F.slice(words, 2, F.size(words)), F.get(words, 0), join_codes)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language whose parts occur least without each other.

    Columns: `lang` (null counts as `und`), `rank` from 1, `phrase`, `a` (its occurrences), `l` and `r` (those of the two
    parts of its weakest cut), `n` (all words of the language) and `score`, 2,000,000 a / (l + r) rounded down.
    Texts are lower-cased (A-Z), cut into pieces at punctuation and line breaks and those into words at spaces and
    tabs; phrases don't cross pieces. A phrase must occur `min_count` times. It goes if a longer phrase around it
    has at least 80% of its occurrences. Ties go to the greater `a`, then to the lesser phrase. Null and empty texts have
    no words, repeated rows count each, an empty table gives no phrases, and other columns are not read.
    """
    phrases, totals = frequent_phrases(docs, text_col, lang_col, min_count, max_words)
    counts = phrases.select("code", "n")
    size = F.size("words")
    candidates = phrases.where(size > 1)
    cuts = candidates.select("lang", "phrase", "code", F.col("n").alias("a"), F.explode(F.transform(
        F.sequence(F.lit(1), size - 1), lambda k: F.struct(
            k.alias("k"), _code_of(F.slice("words", 1, k)).alias("left"), _code_of(F.slice("words", k + 1, size)).alias("right")))).alias("cut"))
    scored = (cuts.select("lang", "phrase", "code", "a", "cut.*")
              .join(counts.select(F.col("code").alias("left"), F.col("n").alias("l")), "left")
              .join(counts.select(F.col("code").alias("right"), F.col("n").alias("r")), "right")
              .withColumn("score", F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")))
    weakest = (scored.groupBy("lang", "phrase", "code", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
               .select("lang", "phrase", "code", "a", "cut.score", "cut.l", "cut.r"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: _code_of(F.slice("words", start, length)))))
    around = (candidates.where(size > 2).select("n", F.explode(inner).alias("code")).groupBy("code").agg(F.max("n").alias("around")))
    own = (weakest.join(around, "code", "left")
           .where(F.col("around").isNull() | (100 * F.col("around").cast("decimal(20, 0)") < 80 * F.col("a").cast("decimal(20, 0)"))))
    ranked = top_k_per_group(own, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                              F.col("total").alias("n"), F.col("score").cast("long").alias("score"))
