"""Finding benchmark items in documents, whole or with few edits.

An item of m characters may differ by k = m * error_rate edits. Cut into k + 1
pieces, at least one piece stays unedited, so one pass of a multi-pattern
search over each text finds every candidate place. There the item is aligned
with bit-parallel edit distance (Myers 1999): one step per character updates a
whole column of the alignment as the bits of two integers.

Short items allow no edits and count only as whole words, since a part of a word
or a similar one says nothing.

The items are the stated query set. They are sent to the tasks in blocks of a
bounded size, so the benchmark may be of any size; every block meets every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import WORD

ERROR_RATE = 0.08
MIN_ITEM_CHARS = 20
BLOCK_CHARS = 2_000_000
_SPACES = ("\t", "\n", "\x0b", "\x0c", "\r", " ")


def plain(text: str | None) -> str:
    """Lower case, every white-space character a blank; each character keeps its place."""
    text = text or ""
    for space in _SPACES:
        text = text.replace(space, " ")
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """(distance, end): the least edits that turn some part of `text` into `pattern`, and where the first such part ends."""
    m = len(pattern)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score = full, 0, m
    best, end = m, 0
    for at, c in enumerate(text, 1):
        eq = where.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        if right_up & top:
            score += 1
        elif right_down & top:
            score -= 1
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
        if score < best:
            best, end = score, at
    return best, end


def _inside_word(text: str, at: int) -> bool:
    """Whether the characters before and at `at` belong to one word."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


class ItemSearch:
    """Finds items, given as (id, text), in texts; those with fewer than `min_item_chars` characters only unedited, as whole words."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_item_chars: int = MIN_ITEM_CHARS):
        self.short = [len(text) < min_item_chars for _, text in items]
        self.items = [(item, plain(text).strip(" ") if short else plain(text)) for (item, text), short in zip(items, self.short, strict=True)]
        self.budget = [0 if short else int(len(text) * error_rate) for (_, text), short in zip(self.items, self.short, strict=True)]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, ((_, text), k) in enumerate(zip(self.items, self.budget, strict=True)):
            cuts = [i * len(text) // (k + 1) for i in range(k + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((n, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item id, distance, end) for each item that the text holds within its budget, at its best place."""
        text = plain(text)
        windows: dict[int, list[list[int]]] = {}
        if self.items:
            for last, places in self.automaton.iter(text):
                for n, end in places:
                    k, m = self.budget[n], len(self.items[n][1])
                    if self.short[n] and (_inside_word(text, last + 1 - m) or _inside_word(text, last + 1)):
                        continue
                    start = max(0, last + 1 - end - k)
                    stop = last + 1 - end + m + k
                    own = windows.setdefault(n, [])
                    if own and start <= own[-1][1]:  # overlapping places are aligned once
                        own[-1][0], own[-1][1] = min(own[-1][0], start), max(own[-1][1], stop)
                    else:
                        own.append([start, stop])
        found = []
        for n, own in windows.items():
            item, pattern = self.items[n]
            distance, end = min((d, a + e) for a, b in own for d, e in [best_match(pattern, text[a:b])])
            if distance <= self.budget[n]:
                found.append((item, distance, end))
        return sorted(found)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", error_rate: float = ERROR_RATE,
                         min_item_chars: int = MIN_ITEM_CHARS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document and benchmark item in it: id, `item_id`, `distance` (edits) and `end` (code points).

    Case and the kind of white space don't count as edits. Items with fewer than `min_item_chars` characters
    must occur unedited, as whole words. Items without an id or a word are not searched. Null texts hold nothing.
    Documents without a hit have no row; repeated rows of a document give repeated hits.
    """
    items = (benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
             .where(F.col("item").isNotNull() & F.rlike("text", F.lit(WORD))).distinct())
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // block_chars))
    spark = docs.sparkSession

    def search(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast([(r["item"], r["text"]) for r in own])

        @F.pandas_udf("array<struct<item_id: bigint, distance: int, end: int>>")
        def hits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            search = ItemSearch(sent.value, error_rate, min_item_chars)
            for texts in batches:
                yield texts.map(lambda t: [{"item_id": i, "distance": d, "end": e} for i, d, e in search.find(t)])

        return docs.select(F.col(id_col), F.inline(hits(F.col(text_col))))

    return reduce(DataFrame.unionByName, map(search, range(blocks)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item. Rows without an id stay only if no such row holds one."""
    leaks = find_benchmark_items(docs, benchmark, id_col, **options).select(F.col(id_col).alias("__leak")).distinct()
    return docs.join(leaks, docs[id_col].eqNullSafe(leaks["__leak"]), "left_anti")
