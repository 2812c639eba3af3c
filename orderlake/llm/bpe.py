"""Encoding texts with a byte-pair vocabulary that marks word ends, and decoding them.

The vocabulary's whole words are compiled into a minimal acyclic automaton:
words share prefixes and suffixes, and counting the words passed on the way
gives each its number, which finds its ids. Tasks map that one file into
memory, so workers of an executor share its pages. A word that the automaton
lacks is merged pair by pair, as the vocabulary's merge list orders.

Supported are tokenizer files of the `tokenizers` library that lower-case,
drop white space and end words with a suffix.
"""

from __future__ import annotations

import heapq
import json
import re
import tempfile
import unicodedata
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Texts between white space whose ids a worker remembers: about 50 MB.
REMEMBERED = 300_000
#: Characters that a worker encodes at a time, longer texts aside.
PIECE_CHARS = 4_000_000
#: Words with more bytes are merged one by one.
LONG_WORD = 100
_NEVER = 1 << 62
#: Unicode white space. It separates words and is dropped.
_SPACE = r"\t-\r \x85\xa0  -     　"
CHUNKS = re.compile(rf"[^{_SPACE}]+")
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else the next one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(0x100 + hidden.index(b)) for b in range(256)]


def _pair(a, b):
    """One number for two ids."""
    return a << 31 | b


class Vocabulary:
    """Ids, merges and special tokens of a tokenizer file's JSON."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = byte_letters()
        ids = self.ids
        self.inner = np.array([ids[letter] for letter in self.letters])
        self.last = np.array([ids[letter + self.suffix] for letter in self.letters])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = np.array([ids[a + b] for a, b in pairs])  # by rank
        keys = np.array([_pair(ids[a], ids[b]) for a, b in pairs] + [_NEVER])
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def _ranks(self, parts: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The ranks of the pairs that start at these places; `_NEVER` where none merges or the word ends."""
        after = np.minimum(at + 1, len(parts) - 1)
        keys = _pair(parts[at], parts[after])
        found = np.searchsorted(self.keys, keys)
        return np.where((self.keys[found] == keys) & (word[at] == word[after]) & (after > at), self.order[found], _NEVER)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of words by their merges, lowest rank first, then leftmost, as 32-bit numbers.

        Every round merges one pair in each word that still has one, so a batch takes as many rounds as
        its busiest word. Words of more than `LONG_WORD` bytes are merged on their own.
        """
        short = [w for w in words if len(w) <= LONG_WORD]
        if len(short) < len(words):
            merged = iter(self.merge(short))
            return [next(merged) if len(w) <= LONG_WORD else self._merge_long(w) for w in words]
        if not words:
            return []
        data, sizes = np.frombuffer(b"".join(words), np.uint8), np.array([*map(len, words)])
        parts, last = self.inner[data], np.cumsum(sizes) - 1
        parts[last] = self.last[data[last]]
        word = np.repeat(np.arange(len(words)), sizes)
        ranks = self._ranks(parts, word, np.arange(len(parts)))
        done = []
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            stay = least < _NEVER
            done.append((word[~stay], parts[~stay]))
            at = np.flatnonzero((ranks == least) & stay)
            at = at[np.diff(word[at], prepend=-1) > 0]  # the leftmost of each word
            parts[at] = self.merged[ranks[at]]
            stay[at + 1] = False
            changed = np.cumsum(stay)[at] - 1
            word, parts, ranks = word[stay], parts[stay], ranks[stay]
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            ranks[changed] = self._ranks(parts, word, changed)
        word, parts = map(np.concatenate, zip(*done))
        ids = parts[np.argsort(word, kind="stable")].astype(np.int32).tobytes()
        cuts = (4 * np.cumsum(np.bincount(word))).tolist()
        return [ids[a:b] for a, b in zip([0, *cuts], cuts)]

    def _merge_long(self, word: bytes) -> bytes:
        """The same for one word with a queue of pairs: n log n steps, so that it may have any length."""
        parts: list[int | None] = self.inner[list(word)].tolist()
        parts[-1] = int(self.last[word[-1]])
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = dict(zip(self.keys.tolist(), self.order.tolist()))
        queue = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := ranks.get(_pair(a, b))) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j] = int(self.merged[rank]), None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (r := ranks.get(_pair(parts[i], parts[k]))) is not None:
                    heapq.heappush(queue, (r, i, parts[i], parts[k]))
            if (h := before[i]) >= 0 and (r := ranks.get(_pair(parts[h], parts[i]))) is not None:
                heapq.heappush(queue, (r, h, parts[h], parts[i]))
        return np.array([p for p in parts if p is not None], np.int32).tobytes()

    def whole_words(self) -> list[bytes]:
        """Every word that the vocabulary holds in one piece."""
        byte = {letter: b for b, letter in enumerate(self.letters)}
        ended = (t[:-len(self.suffix)] for t in self.ids if t.endswith(self.suffix))
        return [bytes(byte[c] for c in t) for t in ended if t]

    def tokens(self) -> dict[int, str]:
        return {i: t for t, i in (*self.ids.items(), *self.special.items())}


def compile_lexicon(words: dict[bytes, bytes]) -> np.ndarray:
    """The minimal acyclic automaton of words and their ids (32-bit numbers), as one array of such numbers.

    Nodes are shared as soon as two have equal endings. Layout: four sizes; the column of each byte
    (0: in no word); a table with a row per node (row 0: no way on) and a column per byte, holding where
    the next node's row starts; a table alike, holding how many words sort before that way in its node, and in
    column 0 whether a word ends in the node; for each word the start of its ids; and the ids.
    """
    nodes: dict[tuple, int] = {}  # (a word ends here, ((byte, node), ...)) -> row
    sizes = [0]

    def node(group: list[bytes], depth: int) -> int:
        ends = bool(group) and len(group[0]) == depth
        edges = tuple((b, node(list(own), depth + 1)) for b, own in groupby(group[ends:], key=itemgetter(depth)))
        if (ends, edges) not in nodes:
            nodes[ends, edges] = len(sizes)
            sizes.append(ends + sum(sizes[t] for _, t in edges))
        return nodes[ends, edges]

    ordered = sorted(words)
    root = node(ordered, 0)
    columns = np.zeros(256, np.int64)
    used = sorted({b for w in words for b in w})
    columns[used] = range(1, len(used) + 1)
    width = len(used) + 1
    steps, passed = np.zeros((2, len(sizes), width), np.int64)
    for (ends, edges), row in nodes.items():
        before = passed[row, 0] = int(ends)
        for b, target in edges:
            steps[row, columns[b]] = target * width
            passed[row, columns[b]] = before
            before += sizes[target]
    starts = np.cumsum([0] + [len(words[w]) // 4 for w in ordered])
    ids = np.frombuffer(b"".join(words[w] for w in ordered), np.int32)
    sections = ([len(sizes), width, len(ordered), root * width], columns, steps.ravel(), passed.ravel(), starts, ids)
    return np.concatenate(sections).astype(np.uint32)


class Lexicon:
    """Looks words up in a compiled lexicon, in memory or mapped from a file."""

    def __init__(self, data: np.ndarray):
        rows, width, words, self.root = map(int, data[:4])
        self.columns = data[4:260].astype(np.uint8).tobytes()
        cuts = np.cumsum([260, rows * width, rows * width, words + 1])
        # Single numbers are read much faster from memory views than from arrays.
        self.steps, self.passed, self.starts = (memoryview(data[a:b]) for a, b in zip(cuts, cuts[1:]))
        self.ids = memoryview(data[cuts[-1]:])

    def find(self, word: bytes) -> bytes | None:
        way, steps, at = word.translate(self.columns), self.steps, self.root
        for column in way:
            at = steps[at + column]
            if not at:
                return None
        if not self.passed[at]:
            return None
        number, at = 0, self.root
        for column in way:
            number += self.passed[at + column]
            at = steps[at + column]
        return self.ids[self.starts[number]:self.starts[number + 1]].tobytes()


class Encoder:
    """Texts to ids. Remembers the ids of texts between white space, as 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon, self.special = vocabulary, lexicon, vocabulary.special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str | int, bytes] = {}

    def _chunks(self, text: str | None) -> list[str | int]:
        """The texts between white space, and the ids of special tokens."""
        out: list[str | int] = []
        for part in self.cut.split(text or "") if self.cut else [text or ""]:
            if part in self.special:
                out.append(self.special[part])
                continue
            if not part.isascii():
                # Python ends a Greek word with another small sigma than a letter-by-letter change does.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            out += CHUNKS.findall(part.lower())
        return out

    def _learn(self, chunks: set[str | int]) -> None:
        new = chunks - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = chunks
        known = self.known
        known.update((i, np.int32(i).tobytes()) for i in self.special.values())
        new = new - known.keys()
        mixed = {c: WORDS.findall(c) for c in new if not c.isalpha()}
        unseen: dict[str, bytes] = {}
        for word in new.difference(mixed).union(*mixed.values()) - known.keys():
            raw = word.encode("utf-8", "surrogatepass")
            if found := self.lexicon.find(raw):
                known[word] = found
            else:
                unseen[word] = raw
        known.update(zip(unseen, self.vocabulary.merge([*unseen.values()])))
        known.update((c, b"".join(map(known.__getitem__, own))) for c, own in mixed.items())

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        chunked = [self._chunks(t) for t in texts]
        self._learn(set().union(*chunked))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32) for chunks in chunked]


@lru_cache(maxsize=1)
def _encoder(name: str) -> Encoder:
    """One per worker, kept from task to task with the words it remembers."""
    return Encoder(_vocabulary(name), Lexicon(np.load(SparkFiles.get(f"{name}.npy"), mmap_mode="r")))


@lru_cache(maxsize=1)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(Path(SparkFiles.get(f"{name}.json")).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def _tokens(name: str) -> dict[int, str]:
    return _vocabulary(name).tokens()


def _decoded(name: str, ids: np.ndarray | None) -> str:
    return "" if ids is None else " ".join(filter(None, map(_tokens(name).get, ids.tolist())))


def _pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows in batches of about `PIECE_CHARS` characters."""
    for texts in batches:
        if len(texts):
            piece = texts.str.len().fillna(0).cumsum() // PIECE_CHARS
            yield from (own for _, own in texts.groupby(piece.to_numpy()))


class Codec:
    """Encodes and decodes text columns with one tokenizer file, given by its path on the driver."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        text = Path(tokenizer_path).read_text(encoding="utf-8")
        vocabulary = Vocabulary(text)
        words = vocabulary.whole_words()
        self.name = f"tokenizer-{uuid.uuid4().hex}"
        folder = Path(tempfile.mkdtemp(prefix="tokenizer-"))  # Spark hands its files to every executor, later ones too
        np.save(folder / f"{self.name}.npy", compile_lexicon(dict(zip(words, vocabulary.merge(words)))))
        (folder / f"{self.name}.json").write_text(text, encoding="utf-8")
        for file in folder.iterdir():
            spark.sparkContext.addFile(str(file))

    def encode(self, text: Column) -> Column:
        """Token ids (array<int>); none for a null or empty text."""
        name = self.name

        @F.pandas_udf("array<int>")
        def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in _pieces(batches):
                yield pd.Series(_encoder(name).encode(texts), dtype=object)

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The tokens of the ids, special ones too, joined by blanks; ids that no token has are left out."""
        name = self.name

        @F.pandas_udf("string")
        def text(rows: pd.Series) -> pd.Series:
            return rows.map(lambda r: _decoded(name, r))

        return text(ids)

    def round_trip(self, text: Column) -> Column:
        """`ids` as `encode` gives them and `text` as `decode` makes of them, from one worker instead of two."""
        name = self.name

        @F.pandas_udf("ids array<int>, text string")
        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in _pieces(batches):
                ids = _encoder(name).encode(texts)
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "text": [_decoded(name, i) for i in ids]})

        return both(text)
