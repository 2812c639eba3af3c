"""Collocations against brute-force counts. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import collocations as co

SCHEMA = "doc_id long, text string, lang string, n int, phrase string"


def made_texts():
    rnd = random.Random(2)
    word = ["of", "the", "New", "York", "city", "hall", "is", "Ünï", "中文", "a b"]
    fixed = ["New York city hall", "of the", "new\tyork", "in spite of", "the the the the the"]
    rows = [(None, "en"), ("", None), (" \t.\r\n", "en"), ("one", "xx"), (("long tail " * 3000), "de")]
    for i in range(400):
        parts = [rnd.choice(fixed) if rnd.random() < 0.4 else rnd.choice(word) for _ in range(rnd.randint(1, 12))]
        rows.append(("".join(p + rnd.choice([" ", "  ", " ", ", ", ".\n", "\x0b", "\t"]) for p in parts), rnd.choice(["en", "en", "de", None])))
    return rows + rows[10:20]


def expected(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            counts[lang].update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in good.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                         for q, b in good.items())
            if not inside:
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("min_count, top", [(30, 2000), (5, 7)])
def test_collocations_equal_brute_force(spark, min_count, top):
    rows = made_texts()
    docs = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], SCHEMA).repartition(4)
    got = co.collocations(docs, min_count=min_count, top=top)
    want = expected(rows, min_count, top)
    assert len(want) > 10 and sorted(map(tuple, got.collect())) == want


def test_no_documents(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tiles_count_like_a_counter():
    rng = np.random.default_rng(3)
    codes = rng.integers(1, 1 << 63, 60, dtype=np.uint64)
    left, right = codes[rng.geometric(0.1, 40_000) % 60], codes[rng.geometric(0.1, 40_000) % 60]
    top = np.sort(codes[:45].view(np.int64))
    known = co.Frequent(top, rng.permutation(45), np.zeros(8, np.uint8))
    for tile in (4, 16, 1024):
        got = Counter()
        for a, b, n in co.count_pairs(left, right, known, known, tile):
            for x, y, c in zip(a.tolist(), b.tolist(), n.tolist()):
                assert (x, y) not in got
                got[x, y] = c
        assert got == Counter(zip(left.tolist(), right.tolist()))


def test_a_long_text_is_held_and_sent_in_short_parts(monkeypatch):
    monkeypatch.setattr(co, "ROWS_AT_ONCE", 100)
    text = " ".join(f"w{i % 700} x{i % 11}," for i in range(5000))
    runs = list(co._code_texts(iter([pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": [text, None]})])))
    codes = [r for batch in runs for r in batch["codes"].to_pylist()]
    assert max(map(len, codes)) <= 8 * 2 * co.RUN and sum(n for batch in runs for n in batch["n"].to_pylist()) == 10_000
    counts = list(co._count_words(iter(runs)))
    assert max(batch.num_rows for batch in counts) <= 100
    assert sorted(n for batch in counts for n in batch["n"].to_pylist()) == sorted(Counter(text.replace(",", "").split()).values())
