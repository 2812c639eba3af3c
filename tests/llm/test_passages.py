"""Repeated passages against a brute-force comparison of all windows. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from orderlake.llm.passages import drop_repeated_passages

SCHEMA = "doc_id long, text string, n_words string, id int"


def made_texts(window):
    rnd = random.Random(window)
    word = [f"w{i}" for i in range(200)] + ["Ünï", "中文", " x"]
    passages = [[rnd.choice(word) for _ in range(n)] for n in (window, window + 1, 3 * window, window - 1)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "a " * 5 * window), (5, "a " * 3 * window), (None, " ".join(passages[2])),
            (6, " ".join(passages[2])), (6, " ".join(passages[2])), (6, "x " + " ".join(passages[2]))]
    for i in range(7, 60):
        parts = [[rnd.choice(word) for _ in range(rnd.randint(0, 2 * window))] for _ in range(3)]
        parts.insert(1, rnd.choice(passages))
        parts.insert(3, rnd.choice(passages)[rnd.randint(0, 3):])
        rows.append((i, rnd.choice([" ", "\n", "  \t"]).join(w for p in parts for w in p)))
    return rows


def expected(rows, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    least = {}
    for (i, _), w in zip(rows, split):
        for at in range(len(w) - window + 1 if i is not None else 0):
            key = tuple(w[at:at + window])
            least[key] = min(least.get(key, i), i)
    out = []
    for (i, _), w in zip(rows, split):
        gone = {p for at in range(len(w) - window + 1 if i is not None else 0) if least[tuple(w[at:at + window])] < i
                for p in range(at, at + window)}
        out.append((i, " ".join(x for p, x in enumerate(w) if p not in gone), len(w), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window, bucket_windows", [(50, 200_000), (50, 40), (50, 0), (5, 30), (12, 200)])
def test_removed_words_equal_brute_force(spark, window, bucket_windows):
    """Also with buckets so small that frequent minimisers are spread, and columns named like the operator's own."""
    rows = made_texts(window)
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], SCHEMA).repartition(5)
    got = drop_repeated_passages(docs, window=window, bucket_windows=bucket_windows)
    assert got.columns == ["doc_id", "id", "text", "n_words", "n_removed"]
    assert sorted(((r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in got.collect()), key=str) == expected(rows, window)


def test_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
