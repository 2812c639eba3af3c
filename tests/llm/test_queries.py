"""What the corpus jobs return, column by column, against brute force over small tables. All rows are made up."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha1, sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from orderlake.llm import queries
from tests.llm.test_texts import PROSE, WS, placed_secrets, plain_fingerprint, words

TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, PROSE), (5, PROSE), (5, PROSE), (6, f"{PROSE.upper()} \n\nshort\n{PROSE}\n{PROSE} end"),
    (7, "é token = 'abcdef012345' " + "0123456789abcdef" * 2), (8, "AKIA" + "Z" * 14 + "\nsecret: short"), (9, "one # two $ " * 40),
    (10, " ".join(f"word{i}" for i in range(5000))), (-11, "Ünï 中文 😀 <|endoftext|>\r\n" + PROSE), (12, "\n".join(f"a line of its own {i}" for i in range(30))),
]
BIG = "<p>é</p>" * 200
PAGES = [(1, BIG), (2, "small"), (3, BIG), (4, "small"), (5, None), (6, "x" * 1000), (7, "x" * 1000), (8, "y" * 999), (9, "y" * 999)]


def write(spark, root, texts, pages):
    rows = [(i, t, "en", "site", len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in pages], "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i, _ in texts], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("corpus"), TEXTS, PAGES)


def digest(text):
    return sha256(text.encode()).hexdigest()


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_secret_scan(spark, root):
    def listed(text):
        found = placed_secrets(text or "")
        kinds = [k for k, _, _ in found]
        spans = ",".join(f"{k}:{s}:{e}" for k, s, e in found)
        return *map(kinds.count, ("assign", "access", "hex")), digest(spans), spans

    got = queries.secret_scan(spark, root)
    assert rows(got, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans") == Counter((i, *listed(t)) for i, t in TEXTS)


def test_quality_scores(spark, root):
    got = queries.quality_scores(spark, root).collect()
    assert Counter((r["doc_id"], r["held_out"]) for r in got) == Counter((i, crc32(str(i).encode()) % 5 == 0) for i, _ in TEXTS)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got)


def test_near_duplicates(spark, root):
    prints = {i: plain_fingerprint(t) for i, t in TEXTS}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = queries.near_duplicates(spark, root)
    assert rows(got, "doc_id", "fingerprint", "component_id") == Counter((i, f"{prints[i]:016x}", group[i]) for i, _ in TEXTS)


def test_quality_ledger(spark, root):
    def measured(text):
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        counts = Counter(windows)
        repeated = len({p for i, x in enumerate(windows) if counts[x] > 1 for p in range(i, i + 8)})
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), repeated, len(w) < 20 or 100 * repeated > 30 * len(w)

    got = queries.quality_ledger(spark, root)
    assert rows(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == Counter(
        (i, *measured(t)) for i, t in TEXTS)
    assert got.where("kept and base_failed").count() == 0 and got.where("kept").count() > 0


def test_shard_assignment(spark, root):
    got = queries.shard_assignment(spark, root)
    assert rows(got, "doc_id", "size", "text_crc32", "law", "grown_shard") == Counter(
        (i, len((t or "").encode()) + 8, crc32((t or "").encode()), "rows", None) for i, t in TEXTS)
    assert {tuple(r) for r in got.select("shard", "slot").collect()} <= {(s, 0) for s in range(24)}  # fewer rows than shards
    assert got.select("shard").distinct().count() == len(TEXTS)


def test_token_digests(spark, root):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))

    def coded(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        return len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))

    got = queries.token_digests(spark, root)
    assert rows(got, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == Counter((i, *coded(t)) for i, t in TEXTS)


def test_archived_pages(spark, root):
    largest = {h: i for i, h in PAGES if h and len(h.encode()) >= 1000}

    def record(i, html):
        raw, first = (html or "").encode(), largest.get(html, i)
        return i, len(raw), sha1(raw).hexdigest(), *(("response", None) if first == i else ("revisit", first))

    got = queries.archived_pages(spark, root)
    assert rows(got, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == Counter(record(*p) for p in PAGES)


def test_deduplicated_lines(spark, root):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WS))

    held: dict[str, set[int]] = {}
    for i, t in TEXTS:
        for line in (t or "").split("\n"):
            held.setdefault(key(line), set()).add(i)

    def kept(i, text):
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or len(held[key(x)]) < 2 or min(held[key(x)]) == i]
        return i, len(lines), len(lines) - len(stay), digest("\n".join(stay))

    got = queries.deduplicated_lines(spark, root)
    assert rows(got, "doc_id", "n_lines", "n_dropped", "kept_sha256") == Counter(kept(*t) for t in TEXTS)


@pytest.mark.parametrize("job", [queries.secret_scan, queries.quality_scores, queries.near_duplicates, queries.quality_ledger, queries.shard_assignment,
                                 queries.token_digests, queries.archived_pages, queries.deduplicated_lines, queries.without_repeated_passages,
                                 queries.phrase_collocations])
def test_empty_tables_give_no_rows(spark, tmp_path, job):
    assert job(spark, write(spark, tmp_path / "none", [], [])).count() == 0
