"""The corpus operators on small, odd rows, each against a brute-force version. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import (archives, bpe, decontamination, licenses, line_dedup, quality_model, quality_rules, secrets,
                           sharding, simhash)
from orderlake.llm.automaton import Scanner, Search

WS = " \t\n\r\x0b\x0c"
LONG = " ".join(f"w{i % 977}" for i in range(30_000))
PROSE = "one two three four five six seven eight nine ten eleven twelve"
TEXTS = {
    1: None, 2: "", 3: " \n\t ", 4: PROSE, 5: PROSE, 6: PROSE.upper() + "\n\n  " + PROSE + " \n" + PROSE,
    7: LONG, 8: LONG + " tail", 9: "Ünï  cödé 中文 😀\n" + PROSE, 10: "### $$$ &&&\n" * 9, 11: "short\nshort\nshort",
}
SCHEMA = "doc_id long, text string, n_words string, fingerprint string, secrets string, n_lines int"


@pytest.fixture(scope="module")
def docs(spark):
    """Columns with the names of operators' own outputs ride along."""
    return spark.createDataFrame([(i, t, "x", "y", "z", -1) for i, t in TEXTS.items()], SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_ledger(docs):
    for r in quality_rules.ledger(docs).collect():
        text, w = TEXTS[r["doc_id"]] or "", words(TEXTS[r["doc_id"]])
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        counts = Counter(windows)
        repeated = {p for i, x in enumerate(windows) if counts[x] > 1 for p in range(i, i + 8)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated)), r["doc_id"]
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["failed_rules"] & 1 == (len(w) < 20)


def test_ablation_counts_single_causes(docs):
    rows = quality_rules.ledger(docs)
    got = {r["rule"]: (r["failed"], r["rejected_by_it_alone"]) for r in quality_rules.ablation(rows, "v1").collect()}
    bits = [r["failed_rules"] for r in rows.collect()]
    assert got == {rule: (sum(b >> i & 1 for b in bits), bits.count(1 << i)) for i, rule in enumerate(quality_rules.RULES)}


def test_line_dedup(docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WS))

    held: dict[str, set[int]] = {}
    for i, t in TEXTS.items():
        for line in (t or "").split("\n"):
            held.setdefault(key(line), set()).add(i)
    for least in (2, 3):
        for r in line_dedup.dedup_lines(docs, min_documents=least).collect():
            i, lines = r["doc_id"], (TEXTS[r["doc_id"]] or "").split("\n")
            stay = [x for x in lines if len(key(x)) < 10 or len(held[key(x)]) < least or min(held[key(x)]) == i]
            assert (r["text"], r["n_lines"], r["n_dropped"]) == ("\n".join(stay), len(lines), len(lines) - len(stay)), i


def plain_fingerprint(text):
    w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = words(w)
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs):
    prints = {i: plain_fingerprint(t) for i, t in TEXTS.items()}
    group = {i: i for i in TEXTS}
    for _ in TEXTS:
        for a in TEXTS:
            for b in TEXTS:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in got} == {
        i: (prints[i], group[i]) for i in TEXTS}
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns


def test_postings_find_every_close_pair(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {*base, *(b ^ sum(1 << x for x in rng.sample(range(64), k)) for b in base for k in (1, 2, 3, 3, 4))}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert {tuple(r) for r in simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()} == expected


def edits(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row[0] = row[0], i
        for j, c in enumerate(text, 1):
            last, row[j] = row[j], min(last + (p != c), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_edit_distance_search():
    rng = random.Random(2)
    for _ in range(400):
        p, t = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 30))
        assert decontamination.best_match(p, t)[0] == edits(p, t)


def test_benchmark_items(spark, docs):
    items = spark.createDataFrame([(1, PROSE), (2, PROSE.replace("six", "sxi")), (3, None), (None, PROSE), (4, "zebra " * 9), (5, "One"), (6, "leve"), (7, "eleven twelv"), (8, " ")],
                                  "item_id long, text string")
    for block_chars in (10, 10_000):
        got = decontamination.find_benchmark_items(docs, items, block_chars=block_chars).collect()
        assert {(r["doc_id"], r["item_id"], r["distance"]) for r in got} == {(i, n, d) for i in (4, 5, 6, 9) for n, d in ((1, 0), (2, 2), (5, 0))}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, items).collect()} == set(TEXTS) - {4, 5, 6, 9}


def test_scanner_agrees_with_regexes():
    rules = [(b"ab+c?d", b"ab{2,}c?d"), (b"(x|yz)[0-9]{2,3}",) * 2, (b"[^a-z]q.",) * 2, (b"a+", b"a{2}"), (b"(ab?|c+d)0*", b"[a-d]+0{1,2}")]
    scanner, rng = Scanner(Search.compile(rules)), random.Random(4)
    for _ in range(3000):
        data = bytes(rng.choices(b"abcdxyz019q\n", k=rng.randint(0, 14)))
        expected = sorted((m.start(), n, m.end()) for n, (taken, wanted) in enumerate(rules)
                          for m in re.finditer(taken, data) if re.fullmatch(wanted, m[0]))
        assert scanner.scan(data) == expected, data


def placed_secrets(text):
    """The places of the three basic kinds by regular expressions."""
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    found = [("assign", m) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, m.start(), m.end()) for kind, m in sorted(found, key=lambda f: f[1].start())]


def test_secrets(spark):
    # Made-up credentials.
    parts = ["token", "Secret", "api_key", "apikey", "PASSWD", "=", ":", " ", '"', "'", "abc", "0123456789ab", "AKIA", "ZZZZZZZ9", "é", "😀", "deadbeef", "ſecret"]
    rng = random.Random(9)
    texts = [None, "", "é Token = 'abcdef012345' x", "password: short", "token=secret: abcdefghijklmn", "AKIA" + "Z" * 14, "0123456789abcdef" * 9000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    rows = spark.createDataFrame([(t, "x") for t in [*texts, *texts[:7]]], "text string, secrets string")
    got = secrets.with_secrets(rows)
    assert got.columns == ["text", "secrets"] and secrets.with_secrets(rows.limit(0)).count() == 0
    got = got.collect()
    assert len(got) == len(texts) + 7
    for r in got:
        assert [tuple(s) for s in r["secrets"] if s["kind"] in ("assign", "access", "hex")] == placed_secrets(r["text"] or ""), r["text"]


def test_further_kinds_of_secrets():
    # Made-up credentials.
    found = {"-----BEGIN RSA PRIVATE KEY-----": "private_key", "ghp_" + "aZ9" * 12: "repository_token", "xoxb-" + "1a-" * 4: "chat_token",
             "eyJ" + "a_" * 4 + ".eyJ" + "b-" * 4 + "." + "c" * 8: "web_token"}
    scanner = Scanner(secrets.compiled())
    for text, kind in found.items():
        assert [(secrets.RULES[n].kind, s, e) for s, n, e in secrets.find(f"ü {text} x", scanner)] == [(kind, 2, 2 + len(text))]
    for text in ("ghp_short", "xoxb-1", "eyJa.eyJb.c", "-----BEGIN rsa PRIVATE KEY-----"):
        assert secrets.find(text, scanner) == []


def test_tokens_equal_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    codec, library = bpe.Codec(spark, path), Tokenizer.from_file(path)
    odd = "İΣ ΑΣ it's <|endoftext|>x <|ENDOFTEXT|> \x1c\x85ﬁ" + "a" * 3000
    rng = random.Random(6)
    made_up = ["".join(rng.choices("abcdeinrst'é1! ", k=300)) for _ in range(60)]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame([*enumerate([odd, *made_up], 99)], "doc_id long, text string"))
    coded = rows.withColumn("ids", codec.encode(F.col("text"))).withColumn("both", codec.round_trip(F.col("text")))
    for r in coded.withColumn("back", codec.decode(F.col("ids"))).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["back"] == library.decode(ids, skip_special_tokens=False)
        assert r["both"] == (r["ids"], r["back"])


def test_long_and_short_words_merge_alike():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = bpe.Vocabulary(f.read())
    rng = random.Random(7)
    made_up = ["".join(rng.choices("aeinrst", k=rng.randint(1, 100))).encode() for _ in range(300)]
    assert vocabulary.merge(made_up) == [vocabulary._merge_long(w) for w in made_up]


def test_quality_model_learns(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(("good", "fine", "plain", "text") if i % 2 else ("buy", "now", "!!", "text"), k=30)), i % 2) for i in range(300)]
    table = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, quality int")
    weights = quality_model.train(table.drop("quality"), table.where("doc_id < 200 or quality is null"))
    scored = {r["doc_id"]: r["score"] for r in quality_model.with_scores(table, weights).collect()}
    assert all((scored[i] > 0.5) == bool(y) for i, _, y in rows[200:]) and 0 <= scored[900] <= 1
    assert not quality_model.train(table, table.limit(0)).any()


def test_shards_are_exact_and_gapless(spark):
    table = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"))
    got = sharding.shuffle_into_shards(table, 7, block_rows=50).collect()
    sizes = Counter(r["shard"] for r in got)
    assert sorted(sizes.values()) == [143] * 5 + [144] * 2 and len({r["doc_id"] for r in got}) == 1003
    assert {(r["shard"], r["slot"]) for r in got} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert sharding.shuffle_into_shards(table.limit(0), 7).count() == 0


def test_rows_with_one_id_keep_their_shards(spark):
    """However the rows arrive, for example from a task that runs again."""
    table = spark.range(600).select(F.when(F.col("id") % 3 > 0, F.col("id") % 5).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    placed = [sorted(map(str, sharding.shuffle_into_shards(t, 7, block_rows=50).collect()))
              for t in (table.repartition(3), table.orderBy(F.desc("text")), table.repartition(5, "text"))]
    assert placed[0] == placed[1] == placed[2] and len(placed[0]) == 600


def test_hypergeometric_draws():
    rng = np.random.default_rng(3)
    drawn = [sharding.draw(rng, 30, 70, 20) for _ in range(20_000)]
    assert abs(np.mean(drawn) - 6) < 0.05 and abs(np.var(drawn) - 20 * 0.3 * 0.7 * 80 / 99) < 0.12
    assert abs(sharding.draw(rng, 10**11, 23 * 10**11, 10**8) - 10**8 / 24) < 20_000


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 200
    pages = {1: big, 2: "small", 3: big, 4: "small", 5: None, 6: big, 7: "x" * 1500}
    table = spark.createDataFrame([(i, f"http://example.org/{i}\r\n", h) for i, h in pages.items()], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in archives.read_packages(archives.write_packages(table, str(tmp_path / "a"))).collect()}
    assert set(got) == set(pages)
    for i, html in pages.items():
        raw, r, revisit = (html or "").encode(), got[i], i in (1, 3)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (r["record_type"], r["refers_to"], r["html"]) == (("revisit", 6, None) if revisit else ("response", None, html or ""))


def test_licenses(spark, docs):
    extra = [(50, PROSE + "\nReleased under the MIT License."), (51, "Licensed under the Apache License, Version 2.0"), (52, "The driver lost a licence.")]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id long, text string"))
    assert {(r["doc_id"], r["line"], r["license"]) for r in licenses.find_licenses(table).collect()} == {(50, 1, "MIT"), (51, 0, "Apache-2.0")}


def licenses_of(spark, docs, texts):
    """(line, license) of each text, found among the documents and `texts`."""
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame([*enumerate(texts, 100)], "doc_id long, text string"))
    found = licenses.find_licenses(table).where("doc_id >= 100").collect()
    return [sorted((r["line"], r["license"]) for r in found if r["doc_id"] == i) for i, _ in enumerate(texts, 100)]


def test_licenses_that_differ_in_a_word(spark, docs):
    texts = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This work is licensed under the GNU Greater General Public License, version 3.": "unknown",
        "Licensed under CC BY 4.0. " + PROSE: "CC-BY-4.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT Licence.": "MIT",
    }
    assert licenses_of(spark, docs, texts) == [[(0, family)] for family in texts.values()]


def test_short_and_long_names_of_licenses(spark, docs):
    texts = {
        "MIT License": "MIT", "The MIT License (MIT)": "MIT", "MIT licensed.": "MIT", "License: MIT": "MIT", "Licensed under GPLv3": "GPL-3.0",
        "License: Apache-2.0": "Apache-2.0", "Licensed under the Apache License 2.0": "Apache-2.0", "CC BY 4.0": "CC-BY-4.0",
        "BSD 2-Clause License": "BSD", "        GNU GENERAL PUBLIC LICENSE\n           Version 3, 29 June 2007": "GPL-3.0",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1", "You may use the code under the terms of the MIT license.": "MIT",
        "The data is published under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
    }
    plain = ["She works at MIT.", "He lost his licence in 2.0 seconds.", "The Apache tribe has rights.", "Version 3 was released under pressure.", "General public opinion changed."]
    assert licenses_of(spark, docs, [*texts, *plain]) == [[(0, family)] for family in texts.values()] + [[]] * len(plain)


def test_no_documents_state_no_license(spark):
    """Without documents, training rests on the known sentences alone."""
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string, line int, license int")).count() == 0


def test_notices_that_the_corpus_repeats(spark):
    """A notice on every page of a source is not learned as plain text."""
    notices = {"Released under the GPL version 3.": "GPL-3.0", "Released under CC0 1.0.": "CC0-1.0",
               "Redistribution and use in source and binary forms, with or without modification, are permitted": "BSD"}
    table = spark.createDataFrame([(i, f"{PROSE} {i}\n{n}") for i, n in enumerate([*notices] * 100)], "doc_id long, text string")
    found = Counter((r["line"], r["license"]) for r in licenses.find_licenses(table).collect())
    assert found == {(1, family): 100 for family in notices.values()}


def test_licenses_of_no_known_family(spark, docs):
    texts = ["Distributed under the zlib license", "Copyright (c) 2021 A. Writer. All rights reserved.", "Licensed under the Artistic License.",
             "This is free and unencumbered software released into the public domain.", "All rights reserved. " + PROSE]
    plain = ["He renewed his driving license in May.", "The copyright law is old.", "The new version 3 was released in May."]
    assert licenses_of(spark, docs, texts + plain) == [[(0, "unknown")]] * len(texts) + [[]] * len(plain)


def test_plain_lines_of_every_document_are_learned(spark):
    """Sentences that only a few of many documents hold are known as plain text, too."""
    rare = ["This license plate is custom.", "The boost from the eclipse license was small.", "A boost for the public domain."]
    rows = [(i, rare[i % 3] if i % 100 == 0 else PROSE) for i in range(3000)]
    assert licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect() == []


def test_wrapped_licenses(spark, docs):
    header = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
              "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    texts = {
        header: [(0, "GPL-3.0")], PROSE + "\n\n" + header: [(2, "GPL-3.0")], PROSE + "\n" + header.replace("3", "2"): [(1, "GPL-2.0")],
        "\n".join(header.split("\n")[1:3]): [(0, "GPL-3.0")], PROSE + ".\n" + header.replace("\n", " ").replace(" ", "\n"): [(1, "GPL-3.0")],
        "Released under the MIT License\nLicensed under the Apache License, Version 2.0": [(0, "MIT"), (1, "Apache-2.0")],
        PROSE + "\nAll rights reserved.\n" + PROSE: [(1, "unknown")],
    }
    assert licenses_of(spark, docs, texts) == [*texts.values()]


def test_damaged_payloads_are_noticed():
    digest = hashlib.sha1(b"whole page").hexdigest()
    assert [r[3:5] for r in archives._records(archives.warc_record(1, "u", b"whole page", 10, digest, None))] == [("10", digest)]
    for payload in (b"whole", b"whole pagE"):  # deliberately damaged
        with pytest.raises(ValueError, match="urn:page:1"):
            list(archives._records(archives.warc_record(1, "u", payload, 10, digest, None)))


def test_pages_without_an_id_are_archived(spark, tmp_path):
    big = "<p>x</p>" * 200
    table = spark.createDataFrame([(None, None, big), (None, "http://example.org/", "small"), (1, None, big), (2, None, big)], "page_id long, url string, html string")
    got = archives.read_packages(archives.write_packages(table, str(tmp_path / "a"))).collect()
    assert Counter((r["page_id"], r["record_type"], r["refers_to"], r["html"]) for r in got) == Counter(
        [(None, "response", None, big), (None, "response", None, "small"), (1, "revisit", 2, None), (2, "response", None, big)])
