"""Finding licence notices and telling their family.

A paragraph is a line, or all lines over which a sentence is wrapped. One logistic
regression over hashed words and word pairs tells for every paragraph how likely it
names each known family, a licence of no known family, or none. It learns from
wordings that combine the families' names with the phrases by which works state a
licence, and from plain text: built-in sentences, and all lines of the corpus without
those that resemble a known notice. Words and pairs that occur in none of the known
sentences are no features, so a notice is found next to any amount of prose, and lines
with the same features are learned as one.

The likeliest family is reported if the paragraph holds one of the family's notices:
most of its word pairs, and all with the words that tell licences apart. "GNU Lesser
General" lacks the pair "GNU General", and "BY-SA 4.0" the pair "BY 4". Else the licence
is unknown, and reported only if it is more certain than any plain line of the corpus
that was kept from the training.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import cycle

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.jsonvalue import fenced
from orderlake.llm.columns import using
from orderlake.session import checkpoint_root

NONE, UNKNOWN = "none", "unknown"


@dataclass(frozen=True)
class Wordings:
    """How works name a licence: by `names` in a sentence, by `marks` after a keyword, or by `terms` of its own text."""

    names: tuple[str, ...]
    marks: tuple[str, ...] = ()
    terms: tuple[str, ...] = ()

    def notices(self) -> list[str]:
        """What confirms the family. A mark alone may be an ordinary word, so it needs its keyword."""
        return [*self.names, *(f.format(m) for m in self.marks for f in _MARKED), *self.terms]

    def sentences(self) -> list[str]:
        named = [f.format(n) for n in self.names for f in _NAMED]
        return [*named, *self.notices(), *(t for n in self.terms for t in _shortened(n))]


_NAMED = ("Released under the {}.", "Licensed under the {}.", "Distributed under the {}", "This work is licensed under a {}.", "Available under {}.",
          "This project is licensed under the terms of the {}.", "License: {}", "{}. See the LICENSE file for details.")
_MARKED = ("License: {}", "Licensed under {}", "Released under {}", "SPDX-License-Identifier: {}", "{} licensed", "under the {} license")


def _shortened(sentence: str) -> list[str]:
    """The sentence without each one of its words."""
    words = sentence.split()
    return [" ".join(words[:i] + words[i + 1:]) for i in range(len(words))]


def _gnu(name: str, short: str, version: str) -> Wordings:
    full = version if "." in version else version + ".0"
    terms = f"under the terms of the GNU {name} as published by the Free Software Foundation, either version {version}"
    return Wordings(
        (f"GNU {name}, version {version}", f"GNU {name} v{version}", f"GNU {name} {full}", f"{short} version {version}", f"{short} v{version}", f"{short}-{full}"),
        (f"{short}v{version}", f"{short}-{full}", f"{short}-{full}-only", f"{short}-{full}-or-later"),
        (terms, f"This program is free software: you can redistribute it and/or modify it {terms} of the License, or (at your option) any later version."))


def _creative_commons(short: str, name: str) -> Wordings:
    return Wordings((f"CC {short} 4.0", f"Creative Commons {name} 4.0 International License", f"Creative Commons {name} 4.0"), (f"CC-{short}-4.0",))


FAMILIES = {
    "MIT": Wordings(("MIT License", "The MIT License (MIT)"), ("MIT",),
                    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",)),
    "Apache-2.0": Wordings(("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0"), ("Apache-2.0", "Apache 2")),
    "GPL-3.0": _gnu("General Public License", "GPL", "3"),
    "GPL-2.0": _gnu("General Public License", "GPL", "2"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1"),
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3"),
    "BSD": Wordings(("BSD License", "3-Clause BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause", "BSD-2-Clause"), ("BSD",),
                    ("Redistribution and use in source and binary forms, with or without modification, are permitted",)),
    "MPL-2.0": Wordings(("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"), ("MPL-2.0",),
                        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",)),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC0-1.0": Wordings(("CC0 1.0", "CC0 1.0 Universal"), ("CC0-1.0", "CC0"),
                        ("To the extent possible under law, the author has waived all copyright and related rights to this work.",)),
    UNKNOWN: Wordings(
        ("zlib license", "Boost Software License, Version 1.0", "Eclipse Public License", "custom license", "accompanying license", "license", "license agreement"), (),
        ("All rights reserved. Use is subject to license terms.", "This work is licensed under its own license, see the license file.", "All rights reserved.",
         "Copyright (c) by the author. All rights reserved.", "This is free and unencumbered software released into the public domain.",
         "This work is dedicated to the public domain.", "See the LICENSE file for the terms of use.")),
}
#: Sentences that use the words of notices and state no licence.
PLAIN = (
    "She has a driving license.", "The doctor lost the license to practise.", "You need a license to fish in this river.",
    "The city gave the bar a new license.", "A license costs ten dollars.", "The court ruled on copyright and related rights.",
    "Copyright is a part of the law.", "All people have the same rights.", "The table was reserved for two.", "The best seats are reserved.",
    "The book was released in May.", "The album was released under another name.", "A new version of the software was released to the public.",
    "The terms of the contract are subject to change.", "The software is free of charge.", "The park is open to the public.",
    "This work is the best of the author.", "The file is in the source folder.", "Permission was granted to the pilot.", "Version 2.0 is out.",
    "The goods were distributed under the supervision of the army.", "Either version of the story may be true.",
    "He renewed his license in the spring.", "The students of MIT built a robot.", "The Apache people live in the south.", "BSD is an operating system.",
    "The GNU project began in 1983.", "Version 3 of the program was released.", "The tickets are available under this number.", "See the file for details.",
)
CLASSES = (NONE, *FAMILIES)
#: Share of a notice's word pairs that confirms its family, and from which on a line of the corpus isn't plain text.
MIN_SIMILARITY = 0.75
MIN_RESEMBLANCE = 0.4
#: Words that tell licences apart: names, and all with a digit.
_TELLING = re.compile(r".*\d.*|mit|apache|bsd|mozilla|gnu|[al]?gpl|lesser|affero|cc|nc|sa|nd|attribution|noncommercial|sharealike|noderivatives")
_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def _split(text: str) -> list[str]:
    return [w for w in re.split(r"[\W_]+", text.lower().replace("licenc", "licens")) if w]


def _pairs(text: str) -> list[str]:
    words = _split(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _sentences() -> list[tuple[str, int]]:
    """All known sentences with the number of their class; notices also next to plain text, which must not hide them."""
    plain = [(s, 0) for p in PLAIN for s in (p, *_shortened(p))]
    stated = [(s, CLASSES.index(family)) for family, wordings in FAMILIES.items() for s in wordings.sentences()]
    return plain + stated + [(f"{s} {p}", label) for (s, label), p in zip(stated, cycle(PLAIN))]


#: The words and pairs of all known notices and plain sentences.
GRAMS = sorted({g for s in (*PLAIN, *(s for w in FAMILIES.values() for s in w.sentences())) for g in (*_split(s), *_pairs(s))})


def _plain_words(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _known(paragraphs: DataFrame) -> DataFrame:
    """Adds `words` and `pairs` of neighbours to rows with `paragraph`: those that a known sentence holds, too."""
    words = F.split(_plain_words(F.col("paragraph")), _BETWEEN_WORDS)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs").transform(paragraphs.withColumn("words", words))
    return pairs.withColumns({c: F.expr(f"filter({c}, g -> g in ({str(GRAMS)[1:-1]}))") for c in ("words", "pairs")})


def _featured(known: DataFrame) -> DataFrame:
    """Replaces `words` by `features`: which words and pairs there are."""
    vectors = CountVectorizerModel.from_vocabulary(GRAMS, inputCol="grams", outputCol="features", binary=True)
    return fenced(vectors.transform(known.withColumn("grams", F.concat("words", "pairs"))).drop("words", "grams"))


def _constant(value: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


@dataclass(frozen=True)
class LicenseModel:
    """A trained classifier, and the certainty that a licence of no known family needs."""

    classifier: LogisticRegressionModel
    threshold: float


def _classified(featured: DataFrame, classifier: LogisticRegressionModel) -> DataFrame:
    """Adds `chances` by class and `certainty`, the chance that any licence is stated."""
    chances = fenced(classifier.transform(featured).select(*featured.columns, vector_to_array("probability").alias("chances")))
    return chances.withColumn("certainty", 1 - F.get("chances", F.lit(0)))


def _plain_lines(docs: DataFrame, text_col: str) -> DataFrame:
    """Known `words` and `pairs` of all lines that resemble no notice; each combination once."""
    lines = _known(docs.select(F.explode(F.split(text_col, "\n")).alias("paragraph")))
    alike = lines.select(*(F.array_sort(F.array_distinct(c)).alias(c) for c in ("words", "pairs"))).distinct().checkpoint()
    notices = alike.select("pairs").distinct().repartition(docs.sparkSession.sparkContext.defaultParallelism)  # few bytes, much work
    closest = fenced(notices.withColumn("closest", _closest()))
    return alike.join(closest.where(F.col("closest.similarity") >= MIN_RESEMBLANCE), "pairs", "left_anti")


def train(docs: DataFrame, text_col: str = "text") -> LicenseModel:
    """Learns from the known sentences and all plain lines of the documents, which together weigh no more than the sentences."""
    checkpoint_root(docs.sparkSession)
    held_out = F.pmod(F.xxhash64("words", "pairs"), F.lit(5)) == 0
    plain = _featured(_plain_lines(docs, text_col).withColumn("held_out", held_out)).checkpoint()
    sentences = _sentences()
    weight = min(1.0, len(sentences) / max(1, plain.count()))
    known = _constant([{"paragraph": s, "label": label} for s, label in sentences], "array<struct<paragraph: string, label: int>>")
    stated = _featured(_known(docs.sparkSession.range(1).select(F.inline(known)))).select("features", "label", F.lit(1.0).alias("weight"))
    training = plain.where("not held_out").select("features", F.lit(0).alias("label"), F.lit(weight).alias("weight")).unionByName(stated)
    classifier = LogisticRegression(maxIter=40, regParam=1e-4, family="multinomial", weightCol="weight").fit(training)
    wrong = _classified(plain.where("held_out"), classifier).agg(F.max("certainty")).first()[0]
    return LicenseModel(classifier, max(0.5, wrong or 0.0))


def _closest(family: Column | None = None) -> Column:
    """The known notice, of `family` if given, that the paragraph's `pairs` hold most of: (confirmed, similarity, shared, pairs)."""
    known = [{"family": name, "pairs": _pairs(n), "telling": [p for p in _pairs(n) if any(map(_TELLING.fullmatch, p.split()))]}
             for name, wordings in FAMILIES.items() for n in wordings.notices() if _pairs(n)]
    notices = _constant(known, "array<struct<family: string, pairs: array<string>, telling: array<string>>>")

    def compared(notice: Column) -> Column:
        shared = F.size(F.array_intersect(notice["pairs"], F.col("pairs")))
        similarity = shared / F.size(notice["pairs"])
        told = (notice["family"] != UNKNOWN) & (F.size(F.array_except(notice["telling"], F.col("pairs"))) == 0)
        return F.struct((told & (similarity >= MIN_SIMILARITY)).alias("confirmed"), similarity.alias("similarity"),
                        shared.alias("shared"), notice["pairs"].alias("pairs"))

    return F.array_max(F.transform(notices if family is None else F.filter(notices, lambda n: n["family"] == family), compared))


def _paragraphs(text: Column) -> Column:
    """(line, lines, paragraph) of each line, and of all lines that a sentence or a run without blank lines joins."""

    def last(lines: Column, at: Column) -> Column:
        """Whether a sentence ends with the line, or a blank line or none follows."""
        line = F.rtrim(F.get(lines, at))
        return F.substring(line, -1, 1).isin("", ".", "!", "?") | (F.trim(F.coalesce(F.get(lines, at + 1), F.lit(""))) == "")

    def joined(lines: Column, ends: Column) -> Column:
        def run(end: Column, k: Column) -> Column:
            start = F.when(k == 0, 0).otherwise(F.get(ends, k - 1) + 1)
            return F.struct(start.alias("line"), (end - start + 1).alias("lines"), F.array_join(F.slice(lines, start + 1, end - start + 1), "\n").alias("paragraph"))

        single = F.transform(lines, lambda x, at: F.struct(at.alias("line"), F.lit(1).alias("lines"), x.alias("paragraph")))
        return F.concat(single, F.filter(F.transform(ends, run), lambda r: r["lines"] > 1))

    def both(lines: Column) -> Column:
        return using(F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda at: last(lines, at)), lambda ends: joined(lines, ends))

    return using(F.split(text, "\n"), both)


def _lines_before(paragraph: Column, pairs: Column) -> Column:
    """How many lines of a paragraph come before the first of the notice's `pairs`, which may itself lie across two lines."""
    lines = F.regexp_replace(F.concat(F.lit(" "), _plain_words(paragraph)), r"[^\p{L}\p{N}\n]+", " ")
    lines = F.regexp_replace(lines, " ?\n ?", "\n")

    def before(text: Column) -> Column:
        flat = F.translate(text, "\n", " ")
        places = F.filter(F.transform(pairs, lambda p: F.instr(flat, F.concat(F.lit(" "), p))), lambda at: at > 0)
        return F.size(F.split(F.substring(text, F.lit(1), F.coalesce(F.array_min(places), F.lit(0))), "\n")) - 1

    return using(lines, before)


def _apart(found: Column) -> Column:
    """The best of the found paragraphs of a text that share no line: known families first, by the words they explain."""

    def add(kept: Column, new: Column) -> Column:
        shares = F.exists(kept, lambda k: (k["line"] < new["line"] + new["lines"]) & (new["line"] < k["line"] + k["lines"]))
        return F.when(shares, kept).otherwise(F.concat(kept, F.array(new)))

    return F.aggregate(F.sort_array(found, asc=False), F.slice(found, 1, 0), add)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: LicenseModel | None = None) -> DataFrame:
    """One row per paragraph that states a licence: id, `line` (from 0) where it starts, `license`, `certainty`, `similarity`.

    `license` is a family, or "unknown" where no known notice confirms one. A line states one licence at most. Null and
    empty texts state none. Repeated rows are scanned one by one; no rows give no rows.
    """
    model = model or train(docs, text_col)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    paragraphs = numbered.select("row", "id", F.inline(_paragraphs(F.col("text"))))
    stated = _classified(_featured(_known(paragraphs)), model.classifier).where(F.col("certainty") >= 0.5)
    families = F.slice("chances", 2, len(FAMILIES))
    likeliest = F.get(F.array(*map(F.lit, FAMILIES)), (F.array_position(families, F.array_max(families)) - 1).cast("int"))
    guessed = fenced(stated.select("row", "id", "line", "lines", "paragraph", "pairs", "certainty", likeliest.alias("family")))
    compared = fenced(guessed.withColumn("closest", _closest(F.col("family"))))
    confirmed = F.col("closest.confirmed")
    before = F.when(confirmed & (F.col("lines") > 1), _lines_before(F.col("paragraph"), F.col("closest.pairs"))).otherwise(0)
    found = fenced(compared.where(confirmed | (F.col("certainty") > model.threshold)).withColumn("before", before))
    ranked = F.struct(confirmed.alias("confirmed"), F.when(confirmed, F.col("closest.shared")).alias("shared"),
                      F.when(~confirmed, F.col("certainty")).alias("doubtful"), (F.col("before") - F.col("lines")).alias("short"),
                      (F.col("line") + F.col("before")).alias("line"), (F.col("lines") - F.col("before")).alias("lines"),
                      F.when(confirmed, F.col("family")).otherwise(UNKNOWN).alias("license"), "certainty", "closest.similarity")
    texts = found.groupBy("row").agg(F.first("id").alias("id"), F.collect_list(ranked).alias("found"))
    return texts.select("id", F.inline(_apart(F.col("found")))).select(F.col("id").alias(id_col), "line", "license", "certainty", "similarity")
