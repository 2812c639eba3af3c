"""Quality rules as a ledger of failure bits.

`ledger` measures every text once and stores, per document, the measurements
and one bit for each failed rule. A policy is a named set of rules: applying
one, comparing two, or asking what a rule alone rejects are bit operations on
the stored ledger and never read a text again.

Null texts count as empty. An empty table gives an empty ledger. Repeated rows
are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import WORD, others, using

WINDOW = 8
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

#: Rule name -> condition under which a document fails it. A rule's bit is its place in this table; add new rules at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "4 * n_symbols > n_words",
    "capitals": "3 * n_capitals > word_chars",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
}

#: Policy version -> the rules it enforces.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def _joined(hashes: Column, distance: int) -> Column:
    """Hashes of runs twice as long. The last runs lack words; their hashes equal no whole run's."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + distance), F.lit(distance)))


def _repeated(windows: Column) -> Column:
    """Ascending positions of the windows that occur twice or more."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def same(s: Column, x: Column, i: Column) -> Column:
        return F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))

    return using(placed, lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1)), lambda x: x["i"])))


def _covered(positions: Column) -> Column:
    """Words covered by the windows at these ascending positions; a word in several windows counts once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def step(acc: Column, p: Column) -> Column:
        return F.struct((p + WINDOW).alias("end"), (acc["n"] + p + WINDOW - F.greatest(acc["end"], p)).alias("n"))

    return F.aggregate(positions, start, step, lambda acc: acc["n"])


def _repeat_words(words: Column) -> Column:
    """Words in 8-word windows that the text holds twice or more."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _covered(_repeated(windows))).otherwise(0)

    return using(hashed, lambda one: using(_joined(one, 1), lambda two: using(_joined(two, 2), lambda four: using(
        _joined(four, 4), count))))


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents' other columns, the measurements, and `failed_rules` (one bit for each failed rule).

    Windows are compared by 64-bit hashes of their words' hashes within one text.
    """
    out = (*MEASUREMENTS, "failed_rules")
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(WORD)))
    measured = docs.withColumns({"__words": words, "__lines": lines})
    values = {
        "n_words": F.size("__words"),
        "word_chars": F.length(F.array_join("__words", "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": _repeat_words(F.col("__words")),
    }
    kept = others(docs, *out)
    measured = measured.select(*kept, *(values[m].cast("long").alias(m) for m in MEASUREMENTS))
    bits = sum((F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failed_rules", bits.cast("long"))


def passes(policy: str, failed_rules: str = "failed_rules") -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col(failed_rules).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that only it rejects.

    One row per rule (rule, failed, rejected_by_it_alone), from one pass of counts over the ledger.
    """
    mask = policy_mask(policy)
    enforced = F.col("failed_rules").bitwiseAND(F.lit(mask))
    names = POLICIES[policy]
    bit = {rule: 1 << i for i, rule in enumerate(RULES)}
    counts = rows.agg(*(F.count_if(enforced.bitwiseAND(F.lit(bit[r])) != 0).alias(f"f_{r}") for r in names),
                      *(F.count_if(enforced == bit[r]).alias(f"o_{r}") for r in names))
    entries = F.array(*(F.struct(F.lit(r).alias("rule"), F.col(f"f_{r}").alias("failed"),
                                 F.col(f"o_{r}").alias("rejected_by_it_alone")) for r in names))
    return counts.select(F.inline(entries))
