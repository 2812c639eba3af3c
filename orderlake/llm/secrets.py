"""Finding credentials in texts.

One automaton for all rules (see `automaton`) passes over every byte of a text
once and tells where matches begin. From there the rule's own automaton reads on
to the end of the match, so only bytes of credentials are read twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.automaton import Scanner, Search
from orderlake.llm.columns import others


@dataclass(frozen=True)
class Rule:
    """A kind of credential: what a match takes, and what the whole match must look like to be one (by default alike).

    Long counts belong into `wanted`: in `taken`, those of different rules would multiply the states of the automaton.
    """

    kind: str
    taken: str
    wanted: str = ""


_NAMES = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in w)
                  for w in ("password", "passwd", "secret", "token", "api_?key"))
_ASSIGN = rf"""({_NAMES})["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""

RULES = (
    Rule("assign", _ASSIGN + "+", _ASSIGN + "{12,}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", "gh[pousr]_[A-Za-z0-9]+", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


@lru_cache(maxsize=4)
def compiled(rules: tuple[Rule, ...] = RULES) -> Search:
    """The automata of all rules; built once, on the driver."""
    return Search.compile([(r.taken.encode(), (r.wanted or r.taken).encode()) for r in rules])


def find(text: str | None, scanner: Scanner) -> list[tuple[int, int, int]]:
    """(start, number of the rule, end) of every secret, sorted; code points, end exclusive."""
    data = (text or "").encode("utf-8", "surrogatepass")
    found = scanner.scan(data)
    if not found or data.isascii():
        return found
    points = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)]).tolist()  # before each byte
    return [(points[start], n, points[end]) for start, n, end in found]


def with_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents and `secrets`, an array of (kind, start, end) by start, then in the order of the rules.

    It is empty for a null or empty text. Repeated rows are scanned one by one; no rows give no rows.
    """
    search = compiled(rules)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def secrets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(search)
        for texts in batches:
            yield texts.map(lambda t: [{"kind": rules[n].kind, "start": s, "end": e} for s, n, e in find(t, scanner)])

    return docs.select(*others(docs, "secrets"), secrets(F.col(text_col)).alias("secrets"))
