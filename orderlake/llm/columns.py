"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a longest run without the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def others(df: DataFrame, *names: str) -> list[Column]:
    """The columns of `df` but those named like an operator's own output, which replaces them."""
    taken = {n.lower() for n in names}
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]


def using(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once per row, without a column of its own being written and copied."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
