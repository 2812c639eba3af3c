"""Integers held as text, and the discount rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally minus-signed run of ASCII digits, nothing else (no spaces, signs or separators).
INTEGER_TEXT_PATTERN = r"^-?[0-9]+\z"


def integer_text(col: Column | str) -> Column:
    """The bigint value of text that is a plain decimal integer, else null (also on overflow)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), c.try_cast("bigint"))


def largest_discount(subtotal: Column | str) -> Column:
    """A fifth of an integer subtotal, rounded down, in integer arithmetic."""
    c = F.col(subtotal) if isinstance(subtotal, str) else subtotal
    rest = F.pmod(c, F.lit(5))
    return ((c - rest).cast("decimal(20, 0)") / 5).cast("bigint")
