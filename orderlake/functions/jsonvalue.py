"""Strict parsing of change messages into VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A string that ends the array a message is parsed inside, to detect text after the object.
SENTINEL = "\u0000"


def with_parsed_object(df: DataFrame, value_col: str = "value", out_col: str = "msg") -> DataFrame:
    """Add `out_col`: VARIANT of a value holding exactly one UTF-8 JSON object, else null.

    Spark's JSON parser stops after the first complete value and ignores what
    follows, so the text is parsed inside a two-element array whose second
    element is a sentinel string: any text after the object breaks the array or
    its length, and the object is the array's first element. Invalid UTF-8,
    duplicate keys, truncated text and non-object values all give null.

    The parse sits under a one-element `explode`, which Catalyst does not push
    filters through, so later predicates on the result never copy the parse:
    each message is parsed exactly once.
    """
    text = F.col(value_col).cast("string")
    wrapped = F.when(
        F.is_valid_utf8(text),
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"' + "\\u0000" + '"]'))),
    )
    w = "__wrapped"
    staged = df.select("*", F.explode(F.array(wrapped)).alias(w))
    # Once the array parses as exactly [value, sentinel], the value is an object
    # exactly when its text starts with `{` after JSON whitespace; testing the
    # text avoids materialising the object.
    first_is_object = text.rlike(r"^[ \t\r\n]*\{")
    sentinel_ok = F.try_variant_get(F.col(w), "$[1]", "string") == F.lit(SENTINEL)
    no_third = F.try_variant_get(F.col(w), "$[2]", "variant").isNull()
    obj = F.when(first_is_object & sentinel_ok & no_third, F.try_variant_get(F.col(w), "$[0]", "variant"))
    return staged.withColumn(out_col, obj).drop(w)


def fenced(df: DataFrame) -> DataFrame:
    """The same rows behind a one-row-per-row generator that filters are not pushed through.

    Catalyst pushes a filter below the projection that computes its columns by
    substituting their expressions, so an expensive derived column would be
    computed once for the filter and again for the output. `inline` of a
    one-element array keeps every later filter above the projection.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def variant_integer(v: Column, path: str) -> Column:
    """The bigint at `path` when it is a JSON integer (not a string, fraction or other type), else null."""
    sub = F.try_variant_get(v, path, "variant")
    return F.when(F.to_json(sub).rlike(r"^-?[0-9]+\z"), F.try_variant_get(v, path, "bigint"))


def variant_text(v: Column) -> Column:
    """A VARIANT scalar as text (strings unquoted); null for SQL or JSON null."""
    return F.try_variant_get(v, "$", "string")
