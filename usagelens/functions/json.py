"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def end_mark(text: Column) -> Column:
    """A number that `text` itself cannot hold but by accident."""
    return F.xxhash64(text)


def once(value: Column, use) -> Column:
    """`use(value)`, with `value` computed once however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_json_text(text: Column | str) -> Column:
    """`text` as a variant if it is exactly one JSON value, else NULL.

    Spark's parser stops after the first value and ignores what follows.  The text is
    therefore parsed as the first element of an array that an end mark closes: whatever
    follows a value breaks the array or moves the mark.
    """
    c = F.col(text) if isinstance(text, str) else text
    mark = end_mark(c)
    marked = F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), mark.cast("string"), F.lit("]")))
    return once(
        marked, lambda v: F.when(F.try_variant_get(v, "$[1]", "bigint") == mark, F.try_variant_get(v, "$[0]", "variant"))
    )
