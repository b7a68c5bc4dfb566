"""Words of a text as Spark expressions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  The same runs come out of `bytes.split()` in
Python, so both kinds of operators count alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAP = r"[ \t-\r]+"


def words(text: Column) -> Column:
    """The words of `text` in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")
