"""Typed access to the free-form JSON `meta` column of an event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions.json import end_mark, once


def meta_fields(meta: Column | str, fields: dict[str, T.DataType]) -> Column:
    """Parse `meta` once into a struct of the named top-level keys.

    A key is NULL when `meta` is not exactly one JSON object, when the key is absent or
    a JSON null, or when its value is not of the asked type (a numeric key holding
    text is NULL).  Only the listed keys are materialised.  An end mark after the object
    tells whether other text follows it, as in `usagelens.functions.json`.
    """
    col = F.col(meta) if isinstance(meta, str) else meta
    mark = end_mark(col)
    keys = [T.StructField(k, t) for k, t in fields.items()]
    schema = T.ArrayType(T.StructType([*keys, T.StructField("_end_mark", T.LongType())]))
    text = F.concat(F.lit("["), col, F.lit(',{"_end_mark":'), mark.cast("string"), F.lit("}]"))
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    return once(parsed, lambda v: F.when(F.get(v, F.lit(1))["_end_mark"] == mark, F.get(v, F.lit(0))))


def whole_number(value: Column) -> Column:
    """A number read as a double, to the nearest whole number; NULL beyond 64 bits."""
    return F.round(value).try_cast("bigint")
