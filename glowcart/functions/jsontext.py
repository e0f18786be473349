"""Strict reading of JSON objects held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Closes the envelope that a text is read in; a text that closes it early leaves it out.
_END = "glowcart_end_of_text"


def field_list(schema: T.StructType) -> str:
    """The fields of a schema as they stand inside ``struct<...>``."""
    return schema.simpleString()[len("struct<") : -1]


def wrapped_object(text: Column, fields: str) -> Column:
    """``text`` read as the only entry of the array ``object`` in a struct; see :func:`unwrapped`.

    Spark's reader stops after the first JSON value and ignores what follows.
    Inside an enclosing array, anything after the value is an error or a
    second entry.  A text that closes the array itself is no value of an
    object either, which is tried only where a brace precedes a bracket.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = lambda before, after, schema: F.from_json(F.concat(F.lit(before), text, F.lit(f'{after},"{_END}":true}}')), f"{schema}{_END} boolean", options)
    closing = text.rlike(r"\}\s*\]") & read('{"object":', "", "")[_END].isNull()
    return F.when(~closing, read('{"object":[', "]", f"object array<struct<{fields}>>, "))


def unwrapped(wrapped: str) -> Column:
    """The object in a column made by :func:`wrapped_object`, null unless the whole text was one JSON object."""
    entries = F.col(f"{wrapped}.object")
    return F.when(F.col(f"{wrapped}.{_END}") & (F.size(entries) == 1), F.get(entries, F.lit(0)))
