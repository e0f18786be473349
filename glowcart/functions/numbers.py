"""Lenient reading of numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def plain_decimal(text: Column) -> Column:
    """Text as a double when it is a plain decimal, else null (``n/a``, ``""``, ``1,5``)."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def finite(x: Column) -> Column:
    """``x`` when it is a finite number, else null.

    Spark's JSON reader turns the strings ``"NaN"`` and ``"Infinity"`` into
    doubles; neither is a JSON number, so they read as missing.
    """
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
