"""Lenient number parsing with the store's rules for hand-typed values.

A value is trimmed of white space; '' and null read as 0; a decimal literal with an
optional exponent reads as its value; anything else (junk, hex, 'Infinity', or a
literal too large for a double) takes the caller's fallback. Integers round half
toward positive infinity, so 2.5 becomes 3 and -2.5 becomes -2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.functions.columns import ColumnOrName, to_col
from tillpoint.functions.text import clean_text

DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def parse_number(c: ColumnOrName, fallback: float | None = 0.0) -> Column:
    """Double value of a raw text field; `fallback` (None for null) when not a number."""
    t = clean_text(c)
    parsed = F.when(t == "", F.lit(0.0)).when(t.rlike(DECIMAL_LITERAL), t.try_cast("double"))
    fb = F.lit(fallback).cast("double")
    return F.when(_finite(parsed), parsed).otherwise(fb)


def is_number(c: ColumnOrName) -> Column:
    """True when the raw text parses to a finite number under the store's rules."""
    t = clean_text(c)
    parsed = F.when(t == "", F.lit(0.0)).when(t.rlike(DECIMAL_LITERAL), t.try_cast("double"))
    return F.coalesce(_finite(parsed), F.lit(False))


def round_half_up(x: ColumnOrName) -> Column:
    """Nearest whole number, halves toward positive infinity, as a long."""
    return F.floor(to_col(x).cast("double") + F.lit(0.5)).cast("long")


def parse_integer(c: ColumnOrName, fallback: int | None = 0) -> Column:
    """Whole number of a raw text field, rounded half up; `fallback` when not a number."""
    fb = None if fallback is None else float(fallback)
    return round_half_up(parse_number(c, fb))


def clamp(x: ColumnOrName, lo: float, hi: float) -> Column:
    """Limits a value to [lo, hi]; null stays null."""
    v = to_col(x)
    return F.when(v.isNull(), v).otherwise(F.least(F.greatest(v, F.lit(lo)), F.lit(hi)))
