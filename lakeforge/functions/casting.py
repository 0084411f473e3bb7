"""Lenient text-to-number conversion: unreadable text becomes null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, and optionally a dot with more digits ('12.7').
INTEGER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A decimal or scientific number ('3.5', '.5', '1e3'); no 'NaN', 'Infinity' or '1.5d'.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def lenient_int(text: Column) -> Column:
    """Integer part of a plain number in ``text`` if it fits 32 bits, else null.

    '12.7' gives 12; '1,234', '1e3', '' and 'n/a' give null.
    """
    t = strip_whitespace(text)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(INTEGER_TEXT), whole.try_cast("int"))


def lenient_double(text: Column) -> Column:
    """``text`` read as a decimal or scientific number, else null ('2,5', '<0.1')."""
    t = strip_whitespace(text)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))
