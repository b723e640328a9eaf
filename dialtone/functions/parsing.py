"""Typing values that people typed.

Uploads carry every field as text. These expressions accept only well-formed
values and turn everything else into NULL, with no exception under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space that a value may carry.
_EDGE_SPACE = r"^\s+|\s+$"
# One or more ASCII digits.
ID_PATTERN = r"^[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Text without leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(_c(c), _EDGE_SPACE, "")


def is_blank(c) -> Column:
    """True for NULL or white space only."""
    c = _c(c)
    return c.isNull() | (strip_space(c) == "")


def parse_id(c) -> Column:
    """A positive 64-bit id from digits (leading zeros allowed), else NULL; zero is no id."""
    s = strip_space(c)
    value = s.try_cast("bigint")
    return F.when(s.rlike(ID_PATTERN) & (value > 0), value)


def parse_amount(c) -> Column:
    """A finite double from a plain or exponent decimal, else NULL.

    Thousands separators, decimal commas, currency signs, 'NaN', '-' and ''
    give NULL, as does a value too large for a double.
    """
    s = strip_space(c)
    v = s.try_cast("double")
    return F.when(s.rlike(AMOUNT_PATTERN) & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)
