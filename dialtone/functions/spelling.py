"""Folding the spellings of a name onto one."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The departments by their spelling in small letters, and the ways the Netherlands is written.
DEPARTMENTS = {"it": "IT", "marketing": "Marketing", "finance": "Finance", "hr": "HR", "games": "Games"}
NETHERLANDS = ("netherlands", "nederland", "nl")
COUNTRIES = dict.fromkeys(NETHERLANDS, "Netherlands") | {
    "belgium": "Belgium",
    "germany": "Germany",
    "france": "France",
    "luxembourg": "Luxembourg",
}


def plain(c: str | Column) -> Column:
    """Text without white space at its ends (no-break spaces too) and with A to Z in small letters."""
    stripped = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)


def canonical(c: str | Column, names: dict[str, str]) -> Column:
    """The name that ``c`` spells, by the ``plain`` spellings in ``names``; other text stays as it is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*(F.when(plain(c) == spelling, F.lit(name)) for spelling, name in names.items()), c)


def one_spelling(c: str | Column) -> Column:
    """Text in small letters with single spaces between words; null if nothing is left."""
    c = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.nullif(F.lower(F.trim(c)), F.lit(""))
