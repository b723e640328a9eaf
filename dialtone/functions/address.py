"""Splitting a free-text Dutch postal address into street, zip code and city.

The rules are positional and deliberately simple, so odd addresses give odd but
predictable parts:

- the address is split at every comma, empty parts kept, and each part loses
  surrounding U+0020 spaces (tabs stay);
- ``zip_code`` is the leftmost match of four ASCII digits, a space and two word
  characters anywhere in the untrimmed address, or ``''``;
- ``street_and_house_no`` is ``UNKNOWN`` when the first part is the zip code;
- ``city`` is the third part if there is one, else the second, else NULL.

Array lookups use ``get``, which gives NULL past the end, also with ANSI on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four ASCII digits, one space, two ASCII word characters (Java's \d and \w
# are ASCII-only).
ZIP_PATTERN = r"\d{4} \w{2}"

UNKNOWN_STREET = "UNKNOWN"


def _part(parts: Column, i: int) -> Column:
    return F.trim(F.get(parts, i))


def split_address(address, zip_pattern: str = ZIP_PATTERN) -> Column:
    """A struct ``(street_and_house_no, zip_code, city)``; all NULL for a NULL address."""
    address = F.col(address) if isinstance(address, str) else address
    parts = F.split(address, ",", -1)
    zip_code = F.regexp_extract(address, zip_pattern, 0)
    first = _part(parts, 0)
    street = F.when(first == zip_code, F.lit(UNKNOWN_STREET)).otherwise(first)
    city = F.coalesce(_part(parts, 2), _part(parts, 1))
    return F.struct(
        street.alias("street_and_house_no"),
        zip_code.alias("zip_code"),
        city.alias("city"),
    )
