"""Exact money arithmetic.

Money arrives as doubles with two decimals. Summing doubles makes the last bits
depend on partition order, so amounts are summed as decimals with six places
and rounded half up at the end. NaN and infinity count as missing; a finite
amount too large for the type (10^32 and above) fails the job rather than drop
out of a sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"


def money(c) -> Column:
    """A double amount as an exact decimal."""
    c = F.col(c) if isinstance(c, str) else c
    exact = c.try_cast(MONEY)
    finite = F.abs(c.cast("double")) < float("inf")
    too_large = F.raise_error(F.concat(F.lit("amount too large to sum exactly: "), c.cast("string"))).cast(MONEY)
    return F.when(exact.isNull() & finite, too_large).otherwise(exact)


def money_out(c, places: int = 2) -> Column:
    """An exact decimal amount rounded half up and returned as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, places).cast("double")


def round2(c) -> Column:
    """Round half up to two places."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2)
