"""Success rates as percentages.

Rates divide first and then multiply by 100 in double arithmetic, which decides
the last digit after rounding (23 of 160 is 14.37, not 14.38). Division never
fails: a zero or missing denominator is handled explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_or_null(part, whole) -> Column:
    """Unrounded ``part / whole * 100``; NULL when ``whole`` is zero or NULL."""
    return F.try_divide(_c(part), _c(whole)) * F.lit(100)


def percent_or_zero(part, whole, places: int = 2) -> Column:
    """Rounded ``part / whole * 100`` when ``whole > 0``, else 0.0.

    NULL when ``part`` is NULL and ``whole > 0``. This is the pooled rate of a
    department: the two sums are taken first, each skipping its own NULLs.
    """
    part, whole = _c(part), _c(whole)
    return F.when(whole > 0, F.round(F.try_divide(part, whole) * F.lit(100), places)).otherwise(F.lit(0.0))


def row_rate(successful, made, places: int = 2) -> Column:
    """One agent's rounded success rate.

    NULL when ``successful`` is NULL; the rounded percentage when ``made > 0``;
    0.0 otherwise. Rates above 100 (bad counters) are kept as computed.
    """
    successful, made = _c(successful), _c(made)
    return (
        F.when(successful.isNull(), F.lit(None).cast("double"))
        .when(made > 0, F.round(F.try_divide(successful, made) * F.lit(100), places))
        .otherwise(F.lit(0.0))
    )
