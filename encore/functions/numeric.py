"""Ratios and means with the rounding the reports promise.

Counts are exact integers, so ratios of counts are rounded exactly with
integer division and the remainder rather than through a floating-point
quotient (which can land a hair off a half-way point and round the wrong
way).  Rates are kept as 4-place doubles and averaged through their exact
integer count of 1/10,000ths, so a mean never depends on the order in which
partitions are summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capped_ratio(part: str | Column, whole: str | Column, cap: float = 1.0, places: int = 4) -> Column:
    """``min(part / whole, cap)`` rounded half-even; NULL when ``whole`` is 0 or NULL."""
    ratio = F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
    return F.bround(F.least(ratio, F.lit(cap)), places)


def half_even_div(num: str | Column, den: str | Column, places: int, scale: int = 1) -> Column:
    """``num * scale / den`` rounded half-even to ``places`` decimals, computed
    exactly on integers; NULL when ``den`` is 0 or NULL.  Both inputs must be
    integral (counts, sums of whole seconds, units of 1/10,000)."""
    whole = "decimal(38,0)"
    n = (_col(num).cast(whole) * F.lit(int(scale) * 10**places).cast("decimal(19,0)")).cast(whole)
    d = _col(den).cast(whole)
    an, ad = F.abs(n), F.nullif(F.abs(d), F.lit(0).cast(whole))
    r = an % ad
    q = ((an - r) / ad).cast(whole)
    rest = ad - r
    bump = (r > rest) | ((r == rest) & (q % 2 == 1))
    rounded = (q + F.when(bump, 1).otherwise(0)).cast("double")
    negative = (n < 0) != (d < 0)
    return F.when(negative, -rounded).otherwise(rounded) / F.lit(float(10**places))


def rate_units(rate: str | Column) -> Column:
    """A rate already rounded to 4 places as an exact integer of 1/10,000ths."""
    return F.round(_col(rate) * F.lit(10000)).cast("long")


def exact_mean_4(units_sum: str | Column, n: str | Column) -> Column:
    """Mean of 4-place rates from the sum of their 1/10,000ths and their count,
    rounded half-even to 4 places."""
    return half_even_div(units_sum, n, 0) / F.lit(10000.0)
