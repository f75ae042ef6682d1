"""Exact rounding of ratios and means.

Rates are rounded half to even, like Python's ``round``. To make the result
independent of floating point, a ratio of two integers is rounded on the
integers themselves (quotient and remainder), and a mean of already rounded
percents is taken over integer hundredths.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentio.functions._util import col


def round_ratio_half_even(num, den, digits: int = 2) -> Column:
    """``num / den`` rounded to ``digits`` decimals, ties to even.

    ``num`` and ``den`` are non-negative integers; a zero or null
    denominator gives null.
    """
    scale = 10 ** digits
    n = col(num).cast("long") * F.lit(scale)
    # A non-positive denominator becomes null, so nothing divides by zero.
    d = F.when(col(den).cast("long") > 0, col(den).cast("long"))
    r = F.pmod(n, d)
    q = F.call_function("div", n, d)
    up = (r * 2 > d) | ((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1))
    rounded = F.when(up, q + 1).otherwise(q)
    return rounded / F.lit(float(scale))


def percent_half_even(num, den, digits: int = 2) -> Column:
    """``100 x num / den`` rounded to ``digits`` decimals, ties to even (1 of 32 gives 3.12)."""
    return round_ratio_half_even(col(num).cast("long") * F.lit(100), den, digits)


def hundredths(pct) -> Column:
    """A percent rounded to 2 decimals as an exact integer number of hundredths."""
    return F.round(col(pct) * F.lit(100.0)).cast("long")


def mean_of_rounded(pct) -> Column:
    """Unweighted mean of percents already rounded to 2 decimals (aggregate).

    Summed as integer hundredths, so every engine and every partitioning
    gives the same double. Null over no rows.
    """
    n = F.count(col(pct))
    return F.when(n > 0, F.sum(hundredths(pct)) / (n * F.lit(100.0)))
