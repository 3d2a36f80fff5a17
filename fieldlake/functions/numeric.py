"""Exact rounding of ratios and means.

Rates are computed from integer counts with integer arithmetic, so ties are
rounded exactly as specified instead of following the binary value of a
double (round(201/200, 2) would otherwise depend on representation).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up_units(num, den, scale: int) -> Column:
    """round(num / den, scale) half up, as an integer count of 10^-scale units.

    For non-negative integer ``num`` and positive ``den``:
    floor((2 * num * 10^scale + den) / (2 * den)). NULL when den is 0 or NULL.
    """
    n = _col(num).cast(_DEC)
    d = _col(den).cast(_DEC)
    units = F.floor((n * F.lit(2 * 10 ** scale) + d) / (d * 2))
    return F.when(d > 0, units.cast("long"))


def ratio_half_up(num, den, scale: int) -> Column:
    """round(num / den, scale), half up, as a double."""
    return ratio_half_up_units(num, den, scale) / F.lit(float(10 ** scale))


def mean_half_away(total, count, scale: int) -> Column:
    """Exact mean total / count rounded half away from zero, as a double.

    NULL when count is 0 or NULL. Works for negative totals too.
    """
    s = _col(total).cast(_DEC)
    c = _col(count).cast(_DEC)
    units = F.floor((F.abs(s) * F.lit(2 * 10 ** scale) + c) / (c * 2))
    signed = F.when(s < 0, -units).otherwise(units)
    return F.when(c > 0, signed.cast("double") / F.lit(float(10 ** scale)))


def percent_half_even(part, whole, scale: int = 0) -> Column:
    """100 * part / whole rounded half to even at ``scale`` decimals.

    Uses exact decimal arithmetic so halves are detected exactly.
    """
    p = _col(part).cast("decimal(38,0)")
    w = _col(whole).cast("decimal(38,0)")
    # Scale up so the division is exact to well past the rounding digit, then
    # detect the half by integer remainder.
    factor = 10 ** scale
    numerator = p * F.lit(100 * factor)
    quotient = F.floor(numerator / w)
    remainder = numerator - quotient * w
    twice = remainder * 2
    round_up = (twice > w) | ((twice == w) & (F.pmod(quotient, F.lit(2)) == 1))
    units = quotient + F.when(round_up, F.lit(1)).otherwise(F.lit(0))
    return F.when(w > 0, units.cast("long"))
