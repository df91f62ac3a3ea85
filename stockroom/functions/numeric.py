"""Exact decimal arithmetic for ratios and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(38, 2)
_WHOLE = T.DecimalType(38, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_round_ratio(num, den) -> Column:
    """``num / den`` rounded half away from zero to 2 places by exact integer
    division of the operands scaled to whole numbers (null for a zero divisor)."""
    num, den = _col(num), _col(den)
    a = (F.abs(num) * 100).cast(_WHOLE)
    b = (F.abs(den) * 100).cast(_WHOLE)
    n = a * 200 + b
    d = b * 2
    q = ((n - n % d) / d / 100).cast(MONEY)
    negative = (num < 0) != (den < 0)
    return F.when(b == 0, F.lit(None).cast(MONEY)).when(negative, -q).otherwise(q)


def round_ratio(num, den) -> Column:
    """``num / den`` of two scale-2 decimals, rounded half away from zero to 2 places.

    Plain decimal division first rounds to 6 places, so rounding that again
    to 2 places can be off by 0.01 (1.004999... -> 1.005000 -> 1.01).  That
    only happens when the 6-place quotient lies exactly on a half-cent
    boundary; everywhere else the rounded 6-place quotient is right.  So the
    cheap quotient is used except near a boundary (tested in double
    precision with a wide margin) or for very large quotients, where the
    exact integer form is evaluated instead.  A zero or null divisor gives
    null.
    """
    num, den = _col(num), _col(den)
    q = F.try_divide(num, den)
    mag = F.abs(q.cast("double"))
    near_half = F.abs((mag * 100) % 1 - 0.5) < 1e-4
    return (F.when(q.isNull(), F.lit(None).cast(MONEY))
            .when(near_half | (mag >= 1e9), exact_round_ratio(num, den))
            .otherwise(F.round(q, 2).cast(MONEY)))


def ratio(num, den) -> Column:
    """``num / den`` as a double; null when the divisor is zero or null."""
    num, den = _col(num), _col(den)
    return F.when(den == 0, F.lit(None)).otherwise(num.cast("double") / den.cast("double"))


def money(c) -> Column:
    """Cast to decimal(38,2), the type of all money and quantity outputs."""
    return _col(c).cast(MONEY)
