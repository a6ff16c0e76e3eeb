"""Exact decimal results, rounded half up.

Means, ratios and durations are carried as integers (sums, counts, seconds, hundredths) and
divided once, in integer arithmetic, so that rounding to two places is exact and does not
depend on how Spark splits the sums across partitions. Only the standard deviation needs a
square root.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cyclewise.functions.timefmt import seconds_between

_BIG = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of a non-negative long by a positive long.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the quotient is exact in double
    arithmetic while ``a`` stays below 2**53; every sum rounded here is far below that.
    """
    a = a.cast("long")
    b = b.cast("long")
    return ((a - F.pmod(a, b)) / b).cast("long")


def round_ratio(num: Column | str, den: Column | str, multiplier: int = 100) -> Column:
    """round_half_up(multiplier * num / den) as a long, for integer num and den.

    The sign follows ``num``; the result is null when ``den`` is null or 0.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    q = floor_div(F.lit(2 * multiplier) * F.abs(n) + d, F.lit(2) * d)
    return F.when(d.isNotNull() & (d != 0), F.signum(n).cast("long") * q)


def round_stddev_pop(n: Column | str, total: Column | str, total_sq: Column | str,
                     multiplier: int = 100) -> Column:
    """round_half_up(multiplier * population standard deviation) as a long.

    Takes the count, the sum and the sum of squares of integer values. The variance numerator
    n * sum(x^2) - sum(x)^2 is formed exactly; only its square root is taken in floating point.
    """
    n = _col(n).cast(_BIG)
    spread = n * _col(total_sq).cast(_BIG) - _col(total).cast(_BIG) * _col(total).cast(_BIG)
    scaled = F.sqrt(spread.cast("double")) * F.lit(float(multiplier)) / n.cast("double")
    return F.when(n > 0, F.floor(scaled + F.lit(0.5)).cast("long"))


def as_decimal(hundredths: Column | str, precision: int = 10) -> Column:
    """A count of hundredths as DECIMAL(precision, 2); null stays null.

    The product is as exact as a division by 100, which Spark works out to 38 digits first.
    """
    h = _col(hundredths).cast("decimal(20,0)")
    return (h * F.lit("0.01").cast("decimal(2,2)")).cast(f"decimal({precision},2)")


def minutes_between(a: Column | str, b: Column | str) -> Column:
    """max(0, whole seconds from a to b) / 60 as DECIMAL(10,2), rounded half up; 0 if a or b is null."""
    seconds = F.greatest(seconds_between(a, b), F.lit(0))
    # 100 / 60 of the seconds plus a half. The quotient is never whole, so a double cannot miss its floor.
    h = F.floor((seconds * 10 + 3) / 6)
    return F.coalesce(as_decimal(h), F.lit(0).cast("decimal(10,2)"))


def zero_if_null(c: Column | str, precision: int = 10) -> Column:
    """Replace a null decimal result by 0.00."""
    return F.coalesce(_col(c), F.lit(0).cast(f"decimal({precision},2)"))
