"""Exact rounding of means and shares.

Reports round half up to two decimals *on the exact value*: 2.125 gives 2.13.
Rounding a double (``round(avg(x), 2)``) is not exact, because the mean of
doubles is itself rounded and 1.005 is not representable. Instead every rounded
figure is computed from an exact numerator and denominator with integer
division, which Spark evaluates on decimals without loss:

    hundredths(num / den) = (200 * num + den) div (2 * den)     for num >= 0, den > 0

Ratings enter sums as decimals, so a rating of 3.7 counts as exactly 3.7.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type of a single rating; sums of it widen automatically.
RATING_DECIMAL = "decimal(18,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    """Integer division (SQL ``div``), exact on decimals."""
    return F.call_function("div", a, b)


def exact_rating(rating: Column | str) -> Column:
    """The rating as an exact decimal (3.7 stays 3.7), for sums and comparisons."""
    return _col(rating).cast(RATING_DECIMAL)


def half_up_hundredths(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in whole hundredths, rounded half up; NULL when ``den`` is 0 or NULL.

    ``num`` must be a non-negative integer or decimal, ``den`` a positive integer.
    """
    n, d = _col(num), _col(den)
    return F.when(d > 0, _div((n * F.lit(200) + d).cast("decimal(38,10)"), d * F.lit(2)))


def half_up_units(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half up to a whole number; NULL when ``den`` is 0 or NULL."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, _div((n * F.lit(2) + d).cast("decimal(38,10)"), d * F.lit(2)))


def hundredths_to_double(hundredths: Column | str) -> Column:
    """A count of hundredths as the nearest double (213 gives 2.13)."""
    return _col(hundredths).cast("double") / F.lit(100.0)


def round_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half up to two decimals, as a double."""
    return hundredths_to_double(half_up_hundredths(num, den))


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up to two decimals, as a double."""
    return round_ratio(_col(part) * F.lit(100), whole)


def mean_of_sum(sum_col: Column | str, count_col: Column | str) -> Column:
    """``sum / count`` as a double: the exact decimal sum divided once, correctly rounded."""
    return _col(sum_col).cast("double") / _col(count_col).cast("double")


def decimal_literal(value: float | str) -> Column:
    """A parameter such as 0.1 or 4.0 as an exact decimal literal."""
    return F.lit(Decimal(str(value)))
