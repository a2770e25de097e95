"""Exact ratios and rounding.

Percentages and means are rounded half away from zero.  Rounding a double
that is already a quotient can land on the wrong side of a tie, so the
rounded values here are computed from integer numerators and denominators
with integer division, and only the final value becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_quotient(num: Column | str, den: Column | str, places: int = 2,
                     scale: int = 1) -> Column:
    """``num * scale / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` must hold whole numbers (counts, day spans, cents).
    The result is exact: it is the double nearest to the correctly rounded
    decimal.  NULL when ``den`` is 0 or either input is NULL.
    """
    # 38 digits leave room for the scaled totals of any table.
    n = _col(num).cast("decimal(38,0)") * scale
    d = _col(den).cast("decimal(38,0)")
    unit = 10 ** places
    q = F.call_function("div", F.abs(n) * (2 * unit) + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / unit)


def cents(money: Column | str) -> Column:
    """A DECIMAL(_, 2) amount as a whole number of cents."""
    return (_col(money) * 100).cast("long")


def rounded_mean(total: Column | str, count: Column | str, places: int = 0,
                 money: bool = True) -> Column:
    """Mean ``total / count`` rounded half away from zero.

    With ``money`` the total is a two-place decimal, taken exactly as cents.
    """
    if money:
        return rounded_quotient(cents(total), _col(count) * 100, places)
    return rounded_quotient(total, count, places)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))

