"""Exact decimal arithmetic for money, means and percents.

Means and percents are computed as a decimal numerator over a decimal
denominator and rounded once, half away from zero (Spark's ``round`` on
decimals).  Inputs are cast to bounded precisions first so that Spark keeps at
least 14 fractional digits in the quotient; averaging with ``avg`` or dividing
doubles would round twice.  A zero or NULL divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


def ratio(
    num: str | Column,
    den: str | Column,
    places: int,
    *,
    num_scale: int = 0,
    den_scale: int = 0,
    out: tuple[int, int] | None = None,
) -> Column:
    """round(num / den, places) computed in decimals; NULL when den is 0 or NULL."""
    n = _col(num).cast(dec(24, num_scale))
    d = _col(den).cast(dec(20, den_scale))
    q = F.round(F.try_divide(n, d), places)
    precision, scale = out if out is not None else (20, places)
    return q.cast(dec(precision, scale))


def percent(part: str | Column, whole: str | Column, places: int = 2, *,
            num_scale: int = 0, den_scale: int = 0, out: tuple[int, int] = (10, 2)) -> Column:
    """100 * part / whole, rounded; NULL when whole is 0 or NULL."""
    return ratio(_col(part).cast(dec(22, num_scale)) * F.lit(100), whole, places,
                 num_scale=num_scale, den_scale=den_scale, out=out)


def money(c: str | Column, precision: int = 20) -> Column:
    """A money amount as decimal(precision, 2)."""
    return _col(c).cast(dec(precision, 2))


def line_value() -> Column:
    """Value of an order line: item price plus freight, exact to the cent."""
    return (F.col("price") + F.col("freight_value")).cast(dec(12, 2))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Aggregate: the Pearson correlation of two columns of whole numbers.

    The sums are exact, so a side that doesn't vary is told apart from one that
    hardly does.  Rows with a NULL in either column don't count.  NULL when fewer
    than two rows are left or a side doesn't vary.
    """
    both = _col(x).isNotNull() & _col(y).isNotNull()
    a, b = (F.when(both, _col(c)).cast(dec(18, 0)) for c in (x, y))
    n = F.count(a)

    def spread(first: Column, second: Column) -> Column:
        together = F.coalesce(F.sum((first * second).cast(dec(28, 0))), F.lit(0)).cast(dec(38, 0)) * n
        return (together - F.sum(first).cast(dec(19, 0)) * F.sum(second).cast(dec(19, 0))).cast("double")

    return F.try_divide(spread(a, b), F.sqrt(spread(a, a)) * F.sqrt(spread(b, b)))
