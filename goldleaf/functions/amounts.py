"""Money expressions: the sales = quantity x price identity and its repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column | str, b: Column | str) -> Column:
    """Integer division truncated toward zero, as a long.

    A zero or NULL divisor gives NULL instead of raising.
    """
    return F.call_function("div", _col(a), F.nullif(_col(b), F.lit(0)))


def repair_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Repaired line amount.

    Quantity times the absolute price replaces the amount when the amount
    is missing or not positive, or when a price is known and the amount
    disagrees with that product.  A missing price leaves a positive amount
    alone.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    derived = q * F.abs(p)
    broken = s.isNull() | (s <= 0) | (p.isNotNull() & (s != derived))
    return F.when(broken, derived).otherwise(s)


def repair_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Repaired unit price.

    A positive price stays.  Otherwise the price is the *raw* amount
    divided by quantity, truncated toward zero, and NULL when either is
    missing or quantity is zero.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    return F.when(p > 0, p).otherwise(int_div(s, q).cast("int"))


def breaks_identity(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """True when sales != quantity x price or any of the three is missing or not positive."""
    s, q, p = _col(sales), _col(quantity), _col(price)
    return F.coalesce(
        (s != q * p) | (s <= 0) | (q <= 0) | (p <= 0),
        F.lit(True),
    ) | s.isNull() | q.isNull() | p.isNull()


def percent_of(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """100 x part / whole, rounded to ``places`` decimals with halves away from zero.

    Computed exactly in integer arithmetic on decimals, so no binary
    fraction can tip a half the wrong way; NULL when ``whole`` is 0.
    """
    scale = 10 ** (places + 2)
    num = F.abs(_col(part).cast("decimal(38,0)")) * F.lit(2 * scale) + _col(whole).cast("decimal(38,0)")
    den = F.nullif(_col(whole).cast("decimal(38,0)"), F.lit(0)) * F.lit(2)
    rounded = F.call_function("div", num, den) * F.signum(_col(part)).cast("long")
    return rounded.cast("double") / F.lit(float(10 ** places))


def mean_rounded(mean: Column | str, places: int = 1) -> Column:
    """Round a mean to ``places`` decimals, halves away from zero.

    The mean is taken as a decimal of 18 places.  Quotients such as 1/3 are
    inexact only in the last of them, which is dropped first, so a mean that
    is exactly a half rounds up and one below it, however close, does not.
    """
    return F.round(F.round(_col(mean).cast("decimal(38,18)"), 15), places).cast("double")
