"""Exact money arithmetic.

Money stays DECIMAL end to end so that sums do not depend on partitioning or
on the order in which Spark merges partial aggregates.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: str | Column = "quantity",
                 unit_price: str | Column = "unit_price",
                 discount_percent: str | Column = "discount_percent") -> Column:
    """Net line revenue ``quantity * unit_price * (100 - discount_percent) / 100``.

    Exact (DECIMAL with scale 6 for two-place prices and discounts); NULL when a
    factor is NULL; returns (negative quantities) give negative revenue.
    """
    q = _col(quantity).cast("decimal(10,0)")
    return q * _col(unit_price) * (F.lit(100) - _col(discount_percent)) * F.lit(Decimal("0.01"))


def round_money(c: str | Column, places: int = 2, precision: int = 38) -> Column:
    """Round a DECIMAL half away from zero and fix its type to DECIMAL(precision, places)."""
    return F.round(_col(c), places).cast(f"decimal({precision},{places})")


def ratio_half_up(num: str | Column, den: str | Column, places: int = 2,
                  scale: int = 100, precision: int = 20) -> Column:
    """``num * scale / den`` rounded half away from zero to ``places`` decimals, exactly.

    Works on integers and decimals without floating point, so no double
    rounding can happen. NULL when ``den`` is 0 or NULL.
    """
    n = _col(num).cast("decimal(38,6)")
    d = _col(den).cast("decimal(38,6)")
    k = 10 ** places
    # |n * scale / d| rounded half up at 1/k is floor((2*|n|*scale*k + |d|) / (2*|d|)).
    numer = F.abs(n) * F.lit(2 * scale * k) + F.abs(d)
    denom = F.abs(d) * F.lit(2)
    mag = F.when(d != 0, floor_div(numer, denom))
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    return (signed / F.lit(k)).cast(f"decimal({precision},{places})")


def floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for non-negative decimals ``a`` and positive ``b``.

    Decimal division rounds its quotient at a fixed scale, so the floor of it
    can be one off; one exact multiplication in each direction corrects that.
    """
    q0 = F.floor(a / b).cast("decimal(38,0)")
    return (F.when(q0 * b > a, q0 - 1)
            .when((q0 + 1) * b <= a, q0 + 1)
            .otherwise(q0)).cast("decimal(38,0)")


def exact_avg(c: str | Column) -> Column:
    """Average of a DECIMAL column as DOUBLE: exact sum divided by the count."""
    col = _col(c)
    return (F.sum(col).cast("double") / F.count(col)).cast("double")
