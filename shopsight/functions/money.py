"""Exact money and ratio expressions.

Money is never summed as a double. Ratios go through :func:`ratio`, which divides narrowed
decimals with enough scale that rounding happens once, half away from zero, and yields NULL on a
zero or NULL divisor instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_OUT = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_revenue(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price",
                discount: Column | str = "discount_amount") -> Column:
    """Line revenue ``quantity * unit_price - discount_amount``; NULL when any part is NULL.

    The discount is an amount for the whole line, not a rate.
    """
    return _col(quantity) * _col(unit_price) - _col(discount)


def line_profit(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price",
                cost_price: Column | str = "cost_price",
                discount: Column | str = "discount_amount") -> Column:
    """Line profit ``(unit_price - cost_price) * quantity - discount_amount``."""
    return (_col(unit_price) - _col(cost_price)) * _col(quantity) - _col(discount)


def money(c: Column | str) -> Column:
    """Cast an exact amount to the output money type ``decimal(38,2)``."""
    return _col(c).cast(MONEY_OUT)


def ratio(numerator: Column | str, denominator: Column | str, scale: int = 2,
          factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half away from zero to ``scale`` places.

    Operands are narrowed to ``decimal(20,2)`` first: the quotient then keeps 14 decimal places,
    so the final rounding is the only one that matters. NULL when the denominator is 0 or NULL.
    """
    num = _col(numerator).cast("decimal(20,2)") * F.lit(factor).cast("decimal(4,0)")
    den = _col(denominator).cast("decimal(20,2)")
    return F.round(F.try_divide(num, den), scale).cast(f"decimal(38,{scale})")


def pct(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """Percentage ``100 * numerator / denominator``, rounded once; NULL on a zero base."""
    return ratio(numerator, denominator, scale=scale, factor=100)


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous * 100`` rounded to 2; NULL without a previous value."""
    cur, prev = _col(current), _col(previous)
    return pct(cur.cast("decimal(20,2)") - prev.cast("decimal(20,2)"), prev)


def round_money(c: Column | str, scale: int = 2) -> Column:
    """Round an exact amount half away from zero and cast to ``decimal(38,scale)``."""
    return F.round(_col(c), scale).cast(f"decimal(38,{scale})")


def currency(c: Column | str) -> Column:
    """Format an amount as ``$1,234.56`` (rounded half away from zero first)."""
    return F.concat(F.lit("$"), F.format_number(F.round(_col(c).cast("decimal(38,2)"), 2), 2))


def thousands(c: Column | str) -> Column:
    """Format a whole number with comma thousands separators."""
    return F.format_number(_col(c).cast("bigint"), 0)
