"""Order-line money arithmetic in exact decimals.

A line's gross is ``quantity * unit_price * (1 + tax_rate / 100)``. Dividing by 100
first would force Spark to round the intermediate to 6 decimals (precision 38), so the
helpers keep *hundredfold* amounts, which are exact (prices have 2 decimals, tax rates
3), sum those, and round once at the end: ``round(x, 2) == round(100 * x, 0) / 100``.
Rounding is half away from zero, as Spark's ``round`` does for decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def net_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """``quantity * unit_price``, exact; NULL when the price is NULL."""
    return _c(quantity) * _c(unit_price)


def gross_x100(quantity: Column | str, unit_price: Column | str, tax_rate: Column | str) -> Column:
    """100 times the tax-inclusive amount, exact; NULL when the price is NULL."""
    return _c(quantity) * _c(unit_price) * (F.lit(100) + _c(tax_rate))


def tax_x100(quantity: Column | str, unit_price: Column | str, tax_rate: Column | str) -> Column:
    """100 times the tax amount, exact; NULL when the price is NULL."""
    return _c(quantity) * _c(unit_price) * _c(tax_rate)


def round_x100(amount_x100: Column, to_type: str = "decimal(38,2)") -> Column:
    """Round a hundredfold amount half away from zero to 2 decimals of the real amount."""
    return (F.round(amount_x100, 0) / F.lit(100)).cast(to_type)


def x100_as_double(amount_x100: Column) -> Column:
    """A hundredfold amount as a floating-point real amount, unrounded."""
    return amount_x100.cast("double") / F.lit(100.0)
