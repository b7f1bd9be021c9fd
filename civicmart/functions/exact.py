"""Exact half-away-from-zero rounding of ratios of whole numbers.

Doubles cannot hold most decimal fractions, so ``round(a / b * 100, 2)`` can land
on the wrong side of a tie.  The helpers here round the exact rational value in
integer arithmetic and only convert the final scaled integer to a double, which
gives the double nearest to the correctly rounded decimal.  All inputs are
non-negative counts or sums, which is what the marts and reports feed them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def idiv(a: Column, b: Column) -> Column:
    """Integer division of two integral columns (SQL ``div``); NULL when ``b`` is 0."""
    return F.call_function("div", a.cast("long"), F.nullif(b.cast("long"), F.lit(0)))


def round_rational(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as a double.

    ``num`` and ``den`` are non-negative integers; NULL when ``den`` is 0 or NULL.
    """
    unit = 10**scale
    q = idiv(num.cast("long") * F.lit(2 * unit) + den.cast("long"), den.cast("long") * F.lit(2))
    return q.cast("double") / F.lit(float(unit))


def ratio_half_up(num: Column, den: Column, scale: int, factor: int = 1) -> Column:
    """``round(num * factor / den, scale)`` computed exactly, as a double."""
    return round_rational(num.cast("long") * F.lit(factor), den, scale)


def mean_half_up(total: Column, count: Column, scale: int, input_scale: int = 0) -> Column:
    """Mean of values stored as whole numbers of ``10**-input_scale``, rounded to ``scale`` decimals.

    ``total`` is the sum of those whole numbers and ``count`` how many there are, so
    the exact mean is ``total / (count * 10**input_scale)``.
    """
    return round_rational(total, count.cast("long") * F.lit(10**input_scale), scale)


def scaled(value: Column, input_scale: int) -> Column:
    """A stored decimal value as a whole number of ``10**-input_scale`` units."""
    return F.round(value * F.lit(float(10**input_scale))).cast("long")
