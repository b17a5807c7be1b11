"""Exact aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places, computed exactly.

    Averaging in double and rounding afterwards can land on the wrong side of a half; here
    the rounded quotient is an integral division of decimals, so no digit is lost.
    The result is ``decimal(38, scale)``; NULL when ``count`` is 0.
    """
    factor = 10 ** scale
    t = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    twice = (F.abs(t) * F.lit(2 * factor) + n).cast("decimal(38,0)")
    quotient = F.call_function("div", twice, (n * F.lit(2)).cast("decimal(38,0)"))
    rounded = F.when(n > 0, F.signum(t).cast("bigint") * quotient)
    return (rounded.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal(38,{scale})")
