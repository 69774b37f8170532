"""Ratios and percentages used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_to_list_ratio(sold_price: Column, list_price: Column) -> Column:
    """``1 + (sold - list) / list``; NULL when either is NULL or list is 0.

    Kept in this form rather than ``sold / list`` because the two can differ
    in the last bit and the reports are compared exactly.
    """
    return F.lit(1.0) + F.try_divide(sold_price - list_price, list_price)


def bounded_ratio(ratio: Column, low: float = 0.5, high: float = 2.0) -> Column:
    """The ratio where it lies in ``[low, high]``, else NULL (row is kept)."""
    return F.when(ratio.between(low, high), ratio)


def rate_percent(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` rounded half to even at two decimals
    (scaled by 100, rounded to an integer, scaled back: 1/32 gives 3.12);
    0.0 when the denominator is 0."""
    pct = F.try_divide(numerator, denominator) * F.lit(100.0)
    return F.coalesce(F.rint(pct * F.lit(100.0)) / F.lit(100.0), F.lit(0.0))
