"""Exact money arithmetic on decimals.

Percent points become fractions by multiplying with 0.01 in decimal(7,4), and
amounts are held in decimal(18,2), so every intermediate product stays inside
Spark's 38-digit decimal limit without losing scale. ``round`` rounds halves
away from zero, as billing requires.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from haulbill.schemas import FRACTION, MONEY, SUM_MONEY


def fraction(pct: Column) -> Column:
    """Percent points (8.00) as an exact fraction (0.0800)."""
    return (pct * F.lit(0.01).cast("decimal(2,2)")).cast(FRACTION)


def cents(amount: Column) -> Column:
    """Round to whole cents, halves away from zero, as decimal(18,2)."""
    return F.round(amount, 2).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum of an amount column as decimal(38,2), NULL when nothing to sum."""
    return F.sum(F.col(c) if isinstance(c, str) else c).cast(SUM_MONEY)


def money_total(c: Column | str) -> Column:
    """Sum of an amount column as decimal(38,2), 0 when nothing to sum."""
    return F.coalesce(money_sum(c), F.lit(0).cast(SUM_MONEY))
