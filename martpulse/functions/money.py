"""Money in whole cents, so that shares add up exactly.

Amounts are ``decimal(18,2)``. Products of two amounts can exceed 64 bits,
so intermediate arithmetic runs on ``decimal(38,0)`` cents; a share itself
always fits in a ``bigint`` of cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
CENTS = "decimal(38,0)"


def cents(amount: Column) -> Column:
    """An amount in whole cents."""
    return (amount * F.lit(100)).cast(CENTS)


def from_cents(c: Column) -> Column:
    """Whole cents back to ``decimal(18,2)``."""
    return (c.cast(CENTS) / F.lit(100)).cast(MONEY)


def int_div(num: Column, den: Column) -> Column:
    """Integral division truncating towards zero, like SQL ``div``, exact on decimals.

    ``num - num % den`` is a multiple of ``den`` (``%`` keeps the sign of the
    dividend), so the quotient is a whole number and no rounding happens.
    """
    n = num.cast(CENTS)
    d = den.cast(CENTS)
    return ((n - n % d) / d).cast("bigint")


def proportional_share(paid_cents: Column, line_cents: Column, total_cents: Column) -> Column:
    """``(2·F·g + O) div (2·O)`` in cents: F·g/O rounded half up; null when O is 0."""
    two = F.lit(2).cast(CENTS)
    num = two * paid_cents.cast(CENTS) * line_cents.cast(CENTS) + total_cents.cast(CENTS)
    den = two * total_cents.cast(CENTS)
    return F.when(total_cents != 0, int_div(num, den))
