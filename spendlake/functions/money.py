"""Money expressions: exact decimals, half-up rounding, display text.

Amounts are ``decimal(10,2)``: anything of magnitude 100,000,000 or more
cannot be stored. Rounding is half up on the decimal form of the value, so a
typed ``1.005`` becomes ``1.01``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.schemas import MONEY, MONEY_SUM

MONEY_LIMIT = 100_000_000
RUPEE = "₹"


def to_money(amount: Column) -> Column:
    """Round half up to two decimals; null when null or it does not fit decimal(10,2)."""
    return amount.try_cast(MONEY)


def zero_sum() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def exact_sum(amount: Column) -> Column:
    """Sum of non-null amounts, 0.00 when there are none."""
    return F.coalesce(F.sum(amount), zero_sum())


def amount_text(amount: Column) -> Column:
    """'₹' followed by the amount with two decimals, no separators; null stays null."""
    return F.concat(F.lit(RUPEE), amount.cast(MONEY).cast("string"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.when(denominator != 0, (numerator / denominator).cast("double"))
