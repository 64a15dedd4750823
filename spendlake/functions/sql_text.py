"""Fragments for the reference SQL kept beside each operator.

The reference SQL is written for DuckDB, whose decimal division returns a
double. These fragments keep ratios exact by working in whole paise with
integer division, rounding half away from zero like Spark's decimals.
"""

from __future__ import annotations


def paise(expr: str) -> str:
    """A decimal(…,2) amount as a whole number of paise."""
    return f"CAST(ROUND(({expr}) * 100) AS HUGEINT)"


def half_up_div(num: str, den: str) -> str:
    """num / den for integers, rounded half away from zero, as an integer."""
    return (f"(CASE WHEN (({num}) >= 0) = (({den}) > 0) "
            f"THEN (2 * abs({num}) + abs({den})) // (2 * abs({den})) "
            f"ELSE -((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)")


def mean_6(total: str, count: str) -> str:
    """Exact mean of amounts, rounded half up to 6 decimals, as DECIMAL(14,6)."""
    micro = half_up_div(f"{paise(total)} * 10000", f"CAST({count} AS HUGEINT)")
    return (f"CASE WHEN {count} = 0 THEN NULL ELSE "
            f"CAST(CAST({micro} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) "
            f"AS DECIMAL(14,6)) END")


def percent_1(spent: str, limit: str) -> str:
    """100 * spent / limit rounded half up to one decimal, as a double."""
    return (f"CASE WHEN {limit} = 0 THEN NULL ELSE "
            f"CAST({half_up_div(paise(spent) + ' * 1000', paise(limit))} AS DOUBLE) / 10 END")
