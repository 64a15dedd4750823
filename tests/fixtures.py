"""Small hand-built tables with edge cases (nulls, ties, thresholds, repeats)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from spendlake import schemas

AS_OF = dt.date(2024, 3, 15)
T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def ledger_rows():
    """Nine ledger rows of user 1 covering month edges, thresholds, ties and nulls."""
    rows = [
        (1, "Cafe", D("50.00"), "Food", dt.date(2024, 3, 1)),
        (2, "Cafe", D("30.00"), "Food", dt.date(2024, 3, 31)),
        (3, "Cab", D("100.00"), "Transportation", dt.date(2024, 3, 10)),
        (4, "Mall", D("100.01"), "Shopping", dt.date(2024, 3, 10)),
        (5, "Power", D("20.00"), "Utilities", dt.date(2024, 3, 5)),
        (6, "Cafe", D("999.00"), "Food", dt.date(2023, 3, 15)),
        (7, "Clinic", D("40.00"), "Healthcare", dt.date(2024, 2, 29)),
        (8, "Misc", D("500.00"), "Other", dt.date(2024, 3, 2)),
        (9, "Kiosk", D("10.00"), None, None),
    ]
    return [(i, 1, v, a, c, d, "", False, "manual_entry", None, T0 + dt.timedelta(minutes=i))
            for i, v, a, c, d in rows]


def ledger(spark):
    return spark.createDataFrame(ledger_rows(), schemas.EXPENSES)


def budgets(spark):
    rows = [(1, 1, "Food", D("100.00")), (2, 1, "Healthcare", D("100.00")),
            (3, 1, "Shopping", D("100.00")), (4, 1, "Transportation", D("100.00")),
            (5, 1, "Utilities", D("0.00"))]
    return spark.createDataFrame([(*r, T0) for r in rows], schemas.BUDGETS)


def categories(spark):
    personal = ["Food", "Transportation", "Entertainment", "Utilities", "Shopping",
                "Healthcare", "Other"]
    business = ["Inventory Purchase", "Staff Welfare", "Marketing & Promotion", "Utilities",
                "Owner's Draw", "Executive Lunch", "Logistics", "IT & Software"]
    rows = ([("personal", i, c) for i, c in enumerate(personal)]
            + [("business", i, c) for i, c in enumerate(business)])
    return spark.createDataFrame(rows, schemas.CATEGORIES)
