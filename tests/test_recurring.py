"""Planted weekly and monthly series are found, irregular payments are not."""

import datetime as dt
from decimal import Decimal as D

from spendlake import schemas
from spendlake.operators import recurring
from spendlake.plans import spending_jobs
from spendlake.sources.tables import read_table


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def ledger(spark, payments: list[tuple]):
    """Rows from (id, user, vendor, day, amount)."""
    rows = [(i, u, v, D(a), "Food", d if d is None else day(d), "", True, "manual_entry", None, None)
            for i, u, v, d, a in payments]
    return spark.createDataFrame(rows, schemas.EXPENSES)


def test_series(spark):
    tx = ledger(spark, [
        (1, 1, "Gym", 0, 5), (2, 1, " gym\t", 7, 5), (3, 1, "GYM", 7, 6), (4, 1, "gym", 15, 5), (5, 1, "gym", 21, 5),
        (6, 1, "gym", 30, 5),  # nine days later: not of the series
        (7, 2, "Rent", 0, 900), (8, 2, "Rent", 31, 900), (9, 2, "Rent", 60, 950),
        (10, 2, "Café", 0, 3), (11, 2, "Café", 3, 3), (12, 2, "Café", 11, 3), (13, 2, "Café", 20, 3),
        (14, 3, "Gym", 0, 5), (15, 3, "Gym", 7, 5),  # two payments only
        (16, None, "x", 0, 1), (17, None, "x", 7, 1), (18, None, "x", 14, 1),
        (19, 4, " \n", 0, 1), (20, 4, " ", 7, 1), (21, 4, "", 14, 1), (22, 4, None, 21, 1),
        (23, 5, "x", 0, 1), (24, 5, "x", 7, 0), (25, 5, "x", 14, 1), (26, 5, "x", None, 1)])
    series = recurring.recurring_expenses(tx)
    got = {tuple(r) for r in series.select("user_id", "vendor", "frequency", "first_date", "last_date",
                                           "n_payments", "spent").collect()}
    assert got == {(1, "gym", "weekly", day(0), day(21), 4, D("26.00")),
                   (2, "rent", "monthly", day(0), day(60), 3, D("2750.00"))}
    assert {r.vendor: r.ids for r in series.collect()} == {"gym": [1, 2, 3, 4, 5], "rent": [7, 8, 9]}
    marked = recurring.mark_recurring(tx, series)
    assert marked.columns == tx.columns and marked.count() == 26
    assert {r.id for r in marked.filter("is_recurring").collect()} == {1, 2, 3, 4, 5, 7, 8, 9}
    assert recurring.recurring_expenses(tx.filter("false")).count() == 0


def test_a_payment_can_end_one_series_and_start_another(spark):
    days = [0, 7, 14, 44, 72]
    tx = ledger(spark, [(i, 1, "x", d, 1) for i, d in enumerate(days)])
    got = {r.frequency: r.ids for r in recurring.recurring_expenses(tx).collect()}
    assert got == {"weekly": [0, 1, 2], "monthly": [2, 3, 4]}


def test_job_writes_the_marked_ledger(spark, sf_dir, scratch):
    found = spending_jobs.recurring_expenses(spark, sf_dir, output=f"{scratch}/marked")
    ids = {i for r in found.collect() for i in r.ids}
    marked = read_table(spark, f"{scratch}/marked", schemas.EXPENSES)
    assert ids and {r.id for r in marked.filter("is_recurring").collect()} == ids
    assert marked.filter("is_recurring is null").count() == 0
