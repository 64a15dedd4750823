"""Mistyped amounts are judged by the vendor's median, whatever the vendor's case."""

from decimal import Decimal as D

from spendlake import schemas
from spendlake.operators.suspects import suspect_amounts


def test_amounts_far_above_the_median(spark):
    amounts = [("Cafe", a) for a in (1, 2, 2, 3)] + [(" CAFE\n", 200), ("cafe", "200.01"), ("Cab", 1), ("Cab", 900),
                                                     ("", 1), (None, 900), ("Cafe", 0), ("Cafe", None)]
    rows = [(i, None, v, a if a is None else D(a), None, None, "", False, None, None, None)
            for i, (v, a) in enumerate(amounts)]
    tx = spark.createDataFrame(rows, schemas.EXPENSES)
    assert [tuple(r) for r in suspect_amounts(tx).collect()] == [(5, None, "cafe", D("200.01"), D("2.00"), 6)]
    assert suspect_amounts(tx, factor=100, min_rows=7).count() == 0
    assert suspect_amounts(tx.filter("false")).count() == 0
