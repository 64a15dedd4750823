"""Typed and scanned purchases are matched as by going through all pairs in order."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from spendlake import schemas
from spendlake.operators.twice import near_other_kind, purchases_recorded_twice
from spendlake.plans import spending_jobs
from spendlake.sources.tables import Tables


def in_order(rows, max_days=3, max_difference=D("0.01")):
    """(typed_id, scanned_id, days, same vendor) by sorting every possible pair."""
    usable = [r for r in rows if r.user_id is not None and r.transaction_date and r.amount and r.amount > 0]
    typed, scanned = ([r for r in usable if r.source_type == kind] for kind in ("manual_entry", "receipt_scan"))
    by_user = {}
    for s in scanned:
        by_user.setdefault(s.user_id, []).append(s)
    pairs = []
    for t in typed:
        for s in by_user.get(t.user_id, []):
            days = abs((t.transaction_date - s.transaction_date).days)
            if days <= max_days and abs(t.amount - s.amount) <= max_difference * s.amount:
                vendors = [(v.vendor or "").strip(" \t\r\n").lower() for v in (t, s)]
                same = bool(vendors[0]) and vendors[0] == vendors[1]
                pairs.append((not same, days, abs(t.amount - s.amount), t.id, s.id))
    seen, kept = set(), []
    for other, days, _, t, s in sorted(pairs):
        if ("t", t) not in seen and ("s", s) not in seen:
            seen |= {("t", t), ("s", s)}
            kept.append((t, s, days, not other))
    return sorted(kept)


def found(df):
    return sorted(tuple(r) for r in df.select("typed_id", "scanned_id", "days_apart", "same_vendor").collect())


def test_crowded_purchases(spark):
    rng = random.Random(13)
    rows = []
    for i in range(400):
        day = rng.choice([None] + [dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in range(12)] * 5)
        rows.append((i, rng.choice([1, 1, 1, 2, None]), rng.choice(["Cafe", " CAFE", "Cab", "", None]),
                     rng.choice([D("100.00"), D("100.00"), D("100.99"), D("101.01"), D("99.01"), D("0.00"), None]), "Food", day, "",
                     False, rng.choice(["manual_entry", "receipt_scan", "import"]), None, None))
    tx = spark.createDataFrame(rows, schemas.EXPENSES)
    expected = in_order(tx.collect())
    assert len(expected) > 50 and found(purchases_recorded_twice(tx)) == expected


def test_equal_rows_pair_off_in_one_turn(spark):
    tx = spark.range(2_000).selectExpr(
        "id", "1L as user_id", "'Shop' as vendor", "cast(10 as decimal(10,2)) as amount", "date'2024-01-01' as transaction_date",
        "if(id % 2 = 0, 'manual_entry', 'receipt_scan') as source_type")
    assert found(purchases_recorded_twice(tx)) == [(i, i + 1, 0, True) for i in range(0, 2_000, 2)]
    assert purchases_recorded_twice(tx.filter(F.col("id") < 1)).count() == 0


def test_ledger(spark, sf_dir):
    expected = in_order(Tables(spark, sf_dir).expenses.select(
        "id", "user_id", "vendor", "amount", "transaction_date", "source_type").collect())
    assert expected and found(spending_jobs.purchases_recorded_twice(spark, sf_dir)) == expected


def test_only_rows_near_the_other_kind_are_compared(spark):
    tx = spark.createDataFrame(
        [(i, 1, D(100 + 50 * i), dt.date(2024, 1, 1), "manual_entry") for i in range(100)]
        + [(200, 1, D("99.50"), dt.date(2024, 1, 4), "receipt_scan"), (201, 2, D("150"), dt.date(2024, 1, 1), "receipt_scan")],
        "id bigint, user_id bigint, amount decimal(10,2), transaction_date date, source_type string")
    assert sorted(r.id for r in near_other_kind(tx, 3, 0.01).collect()) == [0, 200]
