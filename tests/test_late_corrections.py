"""Corrections that arrive after their receipts were saved. Receipts and corrections are made up for these tests."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendlake import schemas
from spendlake.functions.vocabulary import load_vocabulary
from spendlake.plans import receipt_jobs
from spendlake.sources.ledger_store import LedgerStore
from spendlake.sources.tables import Tables

VALUES = ["receipt_id", "user_id", "vendor", "amount", "category", "transaction_date", "description", "raw_data"]


def stored(spark, folder, root):
    return LedgerStore(spark, Tables(spark, folder).expenses, f"{root}/appended", f"{root}/quarantine")


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_late_corrections_end_like_early_ones(spark, scratch, request, folder):
    folder = request.getfixturevalue(folder)
    early = rows(receipt_jobs.receipts_ingest(spark, folder, ledger_dir=f"{scratch}/early"), VALUES)
    t = Tables(spark, folder)
    plain = stored(spark, folder, f"{scratch}/plain")
    receipt_jobs.ingest_answers(plain, t.receipt_responses, t.receipt_corrections.limit(0),
                                load_vocabulary(t.categories, "personal"))
    before = {r.receipt_id: r for r in plain.appended().collect()}
    after = {r[0]: r for r in early}

    changes = receipt_jobs.late_corrections_apply(spark, folder, ledger_dir=f"{scratch}/late").collect()
    late = stored(spark, folder, f"{scratch}/late")
    assert rows(late.loaded(t.receipt_responses, "receipt_id"), VALUES) == early
    expected = {}
    for key in before.keys() | after.keys():
        old = before.get(key) and tuple(before[key][f] for f in VALUES[2:6])
        new = after.get(key) and after[key][2:6]
        if old != new:
            expected[key] = ("updated" if old and new else "added" if new else "removed", *(new or old))
    assert {r.receipt_id: (r.action, r.vendor, r.amount, r.category, r.transaction_date) for r in changes} == expected
    assert len(changes) == len(expected) > 0

    ids = [r.id for r in late.ledger().select("id").collect()]
    assert len(ids) == t.expenses.count() + len(early)
    new_ids = [r.id for r in late.loaded(t.receipt_responses, "receipt_id").collect()]
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > t.expenses.agg(F.max("id")).first()[0]
    n = late.revisions().count()
    again = receipt_jobs.late_corrections_apply(spark, folder, ledger_dir=f"{scratch}/late").collect()
    assert sorted(again, key=repr) == sorted(changes, key=repr) and late.revisions().count() == n


def test_corrections_in_any_order_and_stopped_runs(spark, scratch, sf_dir, monkeypatch):
    at = dt.datetime(2024, 3, 1)
    answers = spark.createDataFrame(
        [(i, 1, 7, f'{{"vendor":"{vendor}","total_amount":{amount},"date":"2024-02-0{i}","category":"Food"}}', None, at)
         for i, (vendor, amount) in enumerate([("Cafe", 5), ("Shop", 0), ("Bar", 9), ("Inn", 4)], 1)],
        schemas.RECEIPT_RESPONSES)

    def fix(number, receipt, day, **fields):
        values = {"correction_id": number, "receipt_id": receipt, "corrected_at": dt.datetime(2024, 4, day), **fields}
        return tuple(values.get(name) for name in schemas.RECEIPT_CORRECTIONS.fieldNames())

    fixes = [fix(1, 1, 1, vendor="Café"), fix(2, 1, 2, vendor="Cafe Uno"), fix(3, 2, 1, amount=D("3.50")),
             fix(4, 3, 1, amount=D("0.00")), fix(5, 3, 3, amount=D("8.00")), fix(6, 4, 1, amount=D("-1.00"))]
    vocab = load_vocabulary(Tables(spark, sf_dir).categories, "personal")
    results = []
    for run, order in enumerate([[fixes], [fixes[:1], fixes[1:4], fixes[4:]], [fixes[3:], fixes[1:3], fixes[:1]]]):
        store = stored(spark, sf_dir, f"{scratch}/{run}")
        none = spark.createDataFrame([], schemas.RECEIPT_CORRECTIONS)
        receipt_jobs.ingest_answers(store, answers, none, vocab)
        first = {r.receipt_id: r.id for r in store.appended().collect()}
        for batch in order:
            corrections = spark.createDataFrame(batch, schemas.RECEIPT_CORRECTIONS)
            if run == 0:
                with monkeypatch.context() as patched:  # stops after the corrections were kept
                    patched.setattr(store, "revise", lambda *_: 1 / 0)
                    with pytest.raises(ZeroDivisionError):
                        receipt_jobs.apply_corrections(store, answers, corrections, vocab)
            receipt_jobs.apply_corrections(store, answers, corrections, vocab)
        now = store.loaded(answers, "receipt_id")
        assert all(first.get(r.receipt_id, r.id) == r.id for r in now.collect())
        assert [(r.receipt_id, r.removed_reason) for r in store.removed().collect()] == [
            (4, "amount is missing or not above 0")]
        results.append(rows(now, ["receipt_id", "vendor", "amount"]))
    assert results == [[(1, "Cafe Uno", D("5.00")), (2, "Shop", D("3.50")), (3, "Bar", D("8.00"))]] * 3
