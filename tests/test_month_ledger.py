"""Merging small loads into month folders: whole results, reruns, and runs stopped half way."""

import pytest
from pyspark.sql import functions as F

from spendlake.functions.vocabulary import load_vocabulary
from spendlake.plans import ledger_jobs
from spendlake.sources import month_ledger
from spendlake.sources.ledger_store import LedgerStore
from spendlake.sources.tables import Tables
from tests.compare import assert_same, duck

COMPACTED_SQL = """
SELECT id, load_id, entry_id, receipt_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       user_id, vendor, amount, category, transaction_date, description, is_recurring, source_type, raw_data, created_at
FROM (SELECT *, NULL AS load_id, NULL AS entry_id, NULL AS receipt_id FROM expenses
      UNION ALL BY NAME SELECT * FROM ledger_appends)
"""


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_compaction_keeps_every_row(spark, scratch, request, folder):
    folder = request.getfixturevalue(folder)
    for _ in range(2):  # a second run changes nothing
        assert_same(ledger_jobs.ledger_compaction(spark, folder, scratch), duck(folder), COMPACTED_SQL)
    months = month_ledger.MonthLedger(spark, scratch)
    version, runs = months.runs()
    assert version == 2 and all(sum(1 for m, _ in runs if m == month) <= 2 for month, _ in runs)


def rows(spark, start: int, n: int = 40):
    """Ledger rows of one load, dated in five months and one without a date."""
    return spark.range(start, start + n).selectExpr(
        "id", "id div 40 as load_id", "id as entry_id", "null as receipt_id", "1L as user_id", "'Shop' as vendor",
        "cast(5 as decimal(10,2)) as amount", "'Food' as category",
        "if(id % 6 = 0, null, add_months(date'2024-01-15', int(id % 6))) as transaction_date", "'' as description",
        "false as is_recurring", "'manual_entry' as source_type", "null as raw_data",
        "timestamp_ntz'2024-07-01 00:00:00' as created_at")


def test_a_stopped_merge_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    ledger = month_ledger.MonthLedger(spark, scratch)
    assert ledger.read().count() == 0
    ledger.merge(rows(spark, 0))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ledger, "_publish", stop)
        with pytest.raises(RuntimeError):
            ledger.merge(rows(spark, 20, 60))
    assert sorted(r.id for r in ledger.read().select("id").collect()) == list(range(40))
    ledger.merge(rows(spark, 20, 60))
    assert sorted(r.id for r in ledger.read().select("id").collect()) == list(range(80))


def test_months_with_many_runs_are_written_anew(spark, scratch, monkeypatch):
    monkeypatch.setattr(month_ledger, "MOST_RUNS", 3)
    ledger = month_ledger.MonthLedger(spark, scratch)
    for load in range(5):
        ledger.merge(rows(spark, 40 * load))
        _, runs = ledger.runs()
        assert max(sum(1 for m, _ in runs if m == month) for month, _ in runs) < 3
    assert ledger.read().agg(F.count("*"), F.countDistinct("id")).first() == (200, 200)


def test_compacted_entries_are_not_loaded_again(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    ledger = month_ledger.MonthLedger(spark, f"{scratch}/months")
    first = LedgerStore(spark, t.expenses, f"{scratch}/loads", f"{scratch}/rejects")
    vocabulary = load_vocabulary(t.categories, "personal")
    appended, _ = ledger_jobs.ingest_entries(first, t.expense_entries, vocabulary)
    n = appended.count()
    ledger.merge(appended.withColumn("load_id", F.lit(1).cast("bigint")))
    again = LedgerStore(spark, ledger.read(), f"{scratch}/more", f"{scratch}/rejects")
    appended, _ = ledger_jobs.ingest_entries(again, t.expense_entries, vocabulary)
    assert n > 0 and appended.count() == 0
    assert again.loaded(t.expense_entries, "entry_id").count() == n
