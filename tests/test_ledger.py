import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendlake import schemas
from spendlake.functions.vocabulary import load_vocabulary
from spendlake.operators import ledger as l
from spendlake.plans.ledger_jobs import ingest_entries
from spendlake.sources.ledger_store import LedgerStore
from spendlake.sources.tables import SchemaMismatch, read_table
from tests import fixtures as fx

S0 = dt.datetime(2024, 3, 10, 8, 0, 0)


def entries(spark):
    """Keyed-in entries with repeats, redeliveries and values at every limit."""
    rows = [
        (1, None, "Cafe", 12.5, "Food", None, None, S0),
        (1, None, "Cafe", 12.5, "Food", None, None, S0),
        (1, None, "Cafe", 12.5, "Food", None, None, S0 + dt.timedelta(days=2)),
        (2, 3, " ", 0.004, "Food", dt.date(2024, 1, 5), "tiny", S0),
        (3, 3, "", 5.0, "Food", None, None, S0),
        (4, 3, None, 5.0, "Food", None, None, S0),
        (5, 3, "Shop", 0.0, "Food", None, None, S0),
        (6, 3, "Shop", -1.0, "Food", None, None, S0),
        (7, 3, "Shop", None, "Food", None, None, S0),
        (8, 3, "Shop", 5.0, "food", None, None, S0),
        (9, 3, "x" * 256, 5.0, "Food", None, None, S0),
        (10, 3, "Shop", 150_000_000.0, "Food", None, None, S0),
        (11, 3, "Shop", 99_999_999.995, "Food", None, None, S0),
        (12, 3, "Shop", 1.005, "Other", None, None, S0),
        (13, 3, "Cafe", 12.5, "Food", None, None, S0),
    ]
    return spark.createDataFrame(rows, schemas.EXPENSE_ENTRIES)


def test_transaction_validate(spark):
    rows = fx.ledger_rows() + [
        (20, 1, " ", D("1.00"), "Food", None, "", False, "import", None, fx.T0),
        (21, 1, "", D("1.00"), "Food", None, "", False, "import", None, fx.T0),
        (22, 1, "V", D("0.00"), "Food", None, "", False, "import", None, fx.T0),
        (23, 1, None, None, "Food", None, "", False, "import", None, fx.T0),
    ]
    out = {r.id: r.valid for r in l.transaction_validate(
        spark.createDataFrame(rows, schemas.EXPENSES)).collect()}
    assert out[20] and not out[21] and not out[22] and out[23] is False
    assert len(out) == 13


def test_table_conform(spark):
    conformed = {r.entry_id: r for r in l.table_conform(entries(spark).drop("submitted_at")).collect()}
    assert len(l.table_conform(entries(spark).drop("submitted_at")).collect()) == 15
    assert conformed[1].source_type == "receipt_scan" and conformed[1].user_id is None
    assert conformed[2].amount == D("0.00") and conformed[2].conform_ok
    assert not conformed[9].conform_ok and "vendor" in conformed[9].reject_reason
    assert not conformed[10].conform_ok and conformed[10].amount is None
    assert not conformed[11].conform_ok
    assert conformed[12].amount == D("1.01")
    assert conformed[7].conform_ok and conformed[7].amount is None


def test_manual_entry_ingest_rules(spark):
    vocab = load_vocabulary(fx.categories(spark), "personal")
    out = {r.entry_id: r for r in l.manual_entry_ingest(entries(spark), vocab).collect()}
    assert len(out) == 13
    accepted = {k for k, r in out.items() if r.accepted}
    assert accepted == {1, 2, 12, 13}
    assert all((r.reject_reason is None) == r.accepted for r in out.values())
    assert out[1].user_id == 1 and out[1].transaction_date == S0.date()
    assert out[1].description == "" and out[1].source_type == "manual_entry"
    assert out[2].amount == D("0.00") and out[2].vendor == " "
    assert out[11].amount is None and out[10].amount is None


def test_business_vocabulary_and_fallback(spark):
    vocab = load_vocabulary(fx.categories(spark), "business")
    assert vocab.fallback == "Logistics"
    assert load_vocabulary(fx.categories(spark), "personal").fallback == "Other"


def test_batch_ingest_is_repeatable(spark, tmp_path):
    vocab = load_vocabulary(fx.categories(spark), "personal")
    store = LedgerStore(spark, fx.ledger(spark), str(tmp_path / "appended"),
                        str(tmp_path / "quarantine"))
    first, rejected = ingest_entries(store, entries(spark), vocab)
    rows = first.collect()
    assert sorted(r.entry_id for r in rows) == [1, 2, 12, 13]
    assert sorted(r.id for r in rows) == [10, 11, 12, 13]
    assert rejected.count() == 9
    again, rejected_again = ingest_entries(store, entries(spark), vocab)
    assert again.count() == 0 and rejected_again.count() == 0
    assert store.appended().count() == 4 and store.ledger().count() == 13


def test_identical_rows_groups_with_nulls(spark):
    rows = fx.ledger_rows()
    dup = list(rows[8])
    dup[0] = 30
    dup2 = list(rows[0])
    dup2[0] = 31
    tx = spark.createDataFrame(rows + [tuple(dup), tuple(dup2)], schemas.EXPENSES)
    got = {r.first_id: (r.n_rows, r.ids) for r in l.identical_ledger_rows(tx).collect()}
    assert got == {1: (2, [1, 31]), 9: (2, [9, 30])}


def test_users_register_is_idempotent(spark):
    rows = [(1, "Default", "d@x.test", fx.T0), (2, "A", None, fx.T0), (3, "Default", "d@x.test", fx.T0),
            (4, "B", "D@x.test", fx.T0), (5, "C", None, fx.T0), (6, "D", " d@x.test", fx.T0)]
    users = spark.createDataFrame(rows, schemas.USERS)
    register = l.users_insert_missing(users)
    assert sorted(r.id for r in register.collect()) == [1, 2, 4, 5, 6]
    again = l.users_insert_missing(register, users)
    assert sorted(again.collect()) == sorted(register.collect())


def test_ledger_scan_rejects_mismatched_files(spark, tmp_path):
    bad = str(tmp_path / "bad")
    fx.ledger(spark).withColumn("amount", F.col("amount").cast("string")).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, schemas.EXPENSES)
    missing = str(tmp_path / "missing_col")
    fx.ledger(spark).drop("vendor").write.parquet(missing)
    with pytest.raises(SchemaMismatch):
        read_table(spark, missing, schemas.EXPENSES)


def test_export_by_month_round_trips(spark, tmp_path):
    from spendlake.plans import ledger_jobs
    src = tmp_path / "tables"
    fx.ledger(spark).write.parquet(str(src / "expenses.parquet"))
    summary = {r.month: (r.n_rows, r.total) for r in ledger_jobs.ledger_export_by_month(
        spark, str(src), output=str(tmp_path / "export")).collect()}
    assert summary[None] == (1, D("10.00"))
    assert summary[dt.date(2024, 3, 1)] == (6, D("800.01"))
    back = spark.read.parquet(str(tmp_path / "export")).select(*schemas.LEDGER_COLUMNS)
    assert sorted(back.collect()) == sorted(fx.ledger(spark).collect())
