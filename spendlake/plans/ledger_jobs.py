"""Ledger jobs: reading, validating, conforming and loading entries, and upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake import schemas
from spendlake.functions.vocabulary import load_vocabulary
from spendlake.operators import alerts, ledger
from spendlake.plans.common import DEFAULT_VOCABULARY, out_dir, tables, write_and_read
from spendlake.session import load_time, stage
from spendlake.sources.ledger_store import LedgerStore
from spendlake.sources.month_ledger import MonthLedger

INGEST_COLUMNS = ["entry_id", "id", "user_id", "vendor", "amount", "category",
                  "transaction_date", "description", "is_recurring", "source_type", "raw_data",
                  "created_at"]


def ledger_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored ledger row with its declared schema; mismatched files raise."""
    return tables(spark, tables_dir).expenses


def transaction_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row flagged valid (non-empty vendor, positive amount) or not."""
    return ledger.transaction_validate(tables(spark, tables_dir).expenses)


def table_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries fitted to the ledger schema with defaults, rounding and a conformance flag."""
    entries = tables(spark, tables_dir).expense_entries.drop("submitted_at")
    return ledger.table_conform(entries)


def manual_entry_ingest(spark: SparkSession, tables_dir: str,
                        vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """Distinct entries as ledger rows marked accepted or rejected, nothing written."""
    t = tables(spark, tables_dir)
    return ledger.manual_entry_ingest(t.expense_entries, load_vocabulary(t.categories, vocabulary))


def ingest_entries(store: LedgerStore, entries: DataFrame, vocab, load_id: str | None = None):
    """Load entries into ``store``: append accepted rows, quarantine the others.

    Entries already appended or quarantined by an earlier load are dropped
    first, so a rerun or a replayed micro-batch adds nothing twice. Returns
    ``(appended, quarantined)`` for this load.
    """
    at = load_time()
    rows = stage(store.undecided(ledger.manual_entries(entries, vocab), "entry_id"))
    accepted = rows.filter("accepted").drop("accepted", "reject_reason", "submitted_at")
    rejected = rows.filter(~F.col("accepted")).drop("accepted")
    appended = store.append(accepted, "entry_id", at, load_id, undecided=True)
    quarantined = store.quarantine(rejected, "entry_id", "validation", at, load_id,
                                   undecided=True)
    return appended, quarantined


def ledger_batch_ingest(spark: SparkSession, tables_dir: str,
                        vocabulary: str = DEFAULT_VOCABULARY,
                        ledger_dir: str | None = None) -> DataFrame:
    """Load ``expense_entries`` into the ledger and return the rows that they became.

    The stored ``expenses`` table is the ledger's base; accepted rows are
    appended under ``<ledger_dir>/appended`` and rejects recorded under
    ``<ledger_dir>/quarantine``. Running it again appends nothing twice and
    returns the same rows.
    """
    t = tables(spark, tables_dir)
    root = out_dir(spark, "ledger", ledger_dir)
    store = LedgerStore(spark, t.expenses, f"{root}/appended", f"{root}/quarantine")
    ingest_entries(store, t.expense_entries, load_vocabulary(t.categories, vocabulary))
    return store.loaded(t.expense_entries, "entry_id").select(*INGEST_COLUMNS)


def entry_load_alerts(spark: SparkSession, tables_dir: str, vocabulary: str = DEFAULT_VOCABULARY,
                      ledger_dir: str | None = None) -> DataFrame:
    """Load ``expense_entries`` and tell whether each brings its category near or over budget.

    One row per accepted entry, with the ledger id that it got. Entries count in the order in which
    they were submitted, on top of the stored ledger. Running it again appends nothing twice and returns
    the same rows.
    """
    t = tables(spark, tables_dir)
    root = out_dir(spark, "ledger", ledger_dir)
    store = LedgerStore(spark, t.expenses, f"{root}/appended", f"{root}/quarantine")
    vocab = load_vocabulary(t.categories, vocabulary)
    ingest_entries(store, t.expense_entries, vocab)
    accepted = stage(ledger.manual_entries(t.expense_entries, vocab).filter("accepted")
                     .select("entry_id", "user_id", "category", "transaction_date", "amount", "submitted_at"))
    ids = store.loaded(t.expense_entries, "entry_id").select("entry_id", "id")
    return (alerts.entry_alerts(accepted, t.expenses, t.budgets).join(ids, "entry_id")
            .select("entry_id", "id", "user_id", "category", "month", "amount", "spent", "monthly_limit",
                    "level", "percentage"))


def ledger_compaction(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Merge the small loads of ``ledger_appends`` into the ledger's month folders and return the ledger.

    The folders lie under ``ledger_dir``; where there are none yet, the stored ``expenses`` come first.
    Rows keep their ids and load keys, so a :class:`LedgerStore` on top of the returned ledger loads no
    entry or receipt again.
    """
    t = tables(spark, tables_dir)
    months = MonthLedger(spark, out_dir(spark, "month_ledger", ledger_dir))
    nothing = {c: F.lit(None).cast("bigint") for c in ("load_id", "entry_id", "receipt_id")}
    months.merge(t.expenses.withColumns(nothing))
    months.merge(t.ledger_appends)
    return months.read().select("id", *nothing, "month", *schemas.LEDGER_COLUMNS[1:])


def identical_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of rows equal in every column but id and creation time."""
    return ledger.identical_ledger_rows(tables(spark, tables_dir).expenses)


def ledger_export_by_month(spark: SparkSession, tables_dir: str,
                           output: str | None = None) -> DataFrame:
    """Write the ledger into one folder per month of transaction date and summarise them.

    Rows are range-partitioned on ``(month, id)`` before the write, so each
    task writes a few contiguous months and a busy month is split across
    tasks instead of landing in one. The summary is computed from the files
    read back, not from the input.
    """
    path = out_dir(spark, "ledger_export_by_month", output)
    tx = tables(spark, tables_dir).expenses
    staged = (tx.withColumn("month", ledger.month_of(F.col("transaction_date")))
              .repartitionByRange("month", "id"))
    staged.write.partitionBy("month").parquet(path)
    back_schema = T.StructType(list(schemas.EXPENSES.fields)
                               + [T.StructField("month", T.DateType())])
    written = spark.read.schema(back_schema).parquet(path)
    return ledger.month_folder_summary(written)


def users_insert_missing(spark: SparkSession, tables_dir: str,
                         output: str | None = None) -> DataFrame:
    """Build the account register (one row per email) and write it to a new folder."""
    register = ledger.users_insert_missing(tables(spark, tables_dir).users)
    return write_and_read(register, out_dir(spark, "users_register", output))
