"""Keyed-in entries appended to the ledger as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlake import schemas
from spendlake.functions.vocabulary import load_vocabulary
from spendlake.plans.common import DEFAULT_VOCABULARY, out_dir, tables
from spendlake.plans.ledger_jobs import INGEST_COLUMNS, ingest_entries
from spendlake.sources.ledger_store import LedgerStore
from spendlake.streaming.common import read_stream, run_available, start


def start_ledger_ingest_stream(spark: SparkSession, tables_dir: str, work_dir: str,
                               vocabulary: str = DEFAULT_VOCABULARY, source: str | None = None,
                               max_files_per_trigger: int | None = None,
                               every: str | None = None) -> StreamingQuery:
    """Start validating and appending arriving entries into ``<work_dir>/appended``.

    Each micro-batch collapses its deliveries per ``entry_id``, skips entries
    already appended or quarantined (so a late redelivery adds nothing and a
    replayed batch appends nothing twice), appends accepted rows with new ids
    and quarantines the rest. Progress lives in ``<work_dir>/checkpoint``.
    """
    t = tables(spark, tables_dir)
    vocab = load_vocabulary(t.categories, vocabulary)

    def load(batch: DataFrame, batch_id: int) -> None:
        store = ledger_store(spark, tables_dir, work_dir)  # sees the base ledger as it is now
        ingest_entries(store, batch, vocab, load_id=f"batch-{batch_id}")

    entries = read_stream(spark, source or t.path("expense_entries"), schemas.EXPENSE_ENTRIES,
                          max_files_per_trigger)
    writer = entries.writeStream.foreachBatch(load).option("checkpointLocation",
                                                           f"{work_dir}/checkpoint")
    return start(writer, every)


def ledger_store(spark: SparkSession, tables_dir: str, work_dir: str) -> LedgerStore:
    """The ledger a stream appends to: the stored table plus ``<work_dir>/appended``."""
    return LedgerStore(spark, tables(spark, tables_dir).expenses, f"{work_dir}/appended",
                       f"{work_dir}/quarantine")


def ledger_ingest_stream(spark: SparkSession, tables_dir: str,
                         vocabulary: str = DEFAULT_VOCABULARY, work_dir: str | None = None,
                         source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the entries that have arrived; return every row appended so far."""
    root = out_dir(spark, "ledger_ingest_stream", work_dir)
    run_available(start_ledger_ingest_stream(spark, tables_dir, root, vocabulary, source,
                                             max_files_per_trigger))
    return ledger_store(spark, tables_dir, root).appended().select(*INGEST_COLUMNS)
