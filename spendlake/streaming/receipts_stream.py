"""Receipt extraction and ingestion as files and answers arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlake import schemas
from spendlake.functions.vocabulary import load_vocabulary
from spendlake.operators import receipts
from spendlake.plans.common import DEFAULT_VOCABULARY, out_dir, tables
from spendlake.plans.receipt_jobs import INGEST_COLUMNS, ingest_answers
from spendlake.session import stage
from spendlake.sources.ledger_store import LedgerStore, read_or_empty
from spendlake.streaming.common import read_stream, run_available, start


def start_receipts_ingest_stream(spark: SparkSession, tables_dir: str, work_dir: str,
                                 vocabulary: str = DEFAULT_VOCABULARY,
                                 source: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 every: str | None = None) -> StreamingQuery:
    """Start loading arriving extractor answers into ``<work_dir>/appended``.

    Per micro-batch each receipt's first non-null answer is classified;
    receipts already appended or quarantined are skipped, so later attempts of
    a decided receipt and replayed batches add nothing. Corrections are a
    static table read when each batch runs.
    """
    t = tables(spark, tables_dir)
    store = receipt_ledger(spark, tables_dir, work_dir)
    vocab = load_vocabulary(t.categories, vocabulary)
    corrections = t.receipt_corrections

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_answers(store, batch, corrections, vocab,
                       failed_path=f"{work_dir}/failed_attempts", load_id=f"batch-{batch_id}")

    answers = read_stream(spark, source or t.path("receipt_responses"),
                          schemas.RECEIPT_RESPONSES, max_files_per_trigger)
    writer = answers.writeStream.foreachBatch(load).option("checkpointLocation",
                                                           f"{work_dir}/checkpoint")
    return start(writer, every)


def receipt_ledger(spark: SparkSession, tables_dir: str, work_dir: str) -> LedgerStore:
    """The ledger receipts are loaded into: the stored table plus ``<work_dir>/appended``."""
    return LedgerStore(spark, tables(spark, tables_dir).expenses, f"{work_dir}/appended",
                       f"{work_dir}/quarantine")


def receipts_ingest_stream(spark: SparkSession, tables_dir: str,
                           vocabulary: str = DEFAULT_VOCABULARY, work_dir: str | None = None,
                           source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the answers that have arrived; return every receipt row appended so far."""
    root = out_dir(spark, "receipts_ingest_stream", work_dir)
    run_available(start_receipts_ingest_stream(spark, tables_dir, root, vocabulary, source,
                                               max_files_per_trigger))
    return receipt_ledger(spark, tables_dir, root).appended().select(*INGEST_COLUMNS)


def without_repeats(images: DataFrame, done: DataFrame) -> DataFrame:
    """Images whose receipt isn't in ``done``.

    The ids of repeated ones are stored first. They are few, so Spark sends them to the images, and no
    image is shuffled.
    """
    repeated = stage(images.select("receipt_id").join(done, "receipt_id", "left_semi"))
    return images.join(repeated, "receipt_id", "left_anti")


def start_receipt_extract_stream(spark: SparkSession, tables_dir: str, work_dir: str,
                                 extractor: receipts.Extractor,
                                 vocabulary: str = DEFAULT_VOCABULARY,
                                 source: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 every: str | None = None) -> StreamingQuery:
    """Start sending each newly arrived image once to ``extractor``.

    Answers are appended to ``<work_dir>/answers``. Images whose receipt
    already has a stored answer are skipped, so neither a replayed batch nor a
    restart sends a file twice.
    """
    t = tables(spark, tables_dir)
    answers_path = f"{work_dir}/answers"
    categories = list(load_vocabulary(t.categories, vocabulary).categories)

    def extract(batch: DataFrame, batch_id: int) -> None:
        done = read_or_empty(spark, answers_path, receipts.EXTRACT_SCHEMA).select("receipt_id")
        fresh = without_repeats(batch, done)
        receipts.receipt_extract(fresh, extractor, categories).write.mode("append").parquet(
            answers_path)

    images = read_stream(spark, source or t.path("receipt_images"), schemas.RECEIPT_IMAGES,
                         max_files_per_trigger)
    writer = images.writeStream.foreachBatch(extract).option("checkpointLocation",
                                                             f"{work_dir}/checkpoint")
    return start(writer, every)


def receipt_extract_stream(spark: SparkSession, tables_dir: str, extractor: receipts.Extractor,
                           vocabulary: str = DEFAULT_VOCABULARY, work_dir: str | None = None,
                           source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract the images that have arrived; return every stored answer."""
    root = out_dir(spark, "receipt_extract_stream", work_dir)
    run_available(start_receipt_extract_stream(spark, tables_dir, root, extractor, vocabulary,
                                               source, max_files_per_trigger))
    return read_or_empty(spark, f"{root}/answers", receipts.EXTRACT_SCHEMA)
