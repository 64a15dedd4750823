"""Receipt jobs: scanning uploads, calling the extractor and loading answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.functions.vocabulary import load_vocabulary
from spendlake.operators import receipts, spending
from spendlake.plans.common import DEFAULT_VOCABULARY, out_dir, tables, write_and_read
from spendlake.plans.ledger_jobs import ingest_entries
from spendlake.session import load_time, stage
from spendlake.sources.files import image_files
from spendlake.sources.ledger_store import LedgerStore, read_or_empty

INGEST_COLUMNS = ["receipt_id", "id", "user_id", "vendor", "amount", "category",
                  "transaction_date", "description", "is_recurring", "source_type", "raw_data",
                  "created_at"]
FAILED_RECEIPTS = T.StructType([T.StructField("receipt_id", T.LongType()),
                               T.StructField("user_id", T.LongType()),
                               T.StructField("reject_reason", T.StringType())])
LEDGER_FIELDS = ["receipt_id", "user_id", "vendor", "amount", "category", "transaction_date",
                 "description", "is_recurring", "source_type", "raw_data"]


def receipt_image_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uploaded files that are jpg, jpeg or png images."""
    files = tables(spark, tables_dir).receipt_images
    return image_files(files).select("receipt_id", "user_id", "path", "modification_time",
                                     "length")


def responses_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extractor answer split into parsed JSON text or a reject."""
    return receipts.responses_parse(tables(spark, tables_dir).receipt_responses)


def receipts_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger fields of every parsed answer, with defaults for missing values."""
    return receipts.receipts_normalize(tables(spark, tables_dir).receipt_responses)


def category_resolve(spark: SparkSession, tables_dir: str,
                     vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """Every ledger row's category mapped onto the vocabulary."""
    t = tables(spark, tables_dir)
    return receipts.category_resolve(t.expenses, load_vocabulary(t.categories, vocabulary))


def receipt_corrections_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receipt, the latest non-null reviewer value of each field."""
    return receipts.receipt_corrections_latest(tables(spark, tables_dir).receipt_corrections)


def extraction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field, how often reviewers changed what the extractor had read."""
    t = tables(spark, tables_dir)
    return receipts.extraction_accuracy(t.receipt_responses, t.receipt_corrections)


def receipt_reject_summary(spark: SparkSession, tables_dir: str,
                           vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """Per user, receipts accepted and failed at extraction, parsing or validation."""
    t = tables(spark, tables_dir)
    classified = receipts.classify_receipts(t.receipt_responses, t.receipt_corrections,
                                            load_vocabulary(t.categories, vocabulary))
    return receipts.receipt_reject_summary(classified)


def receipt_extract(spark: SparkSession, tables_dir: str, extractor: receipts.Extractor,
                    vocabulary: str = DEFAULT_VOCABULARY, output: str | None = None) -> DataFrame:
    """Send every receipt image once to ``extractor`` and store the answers.

    The answers are written to ``output`` (by default a fresh folder) and
    read back, so later steps never call the extractor again.
    """
    t = tables(spark, tables_dir)
    vocab = load_vocabulary(t.categories, vocabulary)
    extracted = receipts.receipt_extract(t.receipt_images, extractor, list(vocab.categories))
    return write_and_read(extracted, out_dir(spark, "receipt_extract", output))


def ingest_answers(store: LedgerStore, answers: DataFrame, corrections: DataFrame, vocab,
                   failed_path: str | None = None, load_id: str | None = None):
    """Load extractor answers into ``store``.

    Accepted receipts are appended to the ledger, parse and validation rejects
    are quarantined with their reason, and receipts whose every attempt failed
    are written to ``failed_path``. Receipts already decided in an earlier
    load are skipped. Returns this load's appended rows.
    """
    at = load_time()
    classified = stage(store.undecided(receipts.classify_receipts(answers, corrections, vocab), "receipt_id"))
    accepted = classified.filter(F.col("status") == receipts.ACCEPTED).select(*LEDGER_FIELDS)
    appended = store.append(accepted, "receipt_id", at, load_id, undecided=True)
    rejected = classified.filter(F.col("status").isin(receipts.PARSE_REJECT,
                                                       receipts.VALIDATION_REJECT))
    store.quarantine(rejected, "receipt_id", F.col("status"), at, load_id, undecided=True)
    if failed_path:
        reported = read_or_empty(store.spark, failed_path, FAILED_RECEIPTS).select("receipt_id")
        (classified.filter(F.col("status") == receipts.FAILED)
         .select("receipt_id", "user_id", "reject_reason")
         .join(reported, "receipt_id", "left_anti")
         .write.mode("append").parquet(failed_path))
    return appended


def receipts_ingest(spark: SparkSession, tables_dir: str, vocabulary: str = DEFAULT_VOCABULARY,
                    ledger_dir: str | None = None) -> DataFrame:
    """Load stored extractor answers into the ledger and return the rows that they became.

    Running it again appends nothing twice and returns the same rows.
    """
    t = tables(spark, tables_dir)
    root = out_dir(spark, "ledger", ledger_dir)
    store = LedgerStore(spark, t.expenses, f"{root}/appended", f"{root}/quarantine")
    ingest_answers(store, t.receipt_responses, t.receipt_corrections,
                   load_vocabulary(t.categories, vocabulary), failed_path=f"{root}/failed_receipts")
    return store.loaded(t.receipt_responses, "receipt_id").select(*INGEST_COLUMNS)


def apply_corrections(store: LedgerStore, answers: DataFrame, corrections: DataFrame, vocab) -> DataFrame:
    """Bring reviewers' ``corrections`` into a ledger that already holds the receipts.

    The store keeps all corrections that it was given, so they may arrive in any order and any number of
    runs. Returns what became of the corrected receipts since they were first saved: one row for each
    that was updated, added or removed.
    """
    touched = corrections.select("receipt_id").filter(F.col("receipt_id").isNotNull()).distinct()
    known = store.known_corrections(corrections)
    corrected = stage(receipts.classify_receipts(answers.join(touched, "receipt_id", "left_semi"), known, vocab))
    store.revise(corrected.select(*LEDGER_FIELDS, "reject_reason"), receipts.CORRECTED_FIELDS, load_time())
    return receipts.changed_receipts(store.first_saved(touched), store.receipt_states(touched))


def late_corrections_apply(spark: SparkSession, tables_dir: str, vocabulary: str = DEFAULT_VOCABULARY,
                           ledger_dir: str | None = None) -> DataFrame:
    """Save receipts as the extractor read them, then apply the corrections that came later.

    Returns the receipts whose ledger rows the corrections changed. Running it again changes
    nothing and returns the same rows.
    """
    t = tables(spark, tables_dir)
    root = out_dir(spark, "ledger", ledger_dir)
    vocab = load_vocabulary(t.categories, vocabulary)
    store = LedgerStore(spark, t.expenses, f"{root}/appended", f"{root}/quarantine")
    ingest_answers(store, t.receipt_responses, t.receipt_corrections.limit(0), vocab,
                   failed_path=f"{root}/failed_receipts")
    return apply_corrections(store, t.receipt_responses, t.receipt_corrections, vocab)


def failed_receipts(store: LedgerStore, failed_path: str) -> DataFrame:
    """Receipts without any usable answer so far; later successes are left out."""
    return store.undecided(read_or_empty(store.spark, failed_path, FAILED_RECEIPTS), "receipt_id")


def receipt_failed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts that no extraction attempt could read, with the last error and the user's total."""
    return receipts.receipt_failed_report(tables(spark, tables_dir).receipt_responses)


def ledger_refresh(spark: SparkSession, tables_dir: str, vocabulary: str = DEFAULT_VOCABULARY,
                   ledger_dir: str | None = None) -> DataFrame:
    """Load delivered entries and receipt answers into one ledger, then report spending per user.

    Both loads share one folder and one range of ids, and the report covers stored and
    new rows together. Running it again loads nothing twice and returns the same rows. Other
    reports run over the same ledger through ``LedgerStore.ledger()``.
    """
    t = tables(spark, tables_dir)
    root = out_dir(spark, "ledger", ledger_dir)
    vocab = load_vocabulary(t.categories, vocabulary)
    store = LedgerStore(spark, t.expenses, f"{root}/appended", f"{root}/quarantine")
    ingest_entries(store, t.expense_entries, vocab)
    ingest_answers(store, t.receipt_responses, t.receipt_corrections, vocab,
                   failed_path=f"{root}/failed_receipts")
    metrics = spending.dashboard_kpis(store.ledger(), ["user_id"])
    loaded = (store.appended().groupBy(F.col("user_id").alias("_user"))
              .agg(F.count("entry_id").alias("_entries"), F.count("receipt_id").alias("_receipts")))
    return (metrics.join(loaded, F.col("user_id").eqNullSafe(F.col("_user")), "left")
            .select("user_id", "n_transactions",
                    F.coalesce("_entries", F.lit(0)).cast("bigint").alias("n_from_entries"),
                    F.coalesce("_receipts", F.lit(0)).cast("bigint").alias("n_from_receipts"),
                    "total_spent", "mean_amount", "n_categories"))


def receipt_scan_to_ledger(spark: SparkSession, tables_dir: str,
                           extractor: receipts.Extractor,
                           vocabulary: str = DEFAULT_VOCABULARY,
                           work_dir: str | None = None) -> DataFrame:
    """Scan receipt images, extract them once, and load the answers into the ledger.

    Returns one row per image receipt: its final state, the reason when it was
    not accepted, and the ledger id it received when it was.
    """
    t = tables(spark, tables_dir)
    root = out_dir(spark, "receipt_scan_to_ledger", work_dir)
    vocab = load_vocabulary(t.categories, vocabulary)
    extracted = write_and_read(
        receipts.receipt_extract(t.receipt_images, extractor, list(vocab.categories)),
        f"{root}/extracted")
    answers = receipts.answers_from_extraction(extracted, F.lit(load_time()).cast("timestamp_ntz"))
    store = LedgerStore(spark, t.expenses, f"{root}/ledger/appended", f"{root}/ledger/quarantine")
    ingest_answers(store, answers, t.receipt_corrections, vocab,
                   failed_path=f"{root}/ledger/failed_receipts")
    appended = store.appended().select("receipt_id", F.col("id").alias("ledger_id"))
    failed = failed_receipts(store, f"{root}/ledger/failed_receipts")
    outcomes = (store.quarantined().select("receipt_id", F.col("stage").alias("status"),
                                           "reject_reason")
                .unionByName(failed.select("receipt_id", F.lit(receipts.FAILED).alias("status"),
                                           "reject_reason")))
    return (extracted.select("receipt_id", "user_id", "path")
            .join(appended, "receipt_id", "left")
            .join(outcomes, "receipt_id", "left")
            .select("receipt_id", "user_id", "path",
                    F.coalesce("status", F.when(F.col("ledger_id").isNotNull(),
                                                F.lit(receipts.ACCEPTED))).alias("status"),
                    "reject_reason", "ledger_id"))
