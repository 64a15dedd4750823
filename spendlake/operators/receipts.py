"""Receipts: from extractor answers to validated ledger rows.

An extractor (any callable the caller supplies) turns each receipt image into
text. Its answers are parsed as strict JSON after removing a Markdown fence,
coerced into ledger fields with fixed defaults for missing values, mapped onto the
category vocabulary, overridden by reviewer corrections and validated. Each
receipt ends in exactly one state: failed (no answer), parse reject,
validation reject or accepted. Everything but the extractor call itself runs
as built-in column expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.functions.documents import (field, is_number, trim_ws, variant_text,
                                           filter_parsed, with_document, with_unfenced)
from spendlake.functions.vocabulary import Vocabulary
from spendlake.operators.ledger import VENDOR_MAX, first_failure, positive, vendor_present
from spendlake.schemas import MONEY
from spendlake.session import ship_with_tasks
from spendlake.sources.files import image_files

RECEIPT = "receipt_scan"
DESCRIPTION_PREFIX = "Receipt from "
FAILED, PARSE_REJECT, VALIDATION_REJECT, ACCEPTED = (
    "failed", "parse_reject", "validation_reject", "accepted")
_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


# Parsing and coercion ---------------------------------------------------

def parse_answers(answers: DataFrame) -> DataFrame:
    """Add ``parsed``, ``json_text`` and the parsed document ``_doc`` to extractor answers.

    The fence is removed and the text parsed once per answer; later field
    reads use the ``_doc`` variant column.
    """
    body = with_unfenced(answers, "response", "_body")
    parsed = with_document(body, F.col("_body"), "answer", min_keys=1)
    return (parsed.withColumnRenamed("answer_ok", "parsed")
            .withColumn("json_text", F.when(F.col("parsed"), trim_ws(F.col("_body"))))
            .withColumnRenamed("answer_doc", "_doc")
            .drop("_body"))


def responses_parse(responses: DataFrame) -> DataFrame:
    """Split answers into parsed documents (``json_text``) and rejects."""
    return parse_answers(responses).select("receipt_id", "attempt", "user_id", "parsed",
                                           "json_text")


def document_amount(raw: Column, text: Column) -> Column:
    """total_amount as money: a JSON number, or a string holding a plain decimal, else 0.

    ``raw`` is the value as a variant and ``text`` its trimmed string form.
    Rounding is half up to two decimals; a value that does not fit
    decimal(10,2) is null.
    """
    plain_text = (F.schema_of_variant(raw) == "STRING") & text.rlike(_PLAIN_DECIMAL)
    return (F.when(is_number(raw), F.try_variant_get(raw, "$", MONEY.simpleString()))
            .when(F.coalesce(plain_text, F.lit(False)), text.try_cast(MONEY))
            .otherwise(F.lit(0).cast(MONEY)))


def document_date(raw: Column, fallback: Column) -> Column:
    """The document's date when it is a real year-month-day date, else ``fallback``."""
    text = variant_text(raw)
    parsed = F.when(text.rlike(_YMD), F.try_to_date(text, "yyyy-M-d"))
    return F.coalesce(parsed, fallback)


def document_fields(docs: DataFrame, prefix: str = "") -> DataFrame:
    """Add the ledger fields of each parsed ``_doc`` with defaults for missing values.

    Missing vendor is '', an unreadable amount 0, a date that is not a real
    year-month-day date the day of ``responded_at``; the description is
    'Receipt from ' and the vendor.
    """
    raw = {k: f"_raw_{k}" for k in ("vendor", "total_amount", "date", "category")}
    for key, col in raw.items():
        docs = docs.withColumn(col, field(F.col("_doc"), f"$.{key}"))
    docs = docs.withColumn("_amount_text", trim_ws(F.try_variant_get(F.col(raw["total_amount"]),
                                                                    "$", "string")))
    vendor = F.coalesce(variant_text(F.col(raw["vendor"])), F.lit(""))
    docs = (docs.withColumn(prefix + "vendor", vendor)
            .withColumn(prefix + "amount", document_amount(F.col(raw["total_amount"]),
                                                           F.col("_amount_text")))
            .withColumn(prefix + "transaction_date",
                        document_date(F.col(raw["date"]), F.to_date("responded_at")))
            .withColumn(prefix + "category", variant_text(F.col(raw["category"])))
            .withColumn(prefix + "description",
                        F.concat(F.lit(DESCRIPTION_PREFIX), F.col(prefix + "vendor"))))
    return docs.drop(*raw.values(), "_amount_text")


def receipts_normalize(responses: DataFrame) -> DataFrame:
    """Ledger fields of every answer that parses, with defaults for missing values."""
    docs = filter_parsed(parse_answers(responses), F.col("parsed"))
    return document_fields(docs).select("receipt_id", "attempt", "user_id", "vendor", "amount",
                                        "transaction_date", "category", "description")


def category_resolve(tx: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each row's category mapped onto the vocabulary; unknown or null gives the fallback."""
    return tx.select("id", "category",
                     vocabulary.resolve(F.col("category")).alias("category_resolved"))


# Corrections ------------------------------------------------------------

CORRECTED_FIELDS = ["vendor", "amount", "category", "transaction_date"]


def receipt_corrections_latest(corrections: DataFrame) -> DataFrame:
    """Per receipt, each field's latest non-null correction (ties to the larger id)."""
    order = F.struct("corrected_at", "correction_id")
    latest = [F.max_by(f, F.when(F.col(f).isNotNull(), order)).alias(f) for f in CORRECTED_FIELDS]
    return (corrections.groupBy("receipt_id")
            .agg(*latest, F.count(F.lit(1)).alias("n_corrections")))


# Whole path -------------------------------------------------------------

def first_answers(responses: DataFrame) -> DataFrame:
    """Per receipt: the non-null answer with the lowest attempt, or null when none.

    ``min_by`` skips attempts whose ordering is null, so failed attempts never
    win; one aggregation (with map-side combine) replaces a sort per receipt.
    """
    answer = F.struct("attempt", "user_id", "response", "responded_at")
    return (responses.groupBy("receipt_id")
            .agg(F.min_by(answer, F.when(F.col("response").isNotNull(), F.col("attempt")))
                 .alias("a"),
                 F.min_by("user_id", "attempt").alias("first_user_id"))
            .select("receipt_id",
                    F.coalesce(F.col("a.user_id"), F.col("first_user_id")).alias("user_id"),
                    F.col("a.attempt").alias("attempt"), F.col("a.response").alias("response"),
                    F.col("a.responded_at").alias("responded_at")))


def classify_receipts(responses: DataFrame, corrections: DataFrame,
                      vocabulary: Vocabulary) -> DataFrame:
    """Every receipt with its final ledger fields, ``status`` and ``reject_reason``."""
    answers = (first_answers(responses)
               .withColumn("answered", F.col("response").isNotNull()))
    fields = document_fields(parse_answers(answers), prefix="x_")
    fixes = receipt_corrections_latest(corrections).select(
        "receipt_id", *[F.col(f).alias("c_" + f) for f in CORRECTED_FIELDS])
    merged = fields.join(fixes, "receipt_id", "left")
    vendor = F.coalesce("c_vendor", "x_vendor")
    amount = F.coalesce("c_amount", "x_amount")
    category = vocabulary.resolve(F.coalesce("c_category", vocabulary.resolve(F.col("x_category"))))
    reason = first_failure(
        (vendor_present(vendor), "vendor is missing or empty"),
        (positive(amount), "amount is missing or not above 0"),
        (F.length(vendor) <= VENDOR_MAX, f"vendor longer than {VENDOR_MAX} characters"),
    )
    status = (F.when(~F.col("answered"), F.lit(FAILED))
              .when(~F.col("parsed"), F.lit(PARSE_REJECT))
              .when(reason.isNotNull(), F.lit(VALIDATION_REJECT))
              .otherwise(F.lit(ACCEPTED)))
    why = (F.when(~F.col("answered"), F.lit("every extraction attempt failed"))
           .when(~F.col("parsed"), F.lit("answer is not a non-empty JSON object"))
           .otherwise(reason))
    return merged.select(
        "receipt_id", "user_id", "attempt",
        F.when(F.col("parsed"), vendor).alias("vendor"),
        F.when(F.col("parsed"), amount).alias("amount"),
        F.when(F.col("parsed"), category).alias("category"),
        F.when(F.col("parsed"), F.coalesce("c_transaction_date", "x_transaction_date"))
        .alias("transaction_date"),
        F.when(F.col("parsed"), F.col("x_description")).alias("description"),
        F.lit(False).alias("is_recurring"), F.lit(RECEIPT).alias("source_type"),
        F.col("json_text").alias("raw_data"),
        status.alias("status"), why.alias("reject_reason"))


def changed_receipts(saved: DataFrame, now: DataFrame) -> DataFrame:
    """Receipts whose ledger row differs from the one first saved, with the ``action`` that it took.

    ``now`` has a ``removed_reason`` for rows that are no longer in the ledger; these are shown as saved.
    """
    columns = ["id", "user_id", *CORRECTED_FIELDS]
    before = saved.select("receipt_id", F.struct(*columns).alias("before"))
    after = now.select("receipt_id", F.struct(*columns).alias("after"), F.col("removed_reason").isNull().alias("kept"))
    was = F.col("before").isNotNull()
    action = (F.when(was & ~F.col("kept"), "removed").when(~was & F.col("kept"), "added")
              .when(was & F.col("kept") & (F.col("before") != F.col("after")), "updated"))
    shown = F.when(F.col("kept"), F.col("after")).otherwise(F.col("before"))
    return (after.join(before, "receipt_id", "left").withColumn("action", action).filter("action is not null")
            .withColumn("shown", shown)
            .select("receipt_id", "shown.id", "shown.user_id", "action", *[f"shown.{f}" for f in CORRECTED_FIELDS]))


def receipt_reject_summary(classified: DataFrame) -> DataFrame:
    """Per user: receipts, and how many failed, were rejected or were accepted."""
    def n(status: str) -> Column:
        return F.count(F.when(F.col("status") == status, 1))

    return (classified.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_receipts"), n(FAILED).alias("n_failed"),
                 n(PARSE_REJECT).alias("n_parse_rejects"),
                 n(VALIDATION_REJECT).alias("n_validation_rejects"),
                 n(ACCEPTED).alias("n_accepted")))


def extraction_accuracy(responses: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per field: reviewed receipts, and how many of them got another value from their reviewers.

    Reviewed are receipts with a correction whose first answer parses. Only their answers are read.
    """
    fixes = receipt_corrections_latest(corrections)
    answers = first_answers(responses.join(fixes.select("receipt_id"), "receipt_id", "left_semi"))
    read = document_fields(filter_parsed(parse_answers(answers), F.col("parsed")), prefix="x_")
    reviewed = read.join(fixes, "receipt_id")
    changed = [F.count_if(F.col(f).isNotNull() & ~F.col(f).eqNullSafe(F.col("x_" + f))).alias(f)
               for f in CORRECTED_FIELDS]
    counts = reviewed.agg(F.count("*").alias("n_reviewed"), *changed)
    return (counts.unpivot("n_reviewed", CORRECTED_FIELDS, "field", "n_changed")
            .select("field", "n_reviewed", "n_changed",
                    F.when(F.col("n_reviewed") > 0, F.col("n_changed") / F.col("n_reviewed")).alias("share_changed")))


# Extraction -------------------------------------------------------------

Extractor = Callable[[bytes, list[str]], str]

EXTRACT_SCHEMA = T.StructType([
    T.StructField("receipt_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("path", T.StringType()), T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _call_each(extractor: Extractor, categories: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            responses, errors = [], []
            for content in pdf["content"]:
                try:
                    text = extractor(bytes(content), list(categories))
                    if text is None:
                        raise ValueError("extractor returned no text")
                    responses.append(str(text))
                    errors.append(None)
                except Exception as err:  # a failed call is recorded, never fatal
                    responses.append(None)
                    errors.append(f"{type(err).__name__}: {err}")
            yield pd.DataFrame({"receipt_id": pdf["receipt_id"], "user_id": pdf["user_id"],
                                "path": pdf["path"], "response": responses, "error": errors})
    return run


def receipt_extract(images: DataFrame, extractor: Extractor, categories: list[str],
                    partitions: int | None = None) -> DataFrame:
    """One answer or error per receipt image from the caller's extractor.

    Calls run on the executors in Arrow batches through ``mapInPandas``; a
    failure is kept as ``error`` and does not stop the job. ``partitions``
    spreads the calls over that many tasks (calls usually wait on a remote
    service, so more tasks than cores can pay off). Write the result out once
    and reread it: every action on this DataFrame calls again.
    """
    ship_with_tasks(sys.modules["spendlake"])
    files = image_files(images).select("receipt_id", "user_id", "path", "content")
    if partitions:
        files = files.repartition(partitions, "receipt_id")
    return files.mapInPandas(_call_each(extractor, categories), EXTRACT_SCHEMA)


def answers_from_extraction(extracted: DataFrame, responded_at: Column) -> DataFrame:
    """Shape extraction results like stored answers (one attempt per receipt)."""
    return extracted.select("receipt_id", "user_id", F.lit(1).alias("attempt"), "response",
                            "error", responded_at.alias("responded_at"))


# Reference SQL, in DuckDB's dialect, over the tables registered under their names.

RECEIPT_CORRECTIONS_LATEST_SQL = """
SELECT receipt_id,
       arg_max(vendor, (corrected_at, correction_id)) FILTER (WHERE vendor IS NOT NULL) AS vendor,
       arg_max(amount, (corrected_at, correction_id)) FILTER (WHERE amount IS NOT NULL) AS amount,
       arg_max(category, (corrected_at, correction_id)) FILTER (WHERE category IS NOT NULL) AS category,
       arg_max(transaction_date, (corrected_at, correction_id)) FILTER (WHERE transaction_date IS NOT NULL)
         AS transaction_date,
       COUNT(*) AS n_corrections
FROM receipt_corrections GROUP BY receipt_id
"""

CATEGORY_RESOLVE_SQL = """
SELECT id, category,
       CASE WHEN category IN (SELECT category FROM categories WHERE vocabulary = 'personal')
            THEN category ELSE 'Other' END AS category_resolved
FROM expenses
"""

RECEIPT_IMAGE_SCAN_SQL = """
SELECT receipt_id, user_id, path, modification_time, length
FROM receipt_images
WHERE position('.' IN path) > 0
  AND lower(split_part(path, '.', -1)) IN ('jpg', 'jpeg', 'png')
"""

_TRIMMED = r"regexp_replace(response, '^\s+|\s+$', '', 'g')"
_BODY = f"""CASE WHEN starts_with({_TRIMMED}, '```json')
               THEN CASE WHEN length({_TRIMMED}) > 10 THEN substr({_TRIMMED}, 8, length({_TRIMMED}) - 10) ELSE '' END
             WHEN starts_with({_TRIMMED}, '```')
               THEN CASE WHEN length({_TRIMMED}) > 6 THEN substr({_TRIMMED}, 4, length({_TRIMMED}) - 6) ELSE '' END
             ELSE {_TRIMMED} END"""

_PARSED_ROWS = f"""
WITH b AS (SELECT *, {_BODY} AS body FROM receipt_responses),
p AS (
  SELECT *, COALESCE(response IS NOT NULL AND json_valid(body)
                     AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                              AND len(json_keys(body)) > 0 ELSE FALSE END, FALSE) AS parsed
  FROM b
)
"""

RESPONSES_PARSE_SQL = _PARSED_ROWS + r"""
SELECT receipt_id, attempt, user_id, parsed,
       CASE WHEN parsed THEN regexp_replace(body, '^\s+|\s+$', '', 'g') END AS json_text
FROM p
"""

RECEIPTS_NORMALIZE_SQL = _PARSED_ROWS + r"""
, d AS (
  SELECT receipt_id, attempt, user_id, responded_at, body AS j,
         json_type(body, '$.total_amount') AS amount_type,
         regexp_replace(json_extract_string(body, '$.total_amount'), '^\s+|\s+$', '', 'g') AS amount_text,
         json_extract_string(body, '$.date') AS date_text
  FROM p WHERE parsed
)
SELECT receipt_id, attempt, user_id,
       COALESCE(json_extract_string(j, '$.vendor'), '') AS vendor,
       CASE WHEN amount_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(j, '$.total_amount')::VARCHAR AS DECIMAL(10,2))
            WHEN amount_type = 'VARCHAR' AND regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN TRY_CAST(amount_text AS DECIMAL(10,2))
            ELSE CAST(0 AS DECIMAL(10,2)) END AS amount,
       COALESCE(CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     THEN CAST(TRY_STRPTIME(date_text, '%Y-%m-%d') AS DATE) END,
                CAST(responded_at AS DATE)) AS transaction_date,
       json_extract_string(j, '$.category') AS category,
       'Receipt from ' || COALESCE(json_extract_string(j, '$.vendor'), '') AS description
FROM d
"""


def _resolved(x: str) -> str:
    return (f"CASE WHEN {x} IN (SELECT category FROM categories WHERE vocabulary = 'personal') "
            f"THEN {x} ELSE 'Other' END")


_FIRST_ANSWERS = """
WITH allr AS (
  SELECT receipt_id, arg_min(user_id, attempt) AS first_user FROM receipt_responses GROUP BY receipt_id
), chosen AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY receipt_id ORDER BY attempt) AS rn
    FROM receipt_responses WHERE response IS NOT NULL) t WHERE rn = 1
), receipt_responses_first AS (
  SELECT a.receipt_id, COALESCE(c.user_id, a.first_user) AS user_id, c.attempt, c.response,
         c.error, c.responded_at
  FROM allr a LEFT JOIN chosen c ON a.receipt_id = c.receipt_id
)
"""

_CLASSIFIED = (_FIRST_ANSWERS
               + _PARSED_ROWS.replace("WITH b AS", ", b AS")
               .replace("FROM receipt_responses)", "FROM receipt_responses_first)")
               + r"""
, d AS (
  SELECT receipt_id, responded_at, body AS j,
         regexp_replace(body, '^\s+|\s+$', '', 'g') AS json_text,
         json_type(body, '$.total_amount') AS amount_type,
         regexp_replace(json_extract_string(body, '$.total_amount'), '^\s+|\s+$', '', 'g') AS amount_text,
         json_extract_string(body, '$.date') AS date_text
  FROM p WHERE parsed
), n AS (
  SELECT receipt_id, json_text,
         COALESCE(json_extract_string(j, '$.vendor'), '') AS x_vendor,
         CASE WHEN amount_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract(j, '$.total_amount')::VARCHAR AS DECIMAL(10,2))
              WHEN amount_type = 'VARCHAR' AND regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN TRY_CAST(amount_text AS DECIMAL(10,2))
              ELSE CAST(0 AS DECIMAL(10,2)) END AS x_amount,
         COALESCE(CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                       THEN CAST(TRY_STRPTIME(date_text, '%Y-%m-%d') AS DATE) END,
                  CAST(responded_at AS DATE)) AS x_date,
         json_extract_string(j, '$.category') AS x_category
  FROM d
), c AS (
  SELECT receipt_id,
         arg_max(vendor, (corrected_at, correction_id)) FILTER (WHERE vendor IS NOT NULL) AS vendor,
         arg_max(amount, (corrected_at, correction_id)) FILTER (WHERE amount IS NOT NULL) AS amount,
         arg_max(category, (corrected_at, correction_id)) FILTER (WHERE category IS NOT NULL) AS category,
         arg_max(transaction_date, (corrected_at, correction_id))
           FILTER (WHERE transaction_date IS NOT NULL) AS transaction_date
  FROM receipt_corrections GROUP BY receipt_id
), m AS (
  SELECT p.receipt_id, p.user_id, p.response IS NOT NULL AS answered, p.parsed, n.json_text,
         n.x_vendor,
         CASE WHEN p.parsed THEN COALESCE(c.vendor, n.x_vendor) END AS vendor,
         CASE WHEN p.parsed THEN COALESCE(c.amount, n.x_amount) END AS amount,
         CASE WHEN p.parsed THEN """ + _resolved(
                   "COALESCE(c.category, " + _resolved("n.x_category") + ")") + r""" END AS category,
         CASE WHEN p.parsed THEN COALESCE(c.transaction_date, n.x_date) END AS transaction_date
  FROM p LEFT JOIN n ON p.receipt_id = n.receipt_id LEFT JOIN c ON p.receipt_id = c.receipt_id
), k AS (
  SELECT *, CASE WHEN NOT answered THEN 'failed'
                 WHEN NOT parsed THEN 'parse_reject'
                 WHEN vendor IS NULL OR vendor = '' OR amount IS NULL OR amount <= 0
                      OR length(vendor) > 255 THEN 'validation_reject'
                 ELSE 'accepted' END AS status
  FROM m
)
""")

RECEIPT_REJECT_SUMMARY_SQL = _CLASSIFIED + """
SELECT user_id, COUNT(*) AS n_receipts,
       COUNT(*) FILTER (WHERE status = 'failed') AS n_failed,
       COUNT(*) FILTER (WHERE status = 'parse_reject') AS n_parse_rejects,
       COUNT(*) FILTER (WHERE status = 'validation_reject') AS n_validation_rejects,
       COUNT(*) FILTER (WHERE status = 'accepted') AS n_accepted
FROM k GROUP BY user_id
"""

RECEIPTS_INGEST_SQL = _CLASSIFIED + """
SELECT receipt_id, (SELECT MAX(id) FROM expenses) + ROW_NUMBER() OVER (ORDER BY receipt_id) AS id,
       user_id, vendor, amount, category, transaction_date, 'Receipt from ' || x_vendor AS description,
       FALSE AS is_recurring, 'receipt_scan' AS source_type, json_text AS raw_data
FROM k WHERE status = 'accepted'
"""


def receipt_failed_report(responses: DataFrame) -> DataFrame:
    """Receipts whose every attempt failed (no response), with their last error.

    A receipt leaves the report once a later attempt gets any response.
    """
    last = F.max_by(F.struct("user_id", "error", "responded_at"), "attempt")
    failed = (responses.groupBy("receipt_id")
              .agg(F.count(F.lit(1)).alias("n_attempts"), F.count("response").alias("answers"),
                   last.alias("last"))
              .filter("answers = 0")
              .select("last.user_id", "receipt_id", "n_attempts", F.col("last.error").alias("last_error"),
                      F.col("last.responded_at").alias("last_tried_at")))
    per_user = (failed.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_user_failed"))
                .withColumnRenamed("user_id", "_user"))
    return failed.join(per_user, F.col("user_id").eqNullSafe(F.col("_user"))).drop("_user")


RECEIPT_FAILED_REPORT_SQL = """
WITH f AS (
  SELECT receipt_id, COUNT(*) AS n_attempts, MAX(attempt) AS attempt
  FROM receipt_responses GROUP BY receipt_id HAVING COUNT(response) = 0
)
SELECT r.user_id, f.receipt_id, f.n_attempts, r.error AS last_error, r.responded_at AS last_tried_at,
       COUNT(*) OVER (PARTITION BY r.user_id) AS n_user_failed
FROM f JOIN receipt_responses r USING (receipt_id, attempt)
"""

EXTRACTION_ACCURACY_SQL = f"""
WITH c AS ({RECEIPT_CORRECTIONS_LATEST_SQL}), n AS ({RECEIPTS_NORMALIZE_SQL}),
f AS (
  SELECT receipt_id, MIN(attempt) AS attempt FROM receipt_responses WHERE response IS NOT NULL GROUP BY receipt_id
), r AS (
  SELECT c.vendor IS NOT NULL AND c.vendor IS DISTINCT FROM n.vendor AS vendor,
         c.amount IS NOT NULL AND c.amount IS DISTINCT FROM n.amount AS amount,
         c.category IS NOT NULL AND c.category IS DISTINCT FROM n.category AS category,
         c.transaction_date IS NOT NULL AND c.transaction_date IS DISTINCT FROM n.transaction_date AS transaction_date
  FROM c JOIN f USING (receipt_id) JOIN n USING (receipt_id, attempt)
), s AS (
  SELECT COUNT(*) AS n_reviewed, COUNT(*) FILTER (WHERE vendor) AS vendor, COUNT(*) FILTER (WHERE amount) AS amount,
         COUNT(*) FILTER (WHERE category) AS category, COUNT(*) FILTER (WHERE transaction_date) AS transaction_date
  FROM r
), u AS (UNPIVOT s ON vendor, amount, category, transaction_date INTO NAME field VALUE n_changed)
SELECT field, n_reviewed, n_changed, CASE WHEN n_reviewed > 0 THEN n_changed / n_reviewed END AS share_changed FROM u
"""
