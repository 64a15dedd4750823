"""The ledger: validation, conformance to its schema, entry ingestion and upkeep.

The ledger holds one row per expense with the columns of
:data:`spendlake.schemas.EXPENSES`. Keyed-in entries arrive at least once and
out of order; they are collapsed per ``entry_id`` (earliest delivery wins),
validated by the entry rule, conformed to the ledger's column limits and
given ledger defaults before they are appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.money import MONEY_LIMIT, exact_sum, to_money
from spendlake.functions.vocabulary import Vocabulary

VENDOR_MAX = 255
CATEGORY_MAX = 100
DEFAULT_USER = 1
MANUAL = "manual_entry"
RECEIPT = "receipt_scan"
CONTENT_COLUMNS = ["user_id", "vendor", "amount", "category", "transaction_date",
                   "description", "is_recurring", "source_type", "raw_data"]


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, or null when every check passes."""
    out = F.lit(None).cast("string")
    for ok, message in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(message)).otherwise(out)
    return out


def vendor_present(vendor: Column) -> Column:
    """Not null and not empty; a vendor of only spaces is present."""
    return F.coalesce(vendor.isNotNull() & (vendor != ""), F.lit(False))


def positive(amount: Column) -> Column:
    return F.coalesce((amount > 0) & ~F.isnan(amount.cast("double")), F.lit(False))


def transaction_validate(tx: DataFrame) -> DataFrame:
    """Flag each row: valid when the vendor is non-empty and the amount above 0."""
    valid = vendor_present(F.col("vendor")) & positive(F.col("amount"))
    return tx.select("id", valid.alias("valid"))


def table_conform(rows: DataFrame) -> DataFrame:
    """Fit raw rows to the ledger schema.

    Absent columns get the ledger's defaults (``is_recurring`` false,
    ``source_type`` 'receipt_scan', ``raw_data`` null); present columns keep
    their values. Money is rounded half up to two decimals, null when it does
    not fit. ``conform_ok`` is false when text is too long for its column or an
    amount does not fit; ``reject_reason`` then names the first problem.
    """
    defaults = {"is_recurring": F.lit(False), "source_type": F.lit(RECEIPT),
                "raw_data": F.lit(None).cast("string")}
    for name, value in defaults.items():
        if name not in rows.columns:
            rows = rows.withColumn(name, value)
    money = to_money(F.col("amount"))
    reason = first_failure(
        ((F.length("vendor") <= VENDOR_MAX) | F.col("vendor").isNull(),
         f"vendor longer than {VENDOR_MAX} characters"),
        ((F.length("category") <= CATEGORY_MAX) | F.col("category").isNull(),
         f"category longer than {CATEGORY_MAX} characters"),
        (F.col("amount").isNull() | money.isNotNull(), "amount does not fit decimal(10,2)"),
    )
    cols = [money.alias("amount") if c == "amount" else F.col(c)
            for c in rows.columns if c not in defaults]
    return rows.select(*cols, *defaults, reason.isNull().alias("conform_ok"),
                       reason.alias("reject_reason"))


def collapse_deliveries(entries: DataFrame) -> DataFrame:
    """One row per ``entry_id``: the earliest delivery (repeats and redeliveries count once)."""
    cols = [c for c in entries.columns if c != "entry_id"]
    first = F.min_by(F.struct(*cols), F.col("submitted_at"))
    return entries.groupBy("entry_id").agg(first.alias("_e")).select("entry_id", "_e.*")


def manual_entries(entries: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Turn distinct keyed-in entries into ledger-shaped rows marked accepted or not.

    Defaults: a null user is user 1, a null date the day of submission, a null
    description ''. The amount is rounded half up, null when it does not fit.
    """
    e = collapse_deliveries(entries)
    money = to_money(F.col("amount"))
    reason = first_failure(
        (vendor_present(F.col("vendor")), "vendor is missing or empty"),
        (positive(F.col("amount")), "amount is missing or not above 0"),
        (vocabulary.contains(F.col("category")), "category is not in the vocabulary"),
        (F.length("vendor") <= VENDOR_MAX, f"vendor longer than {VENDOR_MAX} characters"),
        (money.isNotNull(), f"amount is not below {MONEY_LIMIT:,}"),
    )
    return e.select(
        "entry_id",
        F.coalesce(F.col("user_id"), F.lit(DEFAULT_USER).cast("bigint")).alias("user_id"),
        "vendor", money.alias("amount"), "category",
        F.coalesce(F.col("transaction_date"), F.to_date("submitted_at")).alias("transaction_date"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        F.lit(False).alias("is_recurring"),
        F.lit(MANUAL).alias("source_type"),
        F.lit(None).cast("string").alias("raw_data"),
        "submitted_at",
        reason.isNull().alias("accepted"), reason.alias("reject_reason"))


MANUAL_ENTRY_COLUMNS = ["entry_id", "user_id", "vendor", "amount", "category",
                        "transaction_date", "description", "source_type", "accepted",
                        "reject_reason"]


def manual_entry_ingest(entries: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every distinct entry as a ledger-shaped row with ``accepted`` and ``reject_reason``."""
    return manual_entries(entries, vocabulary).select(*MANUAL_ENTRY_COLUMNS)


def identical_ledger_rows(tx: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column but ``id`` and ``created_at``.

    Null equals null. A first pass shuffles only a 64-bit hash of each row's
    content to find candidate groups; only candidate rows (a small share) then
    travel with their full text for the exact grouping, so long descriptions
    and receipt documents of unique rows never cross the network.
    """
    hashed = tx.withColumn("_h", F.xxhash64(*[F.col(c) for c in CONTENT_COLUMNS]))
    candidates = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") > 1).select("_h"))
    repeated = hashed.join(candidates, "_h", "left_semi")
    groups = (repeated.groupBy("_h", *CONTENT_COLUMNS)
              .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n_rows"),
                   F.sort_array(F.collect_list("id")).alias("ids")))
    return (groups.filter(F.col("n_rows") > 1)
            .select("first_id", "user_id", "vendor", "amount", "transaction_date", "n_rows", "ids"))


def month_of(date_col: Column) -> Column:
    return F.trunc(date_col, "month")


def month_folder_summary(written: DataFrame) -> DataFrame:
    """Per month folder: number of rows and exact total."""
    return (written.groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_rows"), exact_sum(F.col("amount")).alias("total")))


def users_insert_missing(users: DataFrame, incoming: DataFrame | None = None) -> DataFrame:
    """The account register with each email registered once.

    Rows are insertions in id order: a row whose email exactly equals the
    email of a row with a smaller id is not inserted; rows with a null email
    always are. With ``incoming``, its rows are inserted into ``users`` and a
    row repeated under the same id counts once, so re-running on the output or
    re-sending rows changes nothing. The first id per email is found by an
    aggregation (map-side combined), so a much-repeated email is no hot task.
    """
    rows = users if incoming is None else users.unionByName(incoming).dropDuplicates(["id"])
    firsts = (rows.filter(F.col("email").isNotNull()).groupBy("email")
              .agg(F.min("id").alias("id")).withColumn("_first", F.lit(True)))
    return (rows.join(firsts, ["email", "id"], "left")
            .filter(F.col("email").isNull() | F.col("_first"))
            .select("id", "name", "email", "created_at"))


# Reference SQL, in DuckDB's dialect, over the tables registered under their names.

_ROUND_DOUBLE = "TRY_CAST(ROUND(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))"

TRANSACTION_VALIDATE_SQL = """
SELECT id, COALESCE(vendor IS NOT NULL AND vendor <> '' AND amount IS NOT NULL AND amount > 0, FALSE) AS valid
FROM expenses
"""

TABLE_CONFORM_SQL = f"""
WITH r AS (SELECT *, {_ROUND_DOUBLE} AS money FROM expense_entries)
SELECT entry_id, user_id, vendor, money AS amount, category, transaction_date, description,
       FALSE AS is_recurring, 'receipt_scan' AS source_type, CAST(NULL AS VARCHAR) AS raw_data,
       NOT (COALESCE(length(vendor) > 255, FALSE) OR COALESCE(length(category) > 100, FALSE)
            OR (amount IS NOT NULL AND money IS NULL)) AS conform_ok,
       CASE WHEN COALESCE(length(vendor) > 255, FALSE) THEN 'vendor longer than 255 characters'
            WHEN COALESCE(length(category) > 100, FALSE) THEN 'category longer than 100 characters'
            WHEN amount IS NOT NULL AND money IS NULL THEN 'amount does not fit decimal(10,2)'
       END AS reject_reason
FROM r
"""

_ENTRIES = f"""
WITH d AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY entry_id ORDER BY submitted_at) AS rn
    FROM expense_entries) t WHERE rn = 1
), v AS (SELECT category AS vc FROM categories WHERE vocabulary = 'personal'),
e AS (
  SELECT d.*, {_ROUND_DOUBLE} AS money,
         (vendor IS NOT NULL AND vendor <> '' AND amount IS NOT NULL AND amount > 0
          AND category IN (SELECT vc FROM v) AND length(vendor) <= 255
          AND {_ROUND_DOUBLE} IS NOT NULL) AS ok
  FROM d
)
"""

MANUAL_ENTRY_INGEST_SQL = _ENTRIES + """
SELECT entry_id, COALESCE(user_id, 1) AS user_id, vendor, money AS amount, category,
       COALESCE(transaction_date, CAST(submitted_at AS DATE)) AS transaction_date,
       COALESCE(description, '') AS description, 'manual_entry' AS source_type,
       COALESCE(ok, FALSE) AS accepted,
       CASE WHEN vendor IS NULL OR vendor = '' THEN 'vendor is missing or empty'
            WHEN amount IS NULL OR NOT amount > 0 THEN 'amount is missing or not above 0'
            WHEN category IS NULL OR category NOT IN (SELECT vc FROM v)
              THEN 'category is not in the vocabulary'
            WHEN length(vendor) > 255 THEN 'vendor longer than 255 characters'
            WHEN money IS NULL THEN 'amount is not below 100,000,000' END AS reject_reason
FROM e
"""

ACCEPTED_ENTRIES_SQL = _ENTRIES + """, accepted AS (
  SELECT entry_id, COALESCE(user_id, 1) AS user_id, category, money AS amount, submitted_at,
         COALESCE(transaction_date, CAST(submitted_at AS DATE)) AS transaction_date
  FROM e WHERE ok
)"""

LEDGER_BATCH_INGEST_SQL = _ENTRIES + """
SELECT entry_id,
       (SELECT MAX(id) FROM expenses) + ROW_NUMBER() OVER (ORDER BY entry_id) AS id,
       COALESCE(user_id, 1) AS user_id, vendor, money AS amount, category,
       COALESCE(transaction_date, CAST(submitted_at AS DATE)) AS transaction_date,
       COALESCE(description, '') AS description, FALSE AS is_recurring,
       'manual_entry' AS source_type, CAST(NULL AS VARCHAR) AS raw_data
FROM e WHERE ok
"""

LEDGER_SCAN_SQL = """
SELECT id, user_id, vendor, amount, category, transaction_date, description, is_recurring,
       source_type, raw_data, created_at
FROM expenses
"""

IDENTICAL_LEDGER_ROWS_SQL = """
SELECT MIN(id) AS first_id, user_id, vendor, amount, transaction_date, COUNT(*) AS n_rows,
       list_sort(list(id)) AS ids
FROM expenses
GROUP BY user_id, vendor, amount, category, transaction_date, description, is_recurring,
         source_type, raw_data
HAVING COUNT(*) > 1
"""

LEDGER_EXPORT_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, COUNT(*) AS n_rows,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total
FROM expenses GROUP BY 1
"""

USERS_INSERT_MISSING_SQL = """
SELECT id, name, email, created_at FROM users u
WHERE email IS NULL OR id = (SELECT MIN(id) FROM users f WHERE f.email = u.email)
"""
