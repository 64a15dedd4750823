"""Declared schemas of the tables the engine reads and writes.

Money is ``decimal(10,2)`` rupees; business dates are ``date``; audit times are
timestamps without time zone. Every column is nullable except the keys listed
in each table's description, matching how the tables are delivered.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
MEAN = T.DecimalType(14, 6)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATEGORIES = _schema(("vocabulary", T.StringType()), ("ordinal", T.IntegerType()),
                     ("category", T.StringType()))

USERS = _schema(("id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()),
                ("created_at", TS))

EXPENSES = _schema(
    ("id", T.LongType()), ("user_id", T.LongType()), ("vendor", T.StringType()),
    ("amount", MONEY), ("category", T.StringType()), ("transaction_date", T.DateType()),
    ("description", T.StringType()), ("is_recurring", T.BooleanType()),
    ("source_type", T.StringType()), ("raw_data", T.StringType()), ("created_at", TS),
)

EXPENSE_ENTRIES = _schema(
    ("entry_id", T.LongType()), ("user_id", T.LongType()), ("vendor", T.StringType()),
    ("amount", T.DoubleType()), ("category", T.StringType()),
    ("transaction_date", T.DateType()), ("description", T.StringType()), ("submitted_at", TS),
)

BUDGETS = _schema(("id", T.LongType()), ("user_id", T.LongType()), ("category", T.StringType()),
                  ("monthly_limit", MONEY), ("created_at", TS))

BUDGET_CHANGES = _schema(("change_id", T.LongType()), ("user_id", T.LongType()),
                         ("category", T.StringType()), ("monthly_limit", MONEY),
                         ("changed_at", TS))

RECEIPT_IMAGES = _schema(("receipt_id", T.LongType()), ("user_id", T.LongType()),
                         ("path", T.StringType()), ("modification_time", TS),
                         ("length", T.LongType()), ("content", T.BinaryType()))

RECEIPT_RESPONSES = _schema(("receipt_id", T.LongType()), ("user_id", T.LongType()),
                            ("attempt", T.IntegerType()), ("response", T.StringType()),
                            ("error", T.StringType()), ("responded_at", TS))

RECEIPT_CORRECTIONS = _schema(("correction_id", T.LongType()), ("receipt_id", T.LongType()),
                              ("vendor", T.StringType()), ("amount", MONEY),
                              ("category", T.StringType()), ("transaction_date", T.DateType()),
                              ("corrected_at", TS))

TAX_TEMPLATES = _schema(("user_id", T.LongType()), ("template", T.StringType()),
                        ("updated_at", TS))

TAX_MODEL_RESPONSES = _schema(("user_id", T.LongType()), ("response", T.StringType()),
                              ("error", T.StringType()))

BUDGET_HISTORY = _schema(("history_id", T.LongType()), ("user_id", T.LongType()), ("category", T.StringType()),
                         ("monthly_limit", MONEY), ("valid_from", TS))

#: Ledger rows from small loads, with the load and the entry or receipt that they came from.
LEDGER_APPENDS = T.StructType([EXPENSES["id"], *_schema(("load_id", T.LongType()), ("entry_id", T.LongType()),
                                                        ("receipt_id", T.LongType())), *EXPENSES.fields[1:]])

TABLES: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "users": USERS,
    "expenses": EXPENSES,
    "expense_entries": EXPENSE_ENTRIES,
    "budgets": BUDGETS,
    "budget_changes": BUDGET_CHANGES,
    "receipt_images": RECEIPT_IMAGES,
    "receipt_responses": RECEIPT_RESPONSES,
    "receipt_corrections": RECEIPT_CORRECTIONS,
    "tax_templates": TAX_TEMPLATES,
    "tax_model_responses": TAX_MODEL_RESPONSES,
    "budget_history": BUDGET_HISTORY,
    "ledger_appends": LEDGER_APPENDS,
}

LEDGER_COLUMNS = [f.name for f in EXPENSES.fields]
