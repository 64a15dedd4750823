"""spendlake: expense analytics over many users' ledgers, built on Spark.

The package turns a ledger of expenses, monthly category budgets, receipt
extractions and tax return templates into DataFrames: validated ledger rows,
spending metrics, budget status and alerts, receipt-to-ledger ingestion and
template-driven tax returns. Every operator is a DataFrame-to-DataFrame
function; jobs in :mod:`spendlake.plans` wire them to tables on storage and
:mod:`spendlake.streaming` runs the incremental forms.
"""

__version__ = "0.1.0"
