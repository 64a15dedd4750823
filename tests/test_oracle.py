"""Every query with reference SQL matches DuckDB on the sf0.01 tables and on the odd tables."""

import pytest

from spendlake.operators import (alerts, budgets, ledger, receipts, recurring, spending, suspects,
                                 tax)
from spendlake.plans import (budget_jobs, ledger_jobs, receipt_jobs, spending_jobs, tax_jobs)
from spendlake.streaming import metrics_stream
from tests.compare import assert_same, duck

PAIRS = [
    (budget_jobs.budget_status_report, budgets.BUDGET_STATUS_REPORT_SQL),
    (budget_jobs.budget_status_all_months, budgets.BUDGET_STATUS_ALL_MONTHS_SQL),
    (budget_jobs.users_over_budget, budgets.USERS_OVER_BUDGET_SQL),
    (budget_jobs.month_transactions, budgets.MONTH_TRANSACTIONS_SQL),
    (budget_jobs.budget_vs_spend, budgets.BUDGET_VS_SPEND_SQL),
    (budget_jobs.budget_upsert, budgets.BUDGET_UPSERT_SQL),
    (budget_jobs.budget_alerts, alerts.BUDGET_ALERTS_SQL),
    (budget_jobs.budget_alerts_summary_mode, alerts.BUDGET_ALERTS_SUMMARY_MODE_SQL),
    (budget_jobs.alert_counts, alerts.ALERT_COUNTS_SQL),
    (budget_jobs.budget_history_alerts, alerts.BUDGET_HISTORY_ALERTS_SQL),
    (receipt_jobs.extraction_accuracy, receipts.EXTRACTION_ACCURACY_SQL),
    (spending_jobs.recurring_expenses, recurring.RECURRING_EXPENSES_SQL),
    (spending_jobs.suspect_amounts, suspects.SUSPECT_AMOUNTS_SQL),
    (spending_jobs.dashboard_kpis, spending.DASHBOARD_KPIS_SQL),
    (spending_jobs.dashboard_kpis_by_user, spending.DASHBOARD_KPIS_BY_USER_SQL),
    (spending_jobs.spend_by_category, spending.SPEND_BY_CATEGORY_SQL),
    (spending_jobs.spend_by_category_by_user, spending.SPEND_BY_CATEGORY_BY_USER_SQL),
    (spending_jobs.ledger_quick_stats, spending.LEDGER_QUICK_STATS_SQL),
    (spending_jobs.ledger_quick_stats_by_user, spending.LEDGER_QUICK_STATS_BY_USER_SQL),
    (spending_jobs.latest_n_kpis, spending.LATEST_N_KPIS_SQL),
    (spending_jobs.latest_n_spend_by_category, spending.LATEST_N_SPEND_BY_CATEGORY_SQL),
    (spending_jobs.list_transactions, spending.LIST_TRANSACTIONS_SQL),
    (spending_jobs.list_transactions_by_user, spending.LIST_TRANSACTIONS_BY_USER_SQL),
    (spending_jobs.recent_transactions, spending.RECENT_TRANSACTIONS_SQL),
    (spending_jobs.spending_trends, spending.SPENDING_TRENDS_SQL),
    (receipt_jobs.receipt_failed_report, receipts.RECEIPT_FAILED_REPORT_SQL),
    (ledger_jobs.manual_entry_ingest, ledger.MANUAL_ENTRY_INGEST_SQL),
    (ledger_jobs.transaction_validate, ledger.TRANSACTION_VALIDATE_SQL),
    (ledger_jobs.table_conform, ledger.TABLE_CONFORM_SQL),
    (ledger_jobs.ledger_scan, ledger.LEDGER_SCAN_SQL),
    (ledger_jobs.users_insert_missing, ledger.USERS_INSERT_MISSING_SQL),
    (ledger_jobs.identical_ledger_rows, ledger.IDENTICAL_LEDGER_ROWS_SQL),
    (ledger_jobs.ledger_export_by_month, ledger.LEDGER_EXPORT_BY_MONTH_SQL),
    (receipt_jobs.receipt_image_scan, receipts.RECEIPT_IMAGE_SCAN_SQL),
    (receipt_jobs.responses_parse, receipts.RESPONSES_PARSE_SQL),
    (receipt_jobs.receipts_normalize, receipts.RECEIPTS_NORMALIZE_SQL),
    (receipt_jobs.category_resolve, receipts.CATEGORY_RESOLVE_SQL),
    (receipt_jobs.receipt_corrections_latest, receipts.RECEIPT_CORRECTIONS_LATEST_SQL),
    (receipt_jobs.receipt_reject_summary, receipts.RECEIPT_REJECT_SUMMARY_SQL),
    (tax_jobs.tax_rule_amounts, tax.TAX_RULE_AMOUNTS_SQL),
    (tax_jobs.tax_summary, tax.TAX_SUMMARY_SQL),
    (tax_jobs.tax_statement_lines, tax.TAX_STATEMENT_LINES_SQL),
    (tax_jobs.tax_return_generate, tax.TAX_RETURN_GENERATE_SQL),
    (tax_jobs.tax_return_resolve, tax.TAX_RETURN_RESOLVE_SQL),
    (metrics_stream.monthly_spend_stream, metrics_stream.MONTHLY_SPEND_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql) >= 0


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql) >= 0


def test_ingest_matches_reference_sql(spark, sf_dir):
    appended = ledger_jobs.ledger_batch_ingest(spark, sf_dir).drop("created_at")
    sql = f"SELECT {', '.join(appended.columns)} FROM ({ledger.LEDGER_BATCH_INGEST_SQL})"
    assert_same(appended, duck(sf_dir), sql)
    loaded = receipt_jobs.receipts_ingest(spark, sf_dir).drop("created_at")
    sql = f"SELECT {', '.join(loaded.columns)} FROM ({receipts.RECEIPTS_INGEST_SQL})"
    assert_same(loaded, duck(sf_dir), sql)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_entry_alerts_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(ledger_jobs.entry_load_alerts(spark, folder).drop("id"), duck(folder), alerts.ENTRY_LOAD_ALERTS_SQL)
