"""Physical plans: filters reach the scan, newest rows avoid a full sort, Python stays out of
the batch paths."""

import datetime as dt

from spendlake.operators import budgets, spending
from spendlake.plans import budget_jobs, ledger_jobs, receipt_jobs, spending_jobs, tax_jobs
from spendlake.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_range_is_pushed_to_parquet(spark, sf_dir):
    tx = Tables(spark, sf_dir).expenses
    text = plan(budgets.month_transactions(tx, dt.date(2025, 3, 15)))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in text


def test_projection_is_pruned(spark, sf_dir):
    tx = Tables(spark, sf_dir).expenses
    text = plan(spending.ledger_quick_stats(tx))
    assert "ReadSchema: struct<amount:decimal(10,2)>" in text


def test_newest_rows_sort_only_the_days_that_hold_them(spark, sf_dir):
    tx = Tables(spark, sf_dir).expenses
    candidates = tx.filter(spending._days_of_newest(tx, 100))
    assert "GreaterThanOrEqual(transaction_date" in plan(candidates)
    assert 100 <= candidates.count() < tx.count() / 10


def test_per_user_limit_runs_before_the_shuffle(spark, sf_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(spending_jobs.list_transactions_by_user(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_batch_queries_stay_in_the_jvm(spark, sf_dir):
    jobs = [budget_jobs.budget_alerts, budget_jobs.budget_status_all_months,
            spending_jobs.dashboard_kpis_by_user, ledger_jobs.manual_entry_ingest,
            receipt_jobs.receipt_reject_summary, tax_jobs.tax_summary,
            tax_jobs.tax_return_resolve]
    for job in jobs:
        text = plan(job(spark, sf_dir))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_running_sums_window_over_id_chunks(spark, sf_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(budget_jobs.budget_alerts(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    running = [line for line in text.splitlines()
               if "Window [" in line and "unboundedpreceding$(), currentrow$()" in line]
    assert running and all("_chunk" in line for line in running)


def test_alerts_shuffle_ledger_rows_by_id_chunk_only(spark, sf_dir):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        texts = [plan(job(spark, sf_dir)) for job in
                 (budget_jobs.budget_alerts, budget_jobs.budget_alerts_summary_mode)]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for text in texts:
        lines = text.splitlines()
        rows = [above for above, below in zip(lines, lines[1:])
                if "Exchange hashpartitioning" in above and "AS entry" in below]
        assert len(rows) == 1 and "_chunk" in rows[0]
        assert text.count("Scan parquet") == 3  # the ledger for totals and for rows, and budgets


def test_duplicate_search_shuffles_hashes_before_text(spark, sf_dir):
    text = plan(ledger_jobs.identical_ledger_rows(spark, sf_dir))
    assert "xxhash64" in text and "LeftSemi" in text


def test_parse_filters_stay_above_the_parse(spark, sf_dir):
    from spendlake.operators import receipts
    text = plan(receipts.receipts_normalize(Tables(spark, sf_dir).receipt_responses))
    filters = [line for line in text.splitlines() if "Filter" in line]
    assert filters and all("regexp_replace" not in line and "parse_json" not in line
                           for line in filters)
