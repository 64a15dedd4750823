"""Budget jobs: monthly status, chart data, upserts and alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators import alerts, budgets, forecast
from spendlake.plans.common import (DEFAULT_AS_OF, DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH,
                                    out_dir, tables, write_and_read)


def budget_status_report(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                         output: str | None = None) -> DataFrame:
    """Write the status table of every budget for ``as_of``'s month and return it."""
    t = tables(spark, tables_dir)
    report = budgets.budget_status_report(t.budgets, t.expenses, as_of)
    return write_and_read(report, out_dir(spark, "budget_status_report", output))


def budget_status_all_months(spark: SparkSession, tables_dir: str,
                             first_month: dt.date = DEFAULT_FIRST_MONTH,
                             last_month: dt.date = DEFAULT_LAST_MONTH) -> DataFrame:
    """Status of every budget in every month of a range, against today's limits."""
    t = tables(spark, tables_dir)
    return budgets.budget_status_all_months(t.budgets, t.expenses, first_month, last_month)


def users_over_budget(spark: SparkSession, tables_dir: str,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per user, how many budgets are Over Budget or in Warning in ``as_of``'s month."""
    t = tables(spark, tables_dir)
    return budgets.users_over_budget(budgets.budget_status_report(t.budgets, t.expenses, as_of))


def month_transactions(spark: SparkSession, tables_dir: str,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ledger rows dated in ``as_of``'s calendar month."""
    t = tables(spark, tables_dir)
    return budgets.month_transactions(t.expenses, as_of).select(
        "id", "user_id", "vendor", "amount", "category", "transaction_date", "source_type")


def budget_vs_spend(spark: SparkSession, tables_dir: str,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Chart data: each budget's limit and this month's spending as two series."""
    t = tables(spark, tables_dir)
    return budgets.budget_vs_spend(budgets.budget_summary(t.budgets, t.expenses, as_of))


def budget_upsert(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Merge ``budget_changes`` into ``budgets`` and write the result to a new folder.

    The input table is never overwritten; the merged table is written to
    ``output`` (by default a fresh folder) and read back.
    """
    t = tables(spark, tables_dir)
    merged = budgets.budget_upsert(t.budgets, t.budget_changes)
    return write_and_read(merged, out_dir(spark, "budget_upsert", output))


def budget_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near and exceeded alerts of manual entries against month-to-date spending."""
    t = tables(spark, tables_dir)
    return alerts.budget_alerts(t.expenses, t.budgets)


def budget_alerts_summary_mode(spark: SparkSession, tables_dir: str,
                                 as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Alerts from ``as_of``'s month summary plus each entry's amount again."""
    t = tables(spark, tables_dir)
    return alerts.budget_alerts_summary_mode(t.expenses, t.budgets, as_of)


def budget_history_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of manual entries against the limit in force when each was made."""
    t = tables(spark, tables_dir)
    return alerts.budget_history_alerts(t.expenses, t.budget_history)


def alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and month, how many near and exceeded alerts were raised."""
    t = tables(spark, tables_dir)
    return alerts.alert_counts(alerts.budget_alerts(t.expenses, t.budgets))


def budget_overrun_forecast(spark: SparkSession, tables_dir: str, first_month: dt.date = dt.date(2023, 1, 1),
                            last_month: dt.date = DEFAULT_LAST_MONTH, day: int = forecast.DAY) -> DataFrame:
    """Every budget's chance of being exceeded, as seen on one day of each month of a range."""
    t = tables(spark, tables_dir)
    return forecast.budget_overrun_forecast(t.budgets, t.expenses, first_month, last_month, day)
