"""Forecasts beat the plain answer, and later rows never change them."""

import datetime as dt

from pyspark.sql import functions as F

from spendlake.operators.forecast import budget_overrun_forecast
from spendlake.plans import budget_jobs
from spendlake.sources.tables import Tables
from tests.compare import assert_same, duck

FIGURES_SQL = """
SELECT b.id AS budget_id, m.month, COALESCE(SUM(e.amount), 0) AS spent,
       COALESCE(SUM(e.amount) FILTER (WHERE e.created_at < m.month + INTERVAL 15 DAY), 0) AS spent_so_far
FROM budgets b CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month) m
LEFT JOIN expenses e ON e.user_id = b.user_id AND e.category = b.category AND date_trunc('month', e.transaction_date) = m.month
WHERE b.user_id IS NOT NULL AND b.category IS NOT NULL AND b.monthly_limit IS NOT NULL
GROUP BY ALL
"""


def test_figures_and_quality(spark, sf_dir):
    got = budget_jobs.budget_overrun_forecast(spark, sf_dir).cache()
    assert_same(got.select("budget_id", "month", "spent", "spent_so_far"), duck(sf_dir), FIGURES_SQL)
    right = F.col("exceeded").cast("int")
    plain = (F.col("spent_so_far") > F.col("monthly_limit")).cast("int")
    n, learned, simple, low, high = got.agg(
        F.count("*"), F.avg((F.col("chance") - right) ** 2), F.avg((plain - right) ** 2), F.min("chance"), F.max("chance")).first()
    assert n > 5_000 and 0 <= low and high <= 1
    assert learned < 0.95 * simple, (learned, simple)
    got.unpersist()


def test_later_rows_change_no_forecast(spark, sf_dir):
    t = Tables(spark, sf_dir)
    day = dt.datetime(2024, 6, 16)
    whole = budget_overrun_forecast(t.budgets, t.expenses, dt.date(2024, 6, 1), dt.date(2024, 6, 1))
    then = budget_overrun_forecast(t.budgets, t.expenses.filter(F.col("created_at") < F.lit(day).cast("timestamp_ntz")),
                                   dt.date(2024, 6, 1), dt.date(2024, 6, 1))
    columns = ["budget_id", "spent_so_far", "chance"]
    assert sorted(map(tuple, whole.select(columns).collect())) == sorted(map(tuple, then.select(columns).collect()))
