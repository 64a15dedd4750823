import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from spendlake import schemas
from spendlake.operators import budgets as b
from tests import fixtures as fx


def by_category(df):
    return {r.category: r for r in df.collect()}


def test_status_thresholds_and_month_edges(spark):
    report = by_category(b.budget_status_report(fx.budgets(spark), fx.ledger(spark), fx.AS_OF))
    assert report["Food"].spent == D("80.00") and report["Food"].status == "On Track"
    assert report["Food"].percentage == 80.0
    assert report["Healthcare"].spent == D("0.00") and report["Healthcare"].remaining == D("100.00")
    assert report["Shopping"].status == "Over Budget" and report["Shopping"].remaining == D("-0.01")
    assert report["Transportation"].status == "Warning"
    assert report["Transportation"].progress == 1.0
    assert report["Utilities"].percentage == 0.0 and report["Utilities"].status == "On Track"
    assert report["Utilities"].remaining == D("-20.00")
    assert len(report) == 5


def test_status_types(spark):
    report = b.budget_status_report(fx.budgets(spark), fx.ledger(spark), fx.AS_OF)
    types = dict(report.dtypes)
    assert types["spent"] == "decimal(20,2)" and types["remaining"] == "decimal(21,2)"
    assert types["percentage"] == "double" and types["progress"] == "double"


def test_null_limit_and_other_user(spark):
    extra = spark.createDataFrame(
        [(9, 1, "Other", None, fx.T0), (10, 2, "Food", D("10.00"), fx.T0)], schemas.BUDGETS)
    report = b.budget_status_report(fx.budgets(spark).unionByName(extra), fx.ledger(spark), fx.AS_OF)
    rows = {(r.user_id, r.category): r for r in report.collect()}
    assert rows[(1, "Other")].remaining is None and rows[(1, "Other")].percentage == 0.0
    assert rows[(2, "Food")].spent == D("0.00")


def test_month_transactions_excludes_other_years_and_null_dates(spark):
    ids = {r.id for r in b.month_transactions(fx.ledger(spark), fx.AS_OF).collect()}
    assert ids == {1, 2, 3, 4, 5, 8}


def test_month_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "ledger")
    fx.ledger(spark).write.parquet(path)
    plan = b.month_transactions(spark.read.schema(schemas.EXPENSES).parquet(path), fx.AS_OF)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "GreaterThanOrEqual(transaction_date" in text


def test_all_months_expands_every_budget(spark):
    out = b.budget_status_all_months(fx.budgets(spark), fx.ledger(spark),
                                     dt.date(2024, 1, 1), dt.date(2024, 3, 1))
    assert out.count() == 15
    feb = {r.category: r.spent for r in out.filter(F.col("month") == dt.date(2024, 2, 1)).collect()}
    assert feb["Healthcare"] == D("40.00") and feb["Food"] == D("0.00")


def test_users_over_budget_counts(spark):
    report = b.budget_status_report(fx.budgets(spark), fx.ledger(spark), fx.AS_OF)
    [row] = b.users_over_budget(report).collect()
    assert (row.user_id, row.n_over, row.n_warning) == (1, 1, 1)


def test_budget_vs_spend_two_series(spark):
    chart = b.budget_vs_spend(b.budget_summary(fx.budgets(spark), fx.ledger(spark), fx.AS_OF))
    rows = {(r.category, r.series): r.value for r in chart.collect()}
    assert rows[("Food", "monthly_limit")] == D("100.00")
    assert rows[("Food", "spent")] == D("80.00")
    assert len(rows) == 10


def changes(spark, rows):
    return spark.createDataFrame(rows, schemas.BUDGET_CHANGES)


def test_upsert_latest_change_wins_and_keeps_identity(spark):
    later = fx.T0 + dt.timedelta(days=1)
    ch = changes(spark, [(1, 1, "Food", D("150.00"), fx.T0), (2, 1, "Food", D("120.00"), later),
                         (2, 1, "Food", D("120.00"), later), (3, 1, "Other", D("10.00"), fx.T0),
                         (4, 1, "Food", D("-5.00"), later + dt.timedelta(days=1)),
                         (5, 1, "Entertainment", None, fx.T0)])
    merged = b.budget_upsert(fx.budgets(spark), ch)
    rows = {r.category: r for r in merged.collect()}
    assert len(rows) == 6
    assert rows["Food"].monthly_limit == D("120.00") and rows["Food"].id == 1
    assert rows["Food"].created_at == fx.T0 and not rows["Food"].is_new
    assert rows["Other"].is_new and rows["Other"].id == 6 and rows["Other"].monthly_limit == D("10.00")


def test_upsert_tie_goes_to_larger_change_id(spark):
    ch = changes(spark, [(7, 1, "Food", D("1.00"), fx.T0), (8, 1, "Food", D("2.00"), fx.T0)])
    rows = {r.category: r for r in b.budget_upsert(fx.budgets(spark), ch).collect()}
    assert rows["Food"].monthly_limit == D("2.00")


def test_upsert_is_idempotent(spark):
    ch = changes(spark, [(1, 1, "Food", D("150.00"), fx.T0), (3, 2, "Other", D("10.00"), fx.T0)])
    once = b.budget_upsert(fx.budgets(spark), ch).drop("is_new")
    twice = b.budget_upsert(once, ch).drop("is_new")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_reapplied_upsert_inserts_nothing(spark):
    ch = changes(spark, [(1, 1, "Food", D("150.00"), fx.T0), (3, 2, "Other", D("10.00"), fx.T0)])
    once = b.budget_upsert(fx.budgets(spark), ch)
    assert {r.category for r in once.collect() if r.is_new} == {"Other"}
    assert not any(r.is_new for r in b.budget_upsert(once, ch).collect())
