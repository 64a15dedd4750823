import datetime as dt
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlake.functions.running import running_sum
from spendlake.operators import alerts as a
from tests import fixtures as fx


def test_default_mode_alerts(spark):
    got = {r.id: (r.spent, r.level) for r in a.budget_alerts(fx.ledger(spark), fx.budgets(spark)).collect()}
    assert got == {3: (D("100.00"), "near"), 4: (D("100.01"), "exceeded"),
                   5: (D("20.00"), "exceeded"), 6: (D("999.00"), "exceeded")}


def test_summary_mode_alerts(spark):
    got = {r.id: (r.spent, r.level) for r in
           a.budget_alerts_summary_mode(fx.ledger(spark), fx.budgets(spark), fx.AS_OF).collect()}
    assert got == {1: (D("100.00"), "near"), 2: (D("110.00"), "exceeded"),
                   3: (D("200.00"), "exceeded"), 4: (D("200.02"), "exceeded"),
                   5: (D("40.00"), "exceeded"), 6: (D("1079.00"), "exceeded")}


def test_percentage_and_month(spark):
    rows = {r.id: r for r in a.budget_alerts(fx.ledger(spark), fx.budgets(spark)).collect()}
    assert rows[4].percentage == 100.0 and rows[3].percentage == 100.0
    assert rows[5].percentage is None
    assert rows[6].month == dt.date(2023, 3, 1)


def test_only_manual_entries_alert_but_all_sources_count(spark):
    tx = fx.ledger(spark).withColumn(
        "source_type", F.when(F.col("id") == 1, "receipt_scan").otherwise(F.col("source_type")))
    got = {r.id: r.spent for r in a.budget_alerts(tx, fx.budgets(spark)).collect()}
    assert 1 not in got and got[3] == D("100.00")


def test_running_sum_does_not_depend_on_chunk_size(spark):
    rows = spark.range(1, 400).select(
        F.col("id"), (F.col("id") % 3).alias("k"), (F.col("id") * 7 % 11).cast("decimal(10,2)").alias("v"))
    expected = rows.withColumn("s", F.sum("v").over(
        Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)))
    for chunk in (1, 7, 64, 1 << 20):
        got = running_sum(rows, ["k"], "id", "v", "s", chunk_size=chunk)
        assert sorted((r.id, r.s) for r in got.collect()) == sorted(
            (r.id, r.s) for r in expected.collect())


def test_running_sum_counts_all_rows_of_an_id_and_keeps_given_groups(spark):
    rows = spark.createDataFrame([(1, 1, 5), (1, 2, 7), (1, 2, 1), (2, 1, 9)], "k int, id int, v int")
    groups = spark.createDataFrame([(1, "kept")], "k int, name string")
    got = running_sum(rows, ["k"], "id", "v", "s", groups, chunk_size=2).collect()
    assert sorted((r.id, r.v, r.s, r.name) for r in got) == [
        (1, 5, 5, "kept"), (2, 1, 13, "kept"), (2, 7, 13, "kept")]


def test_alert_counts(spark):
    alerts = a.budget_alerts(fx.ledger(spark), fx.budgets(spark))
    got = {(r.user_id, r.month): (r.n_near, r.n_exceeded) for r in a.alert_counts(alerts).collect()}
    assert got == {(1, dt.date(2024, 3, 1)): (1, 2), (1, dt.date(2023, 3, 1)): (0, 1)}
