import datetime as dt
import math
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendlake import schemas
from spendlake.operators import spending as s
from spendlake.sources.tables import read_table
from tests import fixtures as fx


def test_kpis_over_edge_ledger(spark):
    [row] = s.dashboard_kpis(fx.ledger(spark)).collect()
    assert row.total_spent == D("1849.01")
    assert row.mean_amount == D("205.445556")
    assert (row.n_transactions, row.n_categories) == (9, 6)


def test_kpis_empty_ledger_gives_no_row(spark):
    empty = spark.createDataFrame([], schemas.EXPENSES)
    assert s.dashboard_kpis(empty).count() == 0
    [stats] = s.ledger_quick_stats(empty).collect()
    assert (stats.n_transactions, stats.total) == (0, D("0.00"))


def test_null_amounts_count_as_rows_not_money(spark):
    rows = fx.ledger_rows()
    rows.append((10, 1, "Odd", None, "food", None, "", False, "import", None, fx.T0))
    tx = spark.createDataFrame(rows, schemas.EXPENSES)
    [row] = s.dashboard_kpis(tx).collect()
    assert row.n_transactions == 10 and row.total_spent == D("1849.01")
    assert row.n_categories == 7


def test_spend_by_category_drops_null_category(spark):
    rows = {r.category: r for r in s.spend_by_category(fx.ledger(spark)).collect()}
    assert len(rows) == 6 and sum(r.total for r in rows.values()) == D("1839.01")
    assert math.isclose(sum(r.share for r in rows.values()), 1.0)


def test_share_is_null_when_scope_total_is_zero(spark):
    rows = [(1, 5, "V", D("0.00"), "Food", None, "", False, "import", None, fx.T0)]
    out = s.spend_by_category(spark.createDataFrame(rows, schemas.EXPENSES), ["user_id"]).collect()
    assert out[0].share is None


def test_newest_first_order(spark):
    ids = [r.id for r in s.list_transactions(fx.ledger(spark), 100).collect()]
    assert ids == [9, 2, 4, 3, 5, 8, 1, 7, 6]
    positions = [r.position for r in s.list_transactions(fx.ledger(spark), 3).collect()]
    assert positions == [1, 2, 3]


def test_list_all_rows_has_dense_positions(spark):
    rows = s.list_transactions(fx.ledger(spark), 0).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 10))
    assert [r.id for r in rows] == [9, 2, 4, 3, 5, 8, 1, 7, 6]


def test_recent_transactions_label(spark):
    rows = fx.ledger_rows() + [(11, 1, " Pad ", D("-5.50"), "Food", None, "", False, "import",
                                None, fx.T0), (12, 1, None, D("1.00"), "Food", None, "", False,
                                               "import", None, fx.T0)]
    out = {r.position: r for r in s.recent_transactions(
        spark.createDataFrame(rows, schemas.EXPENSES), 3).collect()}
    assert out[1].amount_text == "₹1.00" and out[1].label is None
    assert out[2].label == " Pad : ₹-5.50"
    assert out[3].amount_text == "₹10.00" and out[3].label == "Kiosk: ₹10.00"


def test_latest_n_uses_only_newest_rows(spark):
    [row] = s.latest_n_kpis(fx.ledger(spark), 2).collect()
    assert row.n_transactions == 2 and row.total_spent == D("40.00")


def test_approx_counts_close_to_exact(spark, sf_dir):
    tx = read_table(spark, f"{sf_dir}/expenses.parquet", schemas.EXPENSES)
    approx = s.dashboard_kpis_approx(tx)
    exact = tx.groupBy("user_id").agg(F.count_distinct("category").alias("c"),
                                      F.count_distinct("vendor").alias("v"))
    for r in approx.join(exact, "user_id").collect():
        for est, true in ((r.n_categories_approx, r.c), (r.n_vendors_approx, r.v)):
            if true < 10:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_percentiles_within_rank_tolerance(spark, sf_dir):
    tx = read_table(spark, f"{sf_dir}/expenses.parquet", schemas.EXPENSES)
    got = {r.category: r for r in s.amount_percentiles_approx(tx).collect()}
    amounts = {}
    for r in tx.filter("category is not null and amount is not null").select("category", "amount").collect():
        amounts.setdefault(r.category, []).append(r.amount)
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[cat].n_rows == n
        for p, value in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            target = math.ceil(p * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(rank - target) <= tol for rank in ranks)


def test_latest_n_over_the_whole_ledger(spark):
    [row] = s.latest_n_kpis(fx.ledger(spark), 2, by=[]).collect()
    assert row.n_transactions == 2 and row.total_spent == D("40.00")
    for n in (0, None, 9, 100_001):
        assert [r.id for r in s.list_transactions(fx.ledger(spark), n).collect()] == [
            9, 2, 4, 3, 5, 8, 1, 7, 6]


@pytest.mark.parametrize("n", [0, 1, 100, 5_000, 10_000])
def test_positions_hold_over_many_files(spark, sf_dir, n):
    tx = read_table(spark, f"{sf_dir}/expenses.parquet", schemas.EXPENSES)
    day = {r.id: r.transaction_date or dt.date.max for r in tx.select("id", "transaction_date").collect()}
    expected = sorted(day, key=lambda i: (day[i], i), reverse=True)[:n or None]
    got = s.list_transactions(tx.repartition(7), n).select("position", "id").collect()
    assert [tuple(r) for r in got] == list(enumerate(expected, 1))


def test_items_of_receipts(spark):
    texts = ['{"items": [{"name": "Tea", "price": 2.345}, {"name": "Tea"}, {"name": 5}, 7]}',
             '{"items": [{"name": "Tea", "price": "3"}, {"name": "tea", "price": 1}]}',
             '{"items": []}] {', None, "[]"]
    rows = [(i, 1, dt.date(2024, 1, i + 1), t) for i, t in enumerate(texts)]
    tx = spark.createDataFrame(rows, "id long, user_id long, transaction_date date, raw_data string")
    got = {r.item: tuple(r)[2:] for r in s.receipt_item_spend(tx).collect()}
    assert got == {"Tea": (3, 2, D("2.35"), D("2.35"), D("2.35"), dt.date(2024, 1, 2)),
                   "tea": (1, 1, D("1.00"), D("1.00"), D("1.00"), dt.date(2024, 1, 2))}
