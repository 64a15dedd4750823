"""Properties over generated ledgers: conservation, isolation and partition independence."""

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spendlake import schemas
from spendlake.functions.vocabulary import load_vocabulary
from spendlake.operators import alerts, budgets, ledger, spending
from tests import fixtures as fx

CATEGORIES = ["Food", "Shopping", "food", " Food", "Other", None]
VENDORS = ["Cafe", "", " ", None, "Mall"]
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

amounts = st.one_of(st.none(), st.decimals(min_value=D("-50"), max_value=D("500"), places=2))
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2024, 4, 30)))
rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(VENDORS), amounts,
                          st.sampled_from(CATEGORIES), dates,
                          st.sampled_from(["manual_entry", "receipt_scan", None])),
                min_size=1, max_size=40)


def to_ledger(spark, generated):
    data = [(i + 1, u, v, a, c, d, "", False, s, None, fx.T0)
            for i, (u, v, a, c, d, s) in enumerate(generated)]
    return spark.createDataFrame(data, schemas.EXPENSES)


def user_budgets(spark):
    data = [(i, u, c, D(limit), fx.T0) for i, (u, c, limit) in enumerate(
        [(1, "Food", "100.00"), (1, "Shopping", "0.00"), (2, "Food", "50.00"),
         (3, "food", "10.00")], start=1)]
    return spark.createDataFrame(data, schemas.BUDGETS)


@SETTINGS
@given(generated=rows, parts=st.integers(1, 7))
def test_alerts_do_not_depend_on_partitioning(spark, generated, parts):
    tx = to_ledger(spark, generated)
    plain = alerts.budget_alerts(tx, user_budgets(spark)).collect()
    shuffled = alerts.budget_alerts(tx.repartition(parts), user_budgets(spark).repartition(parts))
    assert sorted(plain) == sorted(shuffled.collect())


@SETTINGS
@given(generated=rows)
def test_adding_a_user_changes_no_other_user(spark, generated):
    tx = to_ledger(spark, generated)
    others = tx.filter("user_id != 1 or user_id is null")
    for metric in (lambda t: spending.dashboard_kpis(t, ["user_id"]),
                   lambda t: spending.spend_by_category(t, ["user_id"]),
                   lambda t: budgets.budget_status_report(user_budgets(spark), t, dt.date(2024, 3, 1))):
        full = {tuple(r) for r in metric(tx).collect() if r.user_id != 1}
        alone = {tuple(r) for r in metric(others).collect() if r.user_id != 1}
        assert full == alone


@SETTINGS
@given(generated=st.lists(st.tuples(st.integers(1, 12), st.sampled_from(VENDORS),
                                    st.one_of(st.none(), st.floats(-10, 2e8, allow_nan=False)),
                                    st.sampled_from(CATEGORIES), dates), min_size=1, max_size=30))
def test_accepted_and_rejected_entries_add_up(spark, generated):
    data = [(e, None, v, a, c, d, None, fx.T0 + dt.timedelta(minutes=i))
            for i, (e, v, a, c, d) in enumerate(generated)]
    entries = spark.createDataFrame(data, schemas.EXPENSE_ENTRIES)
    out = ledger.manual_entry_ingest(entries, load_vocabulary(fx.categories(spark), "personal"))
    rows = out.collect()
    assert len(rows) == len({e for e, *_ in generated})
    assert all((r.reject_reason is None) == r.accepted for r in rows)
    assert all(r.amount is None or abs(r.amount) < D(100_000_000) for r in rows)


@SETTINGS
@given(changes=st.lists(st.tuples(st.integers(1, 3), st.sampled_from(CATEGORIES),
                                  st.one_of(st.none(), st.decimals(-5, 900, places=2)),
                                  st.integers(0, 5)), min_size=1, max_size=15))
def test_upserts_are_idempotent(spark, changes):
    data = [(i, u, c, lim, fx.T0 + dt.timedelta(hours=h)) for i, (u, c, lim, h) in enumerate(changes)]
    ch = spark.createDataFrame(data, schemas.BUDGET_CHANGES)
    once = budgets.budget_upsert(user_budgets(spark), ch).drop("is_new")
    twice = budgets.budget_upsert(once, ch).drop("is_new")
    assert sorted(once.collect()) == sorted(twice.collect())
    keys = [(r.user_id, r.category) for r in once.collect()]
    assert len(keys) == len(set(keys))
